"""Pipeline that turns raw documents into a packing plan for training sequences.

The stages filter toxic documents, remove near-duplicates, redact PII, and pack the remaining text.
Each stage takes a SparkSession, the previous stage's output, and the input table directory.
All stages except the last preserve the input schema.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from yardwatt.llm.near_duplicates import drop_near_duplicates
from yardwatt.llm.personal_data import redact_personal_data
from yardwatt.llm.queries import packing_plan, read
from yardwatt.llm.toxicity import drop_toxic, fit_toxicity
from yardwatt.session import materialize


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a classifier on the labelled documents in ``sf_dir`` and drop toxic documents."""
    model = fit_toxicity(
        read(spark, sf_dir, "documents"), read(spark, sf_dir, "labels")
    )
    return drop_toxic(docs, model)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest ID per near-duplicate cluster (Jaccard >= 0.8 on five-word shingles)."""
    return drop_near_duplicates(docs)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with type placeholders and recompute ``n_chars``. No rows are dropped."""
    char_count = F.coalesce(F.length("text"), "n_chars")
    return redact_personal_data(docs).withColumn("n_chars", char_count)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and assign each chunk a sequence and offset."""
    return packing_plan(docs)


PIPELINE_STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("personal_data", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each output as Parquet."""
    docs = read(spark, sf_dir, "documents")
    for _, stage in PIPELINE_STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
