"""Predefined corpus queries. Each takes a session and a directory of ``<table>.parquet`` inputs.

The queries report digests and counts, which are small and easy to compare between runs. The
underlying operators return the full texts, ids and spans.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from yardwatt.llm import (
    block_search,
    credentials,
    personal_data,
    sentence_pieces,
    spans,
    urls,
)
from yardwatt.llm.batches import select_texts
from yardwatt.llm.byte_pairs import tokenize_into_pieces
from yardwatt.llm.chunks import get_tokenizer_path
from yardwatt.llm.licenses import scan_licenses
from yardwatt.llm.near_duplicates import MinMaxHash, find_near_duplicates
from yardwatt.llm.packing import pack_sequences
from yardwatt.llm.toxicity import fit_toxicity
from yardwatt.llm.tree_search import TreeIndex
from yardwatt.sources.tables import table_path

BYTE_TOKENIZER = "byte_bpe_50k.json"
SENTENCEPIECE_MODEL = "piece_bpe_32k.model"
SEQUENCE_TOKENS = 1024
EOS_TOKEN_ID = 2
URL_RULES = (
    urls.UrlRule(urls.BLOCK, "net", "/"),
    urls.UrlRule(urls.ALLOW, "example.net", "/en/"),
    urls.UrlRule(urls.BLOCK, "example.com", "/de/"),
    urls.UrlRule(urls.ALLOW, "org", "/fr/"),
)

# Brute-force DuckDB reference query for ``exact_neighbours``. Used only in tests.
EXACT_NEIGHBOURS_SQL = """
WITH whole AS (
    SELECT vec_id, [floor(256 * x::DOUBLE) FOR x IN embedding] AS steps
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
),
scored AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.steps, c.steps)::BIGINT AS score
    FROM whole AS q JOIN whole AS c ON q.vec_id % 50 = 0 AND q.vec_id != c.vec_id
)
SELECT
    query_id,
    row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INTEGER AS rank,
    vec_id,
    score
FROM scored
QUALIFY rank <= 5
"""


def read(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read the ``documents``, ``labels``, ``embeddings`` or ``pages`` table."""
    return spark.read.parquet(table_path(data_dir, table_name))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster, at 0.8 similarity on four-word shingles."""
    return find_near_duplicates(
        read(spark, data_dir, "documents"), MinMaxHash(shingle_words=4)
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out the labels of 20% of the ids for evaluation."""
    documents = read(spark, data_dir, "documents")
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = fit_toxicity(
        documents, read(spark, data_dir, "labels").filter(~is_held_out)
    )
    return (
        select_texts(documents)
        .select(
            "doc_id", is_held_out.alias("held_out"), model.score("text").alias("score")
        )
        .withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
    )


def packing_plan(documents: DataFrame) -> DataFrame:
    """Assign document pieces to 1,024-token sequences, with a CRC-32 of each piece's token ids."""
    pieces = tokenize_into_pieces(
        documents, get_tokenizer_path(BYTE_TOKENIZER), EOS_TOKEN_ID, SEQUENCE_TOKENS
    )
    digests = pieces.withColumn("ids_crc32", F.crc32("token_bytes")).drop("token_bytes")
    return pack_sequences(digests, SEQUENCE_TOKENS).pieces


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the packing plan for all documents."""
    return packing_plan(read(spark, data_dir, "documents"))


def piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece token count and digests of its ids and decoded text."""
    documents = read(spark, data_dir, "documents")
    model_path = get_tokenizer_path(SENTENCEPIECE_MODEL)
    return sentence_pieces.encode(
        documents, model_path, add_end=True, decoded=True
    ).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        F.sha2("text", 256).alias("decoded_sha256"),
    )


def _build_span_report(detections: DataFrame, kinds: Sequence[str]) -> DataFrame:
    """Return span counts and a digest for the given kinds, plus the formatted spans of all kinds."""

    def filter_by_kind(*selected_kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*selected_kinds))

    return detections.select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in kinds
        ),
        F.sha2(spans.format_spans(filter_by_kind(*kinds)), 256).alias("base_sha256"),
        spans.format_spans(F.col("spans")).alias("spans"),
    )


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's PII spans, with counts for the high-confidence kinds."""
    detections = personal_data.find_personal_data(read(spark, data_dir, "documents"))
    return _build_span_report(
        detections,
        [recognizer.kind for recognizer in personal_data.HIGH_CONFIDENCE_RECOGNIZERS],
    )


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's secret spans, with counts for the known patterns."""
    detections = credentials.find_secrets(read(spark, data_dir, "documents"))
    return _build_span_report(
        detections, [pattern.kind for pattern in credentials.SECRET_PATTERNS]
    )


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's licenses and matching sentence ids as comma-separated strings."""
    joined_columns = {
        name: F.array_join(name, ",") for name in ("licenses", "sentence_ids")
    }
    return scan_licenses(read(spark, data_dir, "documents")).withColumns(joined_columns)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page by URL rule, falling back to whether its template's pages contain prose."""
    return urls.classify_urls(
        read(spark, data_dir, "pages"), urls.lacks_prose("html"), URL_RULES
    )


def exact_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 5 inner-product neighbours of every 50th vector, quantized in steps of 1/256."""
    vectors = block_search.quantize(read(spark, data_dir, "embeddings"), 256)
    index = block_search.build_block_index(vectors)
    return block_search.top_k(index, vectors.filter(F.col("vec_id") % 50 == 0), k=5)


def approximate_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return 20 approximate nearest neighbours of every 20th vector, with the calibration recall."""
    vectors = read(spark, data_dir, "embeddings")
    index = TreeIndex.build(vectors)
    queries = vectors.filter(F.col("vec_id") % 20 == 0)
    visits, recall = index.calibrate(queries, k=20)
    return index.nearest(queries, k=20, visits=visits).withColumn(
        "sample_recall", F.lit(recall)
    )
