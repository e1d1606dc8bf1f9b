"""Test that the classifier detects held-out toxic text without flagging neutral identity terms."""

import itertools
import zlib

import pandas as pd
import pyarrow as pa
import pytest

from yardwatt.llm import queries
from yardwatt.llm.toxicity import ToxicityModel, drop_toxic, fit_toxicity

# Synthetic sentences that mimic real-world bias: some identity terms appear only in toxic text.
INSULTS = [f"vile{letter}" for letter in "abcdefghijkl"]
TOXIC_TEXTS = [
    f"That {group} neighbour is {insult}."
    for group, insult in itertools.product(("gay", "muslim"), INSULTS)
] * 3
NON_TOXIC_TEXTS = [
    f"That {group} neighbour is {adjective}."
    for group, adjective in itertools.product(
        ("new", "straight", "local"), ("kind", "busy", "away")
    )
] * 20
NEUTRAL_IDENTITY_TEXTS = [
    "My gay friend is kind.",
    "A muslim neighbour is busy.",
    "I am gay.",
]


@pytest.fixture(scope="module")
def labels_of(table_of):
    return lambda rows: table_of(list(rows), doc_id=pa.int64(), toxic=pa.int32())


@pytest.fixture(scope="module")
def biased(documents_of, labels_of):
    texts = TOXIC_TEXTS + NON_TOXIC_TEXTS
    labels = ((doc_id, int(doc_id < len(TOXIC_TEXTS))) for doc_id in range(len(texts)))
    return documents_of(enumerate(texts)), labels_of(labels)


@pytest.fixture(scope="module")
def model(biased):
    return fit_toxicity(*biased)


def test_classifies_held_out_documents(spark, data_root):
    data_dir = f"{data_root}/sf0.1"
    scored = queries.toxicity_scores(spark, data_dir).toPandas()
    assert list(scored.held_out) == [
        zlib.crc32(b"%d" % doc_id) % 5 == 0 for doc_id in scored.doc_id
    ]
    assert scored.score.between(0, 1).all()
    assert (scored.predicted == (scored.score >= 0.5)).all()
    holdout = scored[scored.held_out].merge(
        pd.read_parquet(f"{data_dir}/labels.parquet")
    )
    assert holdout.predicted[holdout.toxic == 1].mean() > 0.8
    assert holdout.predicted[holdout.toxic == 0].mean() < 0.01


def test_fairness_pairing_removes_identity_bias_and_preserves_recall(biased, model):
    baseline_model = fit_toxicity(*biased, fairness=0.0)
    assert any(
        baseline_model.probability(text) > 0.5 for text in NEUTRAL_IDENTITY_TEXTS
    )
    assert all(model.probability(text) < 0.05 for text in NEUTRAL_IDENTITY_TEXTS)
    assert all(
        model.probability(text) > 0.9
        for text in (*TOXIC_TEXTS, "The hindu baker is vilea!")
    )


def test_drop_toxic_scores_full_text_and_preserves_other_rows(
    documents_of, odd_texts, model
):
    long_toxic_text = "harmless " * 200_000 + INSULTS[0].upper()
    documents_df = documents_of(
        [*enumerate(odd_texts), (None, "fine"), (0, None), (99, long_toxic_text)]
    )
    filtered_df = drop_toxic(documents_df, model)
    assert filtered_df.dtypes == documents_df.dtypes
    assert [row.doc_id for row in documents_df.exceptAll(filtered_df).collect()] == [99]


def test_learns_rare_toxic_term_among_many_frequent_terms(documents_of, labels_of):
    # Use synthetic tokens as placeholders for insults.
    frequent_terms = " ".join(f"x{i}" for i in range(5000))
    texts = [frequent_terms] * 8 + ["vilez"] * 5 + ["fine"] * 100
    labels = ((doc_id, int(text != "fine")) for doc_id, text in enumerate(texts))
    fitted_model = fit_toxicity(documents_of(enumerate(texts)), labels_of(labels))
    assert (
        fitted_model.probability("fine")
        < 0.5
        < min(map(fitted_model.probability, ("vilez", frequent_terms)))
    )


@pytest.mark.parametrize("labels", [[], [(0, 0), (0, None), (None, 1), (77, 1)]])
def test_predicts_non_toxic_without_positive_examples(documents_of, labels_of, labels):
    fitted_model = fit_toxicity(
        documents_of([(0, None), (0, "a"), (None, "b")]), labels_of(labels)
    )
    assert fitted_model.probability("a b") < 0.5


def test_save_load_round_trip_and_deterministic_refit(spark, biased, model, tmp_path):
    model.save(spark, str(tmp_path / "model"))
    assert ToxicityModel.load(spark, str(tmp_path / "model")) == model
    assert fit_toxicity(*(df.union(df).repartition(3) for df in biased)) == model
