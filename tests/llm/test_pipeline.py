"""Tests for each corpus pipeline stage's output and for queries on empty tables."""

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm import plain
from yardwatt.llm import queries
from yardwatt.session import run_concurrently
from yardwatt.sources.tables import table_path


@pytest.fixture(scope="module")
def outputs(spark, sample_dir):
    """Run the pipeline once and return the materialized outputs, keyed by stage name."""
    stage_outputs = []
    materialize = corpus_pipeline.materialize

    def materialize_and_capture(df):
        stage_outputs.append(materialize(df))
        return stage_outputs[-1]

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(corpus_pipeline, "materialize", materialize_and_capture)
        assert corpus_pipeline.run(spark, sample_dir) is stage_outputs[-1]
    return {
        name: df
        for (name, _), df in zip(
            corpus_pipeline.PIPELINE_STAGES, stage_outputs, strict=True
        )
    }


def collect_texts_by_id(df):
    return dict(df.select("doc_id", "text").collect())


def test_filtering_stages_preserve_schema(spark, sample_dir, outputs):
    input_dtypes = queries.read(spark, sample_dir, "documents").dtypes
    assert [df.dtypes == input_dtypes for df in outputs.values()] == [
        True,
        True,
        True,
        False,
    ]


def test_drops_toxic_documents_and_keeps_non_toxic_documents(outputs, sample_table):
    labels = sample_table("labels")
    retained = collect_texts_by_id(outputs["toxicity"])
    num_misclassified = sum(
        toxic == (doc_id in retained)
        for doc_id, toxic in zip(labels["doc_id"], labels["toxic"])
    )
    assert num_misclassified <= 0.1 * sum(labels["toxic"])


def test_deduplication_keeps_lowest_id_per_cluster(outputs):
    before = collect_texts_by_id(outputs["toxicity"])
    expected_ids = {
        component for _, component in plain.near_duplicates(before, 5).values()
    }
    assert len(expected_ids) < len(before)
    assert collect_texts_by_id(outputs["near_duplicates"]) == {
        doc_id: before[doc_id] for doc_id in expected_ids
    }


def test_redacts_only_pii_and_packs_all_documents(outputs):
    before = collect_texts_by_id(outputs["near_duplicates"])
    after = collect_texts_by_id(outputs["personal_data"])
    pii_doc_ids = {
        doc_id for doc_id, text in before.items() if plain.spans(text, plain.PII_RULES)
    }
    assert pii_doc_ids and pii_doc_ids == {
        doc_id for doc_id in before if after[doc_id] != before[doc_id]
    }
    assert not any(plain.spans(text, plain.PII_RULES) for text in after.values())
    assert outputs["personal_data"].filter("n_chars != length(text)").isEmpty()
    assert {row.doc_id for row in outputs["packing"].collect()} == set(after)


def test_empty_tables_give_empty_results(spark, sample_dir, tmp_path):
    for name in ("documents", "labels", "embeddings", "pages"):
        empty_table = pq.read_schema(table_path(sample_dir, name)).empty_table()
        pq.write_table(empty_table, table_path(str(tmp_path), name))
    jobs = [
        corpus_pipeline.run,
        queries.toxicity_scores,
        queries.piece_round_trip,
        queries.license_report,
        queries.personal_data_report,
        queries.secret_report,
        queries.url_verdicts,
        queries.exact_neighbours,
        queries.approximate_neighbours,
    ]
    results = run_concurrently(
        spark, *(lambda j=j: j(spark, str(tmp_path)).collect() for j in jobs)
    )
    assert results == [[]] * len(jobs)
