"""Test that correlations merged across batches and partitions match the full-table result."""

import numpy as np
import pandas as pd
import pyarrow as pa
from pytest import approx

from yardwatt.operators.correlation import correlations


def test_correlations_handle_trends_large_offsets_and_constant_runs(spark, configured):
    rng = np.random.default_rng(0)
    row_index = np.arange(600)
    input_pdf = pd.DataFrame(
        {
            "trend": row_index + rng.normal(size=600),
            "meter": 1e9 + row_index + rng.integers(0, 50, 600),
            "stairs": np.where(row_index < 300, 0.1, 0.7),
            "early": np.where(row_index < 300, rng.normal(size=600), np.nan),
            "single": np.where(row_index == 7, 1.0, np.inf),
            "absent": np.nan,
        }
    )
    df = spark.createDataFrame(pa.table(input_pdf)).repartitionByRange(4, "trend")
    with configured({"spark.sql.execution.arrow.maxRecordsPerBatch": "16"}):
        actual = (
            correlations(df, list(input_pdf))
            .toPandas()
            .set_index(["column_a", "column_b"])
        )
    finite_pdf = input_pdf.replace(np.inf, np.nan).assign(meter=input_pdf.meter - 1e9)
    valid_mask = finite_pdf.notna().astype(int)
    assert (
        actual.pair_count.to_dict() == (valid_mask.T @ valid_mask).unstack().to_dict()
    )
    expected = finite_pdf.corr().unstack().to_dict()
    assert actual.correlation.to_dict() == approx(
        expected, rel=0, abs=1e-9, nan_ok=True
    )
    assert np.isnan(actual.correlation["stairs", "early"])
