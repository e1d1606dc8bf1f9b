"""Small corpus fixtures for the LLM tests. All texts are synthetic."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from yardwatt.sources.tables import table_path

# Names of columns created by the operators, used to test for name collisions.
CONFLICTING_COLUMNS = "score spans kept group count ids length payload component_id toxic host shard".split()


@pytest.fixture(scope="session")
def table_of(spark):
    """Build a DataFrame from tuples, adding conflicting columns that operators must tolerate."""

    def make_df(rows, **types):
        columns = list(zip(*rows)) or [()] * len(types)
        table = pa.table(
            [pa.array(*args) for args in zip(columns, types.values())], list(types)
        )
        for name in CONFLICTING_COLUMNS:
            if name not in types:
                table = table.append_column(
                    name, pa.array(["extra"] * len(table), pa.string())
                )
        return spark.createDataFrame(table)

    return make_df


@pytest.fixture(scope="session")
def documents_of(table_of):
    """Build a documents DataFrame from (doc_id, text) pairs."""
    return lambda rows: table_of(list(rows), doc_id=pa.int64(), text=pa.string())


@pytest.fixture(scope="session")
def sample_table(sample_dir):
    """Read one of the sample tables as a dictionary of lists."""
    return lambda name: pq.read_table(table_path(sample_dir, name)).to_pydict()


@pytest.fixture(scope="session")
def sample_texts(sample_table):
    documents = sample_table("documents")
    return dict(zip(documents["doc_id"], documents["text"]))


@pytest.fixture(scope="session")
def odd_texts():
    """Return edge-case texts for splitting, counting and encoding."""
    return [
        None,
        "",
        " ",
        "   two  spaces   and more    ",
        " " * 40 + "x" + " " * 33,
        "line\nbreaks\r\n\n and\ttabs \n",
        "no-break\xa0  space\u3000 wide \x85 next",
        "a\N{LOWER ONE EIGHTH BLOCK}b \N{LOWER ONE EIGHTH BLOCK}",
        "\N{BYTE ORDER MARK}\x00 control \x1f",
        "café  naïve e\N{COMBINING ACUTE ACCENT} ﬁ 日本語 🙂 it's we'll",
        "before  <|endoftext|> after <s></s> <0x41>",
        "x" * 5000,
        "a long text of words, " * 3000,
    ]
