"""Tests for the text queries against DuckDB, which has independent regex and hash implementations."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from patronmap.llm import queries
from tests.llm.support import EDGE_CASE_TEXTS, read_sample_rows
from tests.support import assert_same_table, run_sql

# These are fake test credentials. The long s (U+017F) and the Kelvin sign (U+212A) must not match ASCII letters.
SECRETS = [
    f"😀 Token='{'ab12' * 4}' AKIA{'X' * 14} passwd:{'b' * 11}",
    f"ſecret={'x' * 12} toKen={'x' * 12}",
]
SHORT_ITEMS = [None, "...", "Tie, TIE", "x"]


@pytest.fixture(scope="module")
def mixed_dir(tiny_dir, tmp_path_factory):
    """Return a directory containing the sample documents and benchmark tables with edge-case rows appended."""
    data_dir = tmp_path_factory.mktemp("mixed")
    for table_name, id_column, texts in (
        ("documents", "doc_id", EDGE_CASE_TEXTS * 2 + SECRETS),
        ("benchmark", "item_id", SHORT_ITEMS),
    ):
        sample_rows = read_sample_rows(tiny_dir, table_name)
        edge_case_rows = [
            {id_column: type(sample_rows[0][id_column])(-i), "text": text}
            for i, text in enumerate(texts, start=1)
        ]
        pq.write_table(
            pa.Table.from_pylist(sample_rows + edge_case_rows),
            data_dir / f"{table_name}.parquet",
        )
    return str(data_dir)


@pytest.mark.parametrize(
    ("query", "sql", "telling_column"),
    [
        (queries.secret_findings, queries.GENERIC_SECRETS_SQL, "n_assign"),
        (queries.language_model_scores, queries.UNIGRAM_SCORES_SQL, "held_out"),
        (queries.benchmark_overlap, queries.BENCHMARK_OVERLAP_SQL, "contaminated"),
    ],
    ids=["secrets", "unigrams", "overlap"],
)
def test_leading_columns_match_sql(spark, mixed_dir, query, sql, telling_column):
    expected = run_sql(sql, mixed_dir)
    assert len(expected[telling_column].unique()) > 1
    assert_same_table(query(spark, mixed_dir).select(expected.column_names), expected)
