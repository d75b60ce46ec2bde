"""Tests for quality metrics against reference SQL, and for host-level filtering against hand-computed cases."""

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest

from patronmap.llm import queries
from patronmap.llm.quality import (
    STRONGEST_PRIOR,
    fit_beta_prior,
    filter_by_quality,
    evaluate_quality,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    rows_by_doc_id,
    make_documents,
    random_text,
    rows,
)


def assert_matches_sql(spark, data_dir):
    connection = duckdb.connect()
    connection.register("documents", pq.read_table(f"{data_dir}/documents.parquet"))
    expected = connection.sql(queries.TEXT_MEASURES_SQL)
    actual = queries.host_quality(spark, data_dir).collect()
    assert sorted(row[: len(expected.columns)] for row in actual) == sorted(
        expected.fetchall()
    )
    assert not any(row.kept and row.base_failed for row in actual)


def test_query_matches_sql(spark, small_dir):
    assert_matches_sql(spark, small_dir)


def test_edge_case_texts_match_sql(spark, tmp_path):
    texts = [
        *EDGE_CASE_TEXTS,
        "a b c",
        "a b c a b c",
        "ab c d x a bc d",
        "#*$%&|<>\r\n#*$%&|<>",
    ]
    texts += [random_text(200_000, 1), "a " * 50_000]
    make_documents(spark, texts, source=[None] * len(texts)).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert_matches_sql(spark, str(tmp_path))


def test_thresholds_are_inclusive(spark):
    half_repeated = f"{random_text(25, 1)} {random_text(25, 1)} {random_text(50, 2)}"
    expected_failures = {
        random_text(50, 0): [],
        random_text(49, 0): ["too_short"],
        half_repeated: [],
        half_repeated.rsplit(" ", 1)[0]: ["repeated_words"],
        random_text(100, 3) + "#" * 10: [],
        random_text(100, 3) + "#" * 11: ["symbols"],
        random_text(100, 4) + "\nmore" * 3: [],
        random_text(100, 4) + "\nmore" * 4: ["repeated_lines"],
        random_text(50, 5) + "x" * 1000: ["word_length"],
    }
    actual = rows_by_doc_id(
        evaluate_quality(
            make_documents(
                spark, list(expected_failures), source=[None] * len(expected_failures)
            )
        )
    )
    for doc_id, expected in enumerate(expected_failures.values()):
        assert (actual[doc_id]["failed_rules"], actual[doc_id]["kept"]) == (
            expected,
            not expected,
        )


def test_drops_low_quality_host_and_shrinks_small_host_toward_prior(nothing_is_small):
    host_counts = {f"good{i}.org": (3, 30) for i in range(30)} | {
        "spam.net": (540, 600),
        "tiny.net": (2, 3),
    }
    pages = [
        (host, "junk" if i < n_failed else random_text(60, i))
        for host, (n_failed, n_pages) in host_counts.items()
        for i in range(n_pages)
    ]
    pages += [
        ("https://WWW.Spam.net/page?x=1", random_text(60, 1)),
        (None, random_text(60, 1)),
        *[(None, None), (" ", "")] * 20,
    ]
    sources, texts = zip(*pages, strict=True)
    df = make_documents(
        nothing_is_small,
        texts,
        [i % 3 or None for i in range(len(pages))],
        source=sources,
    )
    filtered_df = filter_by_quality(df)
    assert_columns_preserved(filtered_df, df)
    expected_counts = {
        host: n_pages - n_failed
        for host, (n_failed, n_pages) in host_counts.items()
        if host != "spam.net"
    } | {None: 1}
    assert dict(filtered_df.groupBy("source").count().collect()) == expected_counts
    failure_rates = {
        row["domain"]: row["host_failure_rate"] for row in rows(evaluate_quality(df))
    }
    assert (
        0.1 < failure_rates["good0.org"] < failure_rates["tiny.net"] < 0.5
        and 0.85 < failure_rates["spam.net"] < 0.9
    )


def test_fit_beta_prior_recovers_generating_distribution(spark):
    rng = np.random.default_rng(1)
    host_sizes = rng.integers(1, 60, 5000)
    host_counts = np.column_stack(
        [host_sizes, rng.binomial(host_sizes, rng.beta(2, 8, len(host_sizes)))]
    ).tolist()
    assert fit_beta_prior(
        spark.createDataFrame(host_counts, "n_rows long, n_failed long")
    ) == pytest.approx((0.2, 10), rel=0.15)
    assert fit_beta_prior(
        spark.createDataFrame([(10, 3)], "n_rows long, n_failed long")
    ) == (0.3, STRONGEST_PRIOR)
