"""Data quality checks for scoring input and for the customer tables written by earlier runs."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronmap.config import MODEL_FEATURES
from patronmap.operators import validation
from patronmap.plans import checks
from patronmap.queries.scoring import LABEL_AGREEMENT_SQL, LATEST_MODEL_SQL
from patronmap.sources.schemas import (
    CANCELLATION_LINES,
    FEATURES,
    CUSTOMER_KEY,
    NEW_CUSTOMERS,
    SALE_LINES,
    SCORES,
    SEGMENTS,
)
from patronmap.sources.store import TableStore, read_table


def _violations_sql(relation: str, rules: Iterable[tuple[str, str, str]]) -> str:
    return " UNION ALL ".join(
        f"""SELECT '{rule}' AS rule, '{column}' AS column_name, {count_expr} AS violations, violations = 0 AS passed
        FROM {relation}"""
        for rule, column, count_expr in rules
    )


def _finite_rules(*columns: str) -> list[tuple[str, str, str]]:
    return [
        ("not_finite", column, f"count(*) FILTER (isfinite({column}) IS NOT true)")
        for column in columns
    ]


_KEY_RULES = (
    ("empty_table", CUSTOMER_KEY, "(count(*) = 0)::BIGINT"),
    ("repeated_key", CUSTOMER_KEY, "count(customer_id) - count(DISTINCT customer_id)"),
    ("missing", CUSTOMER_KEY, "count(*) - count(customer_id)"),
)
_FEATURE_RULES = (
    *_KEY_RULES,
    *(
        ("missing", name, f"count(*) FILTER ({name} IS NULL OR isnan({name}))")
        for name in MODEL_FEATURES
    ),
    ("out_of_range", "frequency", "count(*) FILTER (frequency < 1)"),
    ("out_of_range", "recency", "count(*) FILTER (recency < 0)"),
    *_finite_rules(*validation.MONEY_COLUMNS),
)
CUSTOMER_VIOLATIONS_SQL = _violations_sql(NEW_CUSTOMERS.name, _FEATURE_RULES)


def validate_new_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the violations of each feature table rule in the scoring input."""
    return validation.validate_customer_features(
        read_table(spark, data_dir, NEW_CUSTOMERS)
    )


_STAGE_REPORTS = {
    FEATURES.name: _violations_sql(FEATURES.name, _FEATURE_RULES),
    SCORES.name: _violations_sql(
        SCORES.name, [*_KEY_RULES, *_finite_rules("pc1", "pc2", "pc3")]
    ),
    SEGMENTS.name: _violations_sql(
        SEGMENTS.name,
        [
            *_KEY_RULES,
            ("missing", "segment", "count(*) - count(segment)"),
            ("label_count", "segment", "abs(count(DISTINCT segment) - 3)"),
        ],
    ),
}
STAGE_VIOLATIONS_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, * FROM ({report})"
    for name, report in _STAGE_REPORTS.items()
)


def validate_stage_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count violations per rule in the stored stage tables, so a failed check can be traced to its column.

    The sale and cancellation line tables are validated as stored, and are skipped if missing from ``data_dir``.
    """
    store = TableStore(spark, data_dir)
    line_validators = {
        SALE_LINES: validation.validate_transactions,
        CANCELLATION_LINES: validation.validate_cancellations,
    }
    validators = {
        table: validate
        for table, validate in line_validators.items()
        if store.has(table.name)
    } | {
        FEATURES: validation.validate_customer_features,
        SCORES: validation.validate_pc_scores,
        SEGMENTS: validation.validate_clusters,
    }
    reports = {
        table: validate(store.read(table)) for table, validate in validators.items()
    }
    tagged_reports = (
        report.select(F.lit(table.name).alias("table_name"), "*")
        for table, report in reports.items()
    )
    return reduce(DataFrame.union, tagged_reports)


KEY_MISMATCHES_SQL = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS compared_table, customer_id,
        CASE WHEN compared.customer_id IS NULL THEN 'missing' ELSE 'extra' END AS side
    FROM stored_features AS base FULL JOIN {table} AS compared USING (customer_id)
    WHERE base.customer_id IS NULL OR compared.customer_id IS NULL"""
    for table in (SCORES.name, SEGMENTS.name)
)


def key_set_difference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer IDs that are missing or extra in the stored scores and segments, relative to the features."""
    compared_tables = {
        table.name: read_table(spark, data_dir, table) for table in (SCORES, SEGMENTS)
    }
    return validation.compare_key_sets(
        read_table(spark, data_dir, FEATURES), compared_tables
    )


_ALL_FINITE_SQL = " AND ".join(
    f"isfinite({name})" for name in (*validation.MONEY_COLUMNS, *MODEL_FEATURES)
)
STAGE_CHECKS_SQL = f"""
WITH unshared AS ({KEY_MISMATCHES_SQL}), counted(check_name, failures) AS (
    SELECT 'features_valid', count(*) FROM (
        SELECT * FROM stored_features
        QUALIFY count(*) OVER (PARTITION BY customer_id) > 1 OR frequency < 1 OR recency < 0
            OR ({_ALL_FINITE_SQL}) IS NOT true
    )
    UNION ALL SELECT 'scores_valid', count(*) FROM (
        SELECT * FROM stored_scores
        QUALIFY count(*) OVER (PARTITION BY customer_id) > 1 OR customer_id + pc1 + pc2 + pc3 IS NULL
    )
    UNION ALL SELECT 'segments_valid', count(*) FROM (
        SELECT * FROM stored_segments
        QUALIFY count(*) OVER (PARTITION BY customer_id) > 1 OR segment IS NULL OR k IS DISTINCT FROM 3
    )
    UNION ALL SELECT 'scores_match_features', count(*) FROM unshared WHERE compared_table = 'stored_scores'
    UNION ALL SELECT 'segments_match_features', count(*) FROM unshared WHERE compared_table = 'stored_segments'
    UNION ALL SELECT 'segment_count', abs(3 - count(DISTINCT segment)) FROM stored_segments
    UNION ALL SELECT 'model_shape', (len(centers) <> 3 OR n_components < 3)::BIGINT FROM {LATEST_MODEL_SQL}
)
SELECT *, failures = 0 AS passed FROM counted
UNION ALL SELECT 'rescoring_agrees', customers - agreeing, passed
FROM ({LABEL_AGREEMENT_SQL}) JOIN {LATEST_MODEL_SQL} USING (model_version)
"""


def check_stage_outputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that the stored features, scores, segments and latest model are valid and mutually consistent."""
    return checks.check_stage_outputs(TableStore(spark, data_dir))
