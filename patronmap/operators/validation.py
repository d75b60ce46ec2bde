"""Data-quality rules.

Each validator counts the violations of all its rules in a single aggregation and returns them as a DataFrame, so
one run reports every failure. ``raise_on_violations`` turns that report into an error. The two line tables are
too large for a separate validation scan, so jobs check them inline with row-level guards instead.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronmap.config import DEFAULTS, MODEL_FEATURES, CleaningRules
from patronmap.errors import DataError
from patronmap.functions.numeric import is_finite, is_missing
from patronmap.operators.cleaning import is_cancellation
from patronmap.sources.schemas import (
    CUSTOMER_KEY,
    SEGMENTS,
    require_columns,
    require_numeric_key,
)

SALE_COLUMNS = (
    "customer_id",
    "invoice_no",
    "invoice_date",
    "quantity",
    "unit_price",
    "amount",
)
CANCELLATION_COLUMNS = ("customer_id", "invoice_no", "quantity", "unit_price", "amount")
MONEY_COLUMNS = ("gross_monetary", "net_monetary")


class ValidationRule(NamedTuple):
    """A named rule on a column. ``violations`` is an aggregate expression that counts its violations."""

    name: str
    column: str
    violations: Column


def count_violations(df: DataFrame, rules: Sequence[ValidationRule]) -> DataFrame:
    """Return one row per rule, with the columns rule, column_name, violations and passed."""
    counts = df.agg(
        F.array(*(rule.violations.cast("bigint") for rule in rules)).alias("counts")
    )
    return counts.select(F.posexplode("counts").alias("place", "violations")).select(
        F.get(F.lit([rule.name for rule in rules]), "place").alias("rule"),
        F.get(F.lit([rule.column for rule in rules]), "place").alias("column_name"),
        "violations",
        (F.col("violations") == 0).alias("passed"),
    )


def raise_on_violations(
    report: DataFrame, label: str, allow_empty: bool = False
) -> None:
    """Raise a ``DataError`` listing every failed rule in a validation report, if there are any."""
    failures = [
        f"{row.rule} on {row.column_name}: {row.violations:,}"
        for row in report.collect()
        if not row.passed and not (allow_empty and row.rule == "empty_table")
    ]
    if failures:
        raise DataError(f"{label} is not valid. " + "; ".join(failures))


def _is_null_or_nan(df: DataFrame, column: str) -> Column:
    is_floating_point = df.schema[column].dataType.typeName() in ("double", "float")
    return is_missing(column) if is_floating_point else F.isnull(column)


def _missing_rules(df: DataFrame, columns: Sequence[str]) -> list[ValidationRule]:
    return [
        ValidationRule("missing", name, F.count_if(_is_null_or_nan(df, name)))
        for name in columns
    ]


def _finite_rules(columns: Sequence[str]) -> list[ValidationRule]:
    return [
        ValidationRule("not_finite", name, F.count_if(~is_finite(name)))
        for name in columns
    ]


def _key_rules(df: DataFrame) -> list[ValidationRule]:
    return [
        ValidationRule("empty_table", CUSTOMER_KEY, F.count("*") == 0),
        ValidationRule(
            "repeated_key",
            CUSTOMER_KEY,
            F.count(CUSTOMER_KEY) - F.count_distinct(CUSTOMER_KEY),
        ),
        *_missing_rules(df, [CUSTOMER_KEY]),
    ]


def validate_keyed_table(
    df: DataFrame, columns: Sequence[str] = (), label: str = "the table"
) -> DataFrame:
    """Check that the columns exist, the table is not empty, and the customer key is unique and non-null."""
    require_columns(df, (CUSTOMER_KEY, *columns), label)
    return count_violations(df, _key_rules(df))


def validate_join_cardinality(joined_df: DataFrame, source_df: DataFrame) -> DataFrame:
    """Check that a join preserved the source row count and key uniqueness."""
    expected_rows = source_df.count()
    return count_violations(
        joined_df,
        [
            *_key_rules(joined_df),
            ValidationRule(
                "row_count", CUSTOMER_KEY, F.abs(F.count("*") - expected_rows)
            ),
        ],
    )


def validate_customer_features(
    features: DataFrame, complete: Sequence[str] = MODEL_FEATURES
) -> DataFrame:
    """Check for a unique numeric key, no missing values in ``complete``, valid ranges and finite monetary values."""
    require_columns(
        features,
        (CUSTOMER_KEY, "recency", "frequency", *MONEY_COLUMNS, *complete),
        "the feature table",
    )
    require_numeric_key(features, "the feature table")
    range_rules = [
        ValidationRule("out_of_range", "frequency", F.count_if(F.col("frequency") < 1)),
        ValidationRule("out_of_range", "recency", F.count_if(F.col("recency") < 0)),
    ]
    rules = [
        *_key_rules(features),
        *_missing_rules(features, complete),
        *range_rules,
        *_finite_rules(MONEY_COLUMNS),
    ]
    return count_violations(features, rules)


def validate_scoring_input(
    customers: DataFrame, feature_cols: Sequence[str]
) -> DataFrame:
    """Check for duplicate keys, and for missing or non-finite values in each model feature."""
    require_columns(customers, (CUSTOMER_KEY, *feature_cols), "the scoring input")
    rules = [
        *_key_rules(customers),
        *_missing_rules(customers, feature_cols),
        *_finite_rules(feature_cols),
    ]
    return count_violations(customers, rules)


def validate_monthly_features(
    monthly_features: DataFrame, feature_cols: Sequence[str]
) -> DataFrame:
    """Check that keys are unique within each snapshot_month and that every model feature is finite."""
    require_columns(
        monthly_features,
        ("snapshot_month", CUSTOMER_KEY, *feature_cols),
        "the monthly features",
    )
    unique_key_rule = ValidationRule(
        "repeated_key",
        CUSTOMER_KEY,
        F.count("*") - F.count_distinct("snapshot_month", CUSTOMER_KEY),
    )
    return count_violations(
        monthly_features, [unique_key_rule, *_finite_rules(feature_cols)]
    )


def validate_pc_scores(
    scores: DataFrame, components: int = DEFAULTS.pca.min_components
) -> DataFrame:
    """Check for at least ``components`` score columns, a unique key, and finite values in every non-key column."""
    require_columns(
        scores,
        (CUSTOMER_KEY, *(f"pc{i}" for i in range(1, components + 1))),
        "the score table",
    )
    score_cols = [name for name in scores.columns if name != CUSTOMER_KEY]
    return count_violations(scores, [*_key_rules(scores), *_finite_rules(score_cols)])


def validate_score_coverage(
    features: DataFrame, scores: DataFrame, components: int
) -> DataFrame:
    """Check in one aggregation that each customer with features has exactly one finite score row, and others none."""
    score_cols = [f"pc{i}" for i in range(1, components + 1)]
    require_columns(scores, (CUSTOMER_KEY, *score_cols), "the score table")
    is_scored = F.col("scored")
    combined = scores.withColumn("scored", F.lit(True)).unionByName(
        features.select(CUSTOMER_KEY), allowMissingColumns=True
    )
    counts_by_key = combined.groupBy(CUSTOMER_KEY).agg(
        F.count(is_scored).alias("scores"),
        F.count_if(is_scored.isNull()).alias("features"),
        *(F.count_if(is_scored & ~is_finite(name)).alias(name) for name in score_cols),
    )
    rules = [
        ValidationRule("empty_table", CUSTOMER_KEY, F.count("*") == 0),
        ValidationRule("repeated_key", CUSTOMER_KEY, F.count_if(F.col("scores") > 1)),
        ValidationRule(
            "unshared_key", CUSTOMER_KEY, F.count_if(F.least("scores", "features") == 0)
        ),
        *_missing_rules(scores, [CUSTOMER_KEY]),
        *(
            ValidationRule("not_finite", name, F.count_if(F.col(name) > 0))
            for name in score_cols
        ),
    ]
    return count_violations(counts_by_key, rules)


def validate_clusters(segments: DataFrame, k: int = DEFAULTS.clustering.k) -> DataFrame:
    """Check for a unique key, a label on every row, and exactly ``k`` distinct labels."""
    require_columns(segments, SEGMENTS.required, "the cluster table")
    label_count_rule = ValidationRule(
        "label_count", "segment", F.abs(F.count_distinct("segment") - k)
    )
    return count_violations(
        segments,
        [
            *_key_rules(segments),
            *_missing_rules(segments, ["segment"]),
            label_count_rule,
        ],
    )


def validate_transactions(sales: DataFrame) -> DataFrame:
    """Check that sale lines have positive quantities and prices. Nulls pass."""
    require_columns(sales, SALE_COLUMNS, "the sale line table")
    rules = [
        ValidationRule("not_positive", name, F.count_if(F.col(name) <= 0))
        for name in ("quantity", "unit_price")
    ]
    return count_violations(sales, rules)


def validate_cancellations(
    cancellations: DataFrame, rules: CleaningRules = DEFAULTS.cleaning
) -> DataFrame:
    """Check that every invoice number has the cancellation prefix. An empty table passes."""
    require_columns(cancellations, CANCELLATION_COLUMNS, "the cancellation table")
    prefix_rule = ValidationRule(
        "cancellation_prefix", "invoice_no", F.count_if(~is_cancellation(rules))
    )
    return count_violations(cancellations, [prefix_rule])


def _assert_rows(df: DataFrame, is_invalid: Column, message: str) -> DataFrame:
    error_message = F.concat(
        F.lit(f"{message}, on invoice "), F.coalesce("invoice_no", F.lit("null"))
    )
    return df.filter(
        F.when(is_invalid, F.raise_error(error_message).cast("boolean")).otherwise(True)
    )


def guard_sales(sales: DataFrame) -> DataFrame:
    """Return the sale lines with a lazy assertion that fails the job on a non-positive quantity or price."""
    require_columns(sales, SALE_COLUMNS, "the sale line table")
    is_invalid = (F.col("quantity") <= 0) | (F.col("unit_price") <= 0)
    return _assert_rows(
        sales, is_invalid, "A sale line's quantity or price is not positive"
    )


def guard_cancellations(
    cancellations: DataFrame, rules: CleaningRules = DEFAULTS.cleaning
) -> DataFrame:
    """Return the cancellations with a lazy assertion that fails the job on a missing cancellation prefix."""
    require_columns(cancellations, CANCELLATION_COLUMNS, "the cancellation table")
    message = f"A cancellation line lacks the prefix '{rules.cancellation_prefix}'"
    return _assert_rows(cancellations, ~is_cancellation(rules), message)


def validate_raw_lines(
    raw_lines: DataFrame, rules: CleaningRules = DEFAULTS.cleaning
) -> DataFrame:
    """Check raw lines against the sale and cancellation rules, reporting rows checked and violations per rule."""
    require_columns(
        raw_lines, ("invoice_no", "quantity", "unit_price"), "invoice lines"
    )
    lacks_prefix = ~is_cancellation(rules)
    quantity = F.col("quantity")
    price = F.col("unit_price")
    conditions_by_rule = {
        "positive_quantity": (lacks_prefix & F.isnotnull(quantity), quantity <= 0),
        "positive_unit_price": (lacks_prefix & ~is_missing(price), price <= 0),
        "cancellation_prefix": (quantity < 0, lacks_prefix),
    }
    results = (
        F.struct(
            F.lit(rule).alias("rule"),
            F.count_if(in_scope).alias("checked_rows"),
            F.count_if(in_scope & is_invalid).alias("violations"),
        )
        for rule, (in_scope, is_invalid) in conditions_by_rule.items()
    )
    report = raw_lines.agg(F.array(*results).alias("results")).select(
        F.inline("results")
    )
    return report.withColumn("passed", F.col("violations") == 0)


def profile_nulls(df: DataFrame) -> DataFrame:
    """Return the total row count and the number of null or NaN values for each column."""
    missing_counts = F.array(
        *(F.count_if(_is_null_or_nan(df, name)) for name in df.columns)
    )
    counts = df.agg(
        F.count("*").alias("total_rows"),
        F.map_from_arrays(F.lit(df.columns), missing_counts).alias("gaps"),
    )
    exploded = counts.select(
        "total_rows", F.explode("gaps").alias("column_name", "missing")
    )
    return exploded.select("column_name", "total_rows", "missing")


def compare_key_sets(
    base_df: DataFrame, compared_tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Return the keys that are 'missing' from or 'extra' in each compared table, relative to the base table.

    All comparisons share one shuffle: each table sets its own bit in a per-key membership bitmask.
    """
    keys = base_df.select(CUSTOMER_KEY, F.lit(1).alias("seen"))
    for bit, df in enumerate(compared_tables.values(), start=1):
        keys = keys.union(df.select(CUSTOMER_KEY, F.lit(1 << bit)))
    in_base = F.getbit("seen", F.lit(0))
    return (
        keys.groupBy(CUSTOMER_KEY)
        .agg(F.bit_or("seen").alias("seen"))
        .select(
            "*",
            F.posexplode(F.lit(list(compared_tables))).alias("place", "compared_table"),
        )
        .filter(F.getbit("seen", F.col("place") + 1) != in_base)
        .select(
            "compared_table",
            CUSTOMER_KEY,
            F.when(in_base == 1, "missing").otherwise("extra").alias("side"),
        )
    )
