"""Validity and consistency checks for the stored features, scores, segments and saved model."""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterable
from functools import cache, reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronmap.config import DEFAULTS, Settings
from patronmap.errors import DataError, MissingInputError
from patronmap.functions.numeric import is_finite, is_missing, sum_or_zero
from patronmap.operators.agreement import label_agreement
from patronmap.operators.scoring import score_customers
from patronmap.operators.validation import MONEY_COLUMNS, compare_key_sets
from patronmap.small_tables import create_small_table
from patronmap.sources.model_store import load_model
from patronmap.sources.schemas import (
    FEATURES,
    CUSTOMER_KEY,
    SCORES,
    SEGMENTS,
    Table,
    require_columns,
)
from patronmap.sources.store import TableStore

RESCORING_CHECK = "rescoring_agrees"

_log = logging.getLogger(__name__)


def check_stage_outputs(
    store: TableStore, settings: Settings = DEFAULTS, version: str | None = None
) -> DataFrame:
    """Return one row per check (check_name, failures, passed), using the given model version or the latest.

    Checks run independently of one another. If a table or model is missing, or lacks a required column
    or field, the affected check reports a single failure and the cause is logged.
    """
    k = settings.clustering.k
    components = settings.pca.min_components
    read_table = cache(store.read)
    get_model = cache(lambda: load_model(store, version))

    def build_result(failures: int) -> DataFrame:
        return create_small_table(
            store.spark, [(failures, not failures)], "failures bigint, passed boolean"
        )

    def check_features() -> DataFrame:
        numeric_cols = (*MONEY_COLUMNS, *settings.features.model_columns)
        require_columns(read_table(FEATURES), numeric_cols, FEATURES.name)
        invalid_conditions = [
            F.col("frequency") < 1,
            F.col("recency") < 0,
            *(~is_finite(name) for name in numeric_cols),
        ]
        return _count_invalid_rows(read_table(FEATURES), invalid_conditions)

    def check_scores() -> DataFrame:
        require_columns(
            read_table(SCORES),
            [f"pc{i}" for i in range(1, components + 1)],
            SCORES.name,
        )
        return _count_invalid_rows(
            read_table(SCORES), map(is_missing, read_table(SCORES).columns)
        )

    def check_keys_match_features(table: Table) -> DataFrame:
        return _count_failures(
            compare_key_sets(read_table(FEATURES), {table.name: read_table(table)}),
            F.count("*"),
        )

    def check_rescoring() -> DataFrame:
        stored_segments = read_table(SEGMENTS).select(
            CUSTOMER_KEY, F.col("segment").alias("stored")
        )
        agreement = label_agreement(
            score_customers(read_table(FEATURES), get_model()).join(
                stored_segments, CUSTOMER_KEY
            ),
            "segment",
            "stored",
        )
        return agreement.select(
            (F.col("customers") - F.col("agreeing")).alias("failures"), "passed"
        )

    checks: dict[str, Callable[[], DataFrame]] = {
        "features_valid": check_features,
        "scores_valid": check_scores,
        "segments_valid": lambda: _count_invalid_rows(
            read_table(SEGMENTS), [F.isnull("segment"), ~F.col("k").eqNullSafe(k)]
        ),
        "scores_match_features": lambda: check_keys_match_features(SCORES),
        "segments_match_features": lambda: check_keys_match_features(SEGMENTS),
        "segment_count": lambda: _count_failures(
            read_table(SEGMENTS), F.abs(F.count_distinct("segment") - k)
        ),
        "model_shape": lambda: build_result(
            int(
                len(get_model().centers) != k
                or get_model().pca.n_components < components
            )
        ),
        RESCORING_CHECK: check_rescoring,
    }
    results = []
    for name, check in checks.items():
        try:
            result = check()
        except (DataError, MissingInputError) as error:
            _log.error("Check %s failed: %s", name, error)
            result = build_result(1)
        results.append(
            result.select(F.lit(name).alias("check_name"), "failures", "passed")
        )
    return reduce(DataFrame.union, results)


def _count_failures(df: DataFrame, failure_count: Column) -> DataFrame:
    return df.agg(failure_count.alias("failures"), (failure_count == 0).alias("passed"))


def _count_invalid_rows(
    df: DataFrame, invalid_conditions: Iterable[Column]
) -> DataFrame:
    """Count the rows that match any of the conditions or have a duplicate key."""
    counts_by_key = df.groupBy(CUSTOMER_KEY).agg(
        F.count("*").alias("rows"),
        F.count_if(reduce(or_, invalid_conditions)).alias("faulty"),
    )
    return _count_failures(
        counts_by_key,
        sum_or_zero(
            F.when(F.col("rows") > 1, F.col("rows")).otherwise(F.col("faulty"))
        ),
    )
