"""Reshape feature tables to long format so that a single aggregation covers all features."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronmap.sources.schemas import require_columns


def unpivot_features(
    df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot ``columns`` into (feature, value) rows, retaining the ``keep`` columns as identifiers."""
    require_columns(df, (*keep, *columns), "the table")
    numeric_df = df.select(*keep, *(F.col(name).cast("double") for name in columns))
    return numeric_df.unpivot(list(keep), list(columns), "feature", "value")
