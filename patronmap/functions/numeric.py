"""Numeric and timestamp expressions with consistent handling of nulls, NaN and time zones."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400
MONEY_DECIMALS = 6


def _to_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def is_missing(value: Column | str) -> Column:
    """Return true for null or NaN. Infinite values do not count as missing."""
    return F.isnull(value) | F.isnan(value)


def is_finite(value: Column | str) -> Column:
    """Return false for null, NaN and infinite values; never returns null. Spark orders NaN above infinity."""
    return F.isnotnull(value) & (F.abs(_to_column(value).cast("double")) < math.inf)


def signed_log1p(value: Column | str) -> Column:
    """Compute sign(x) * ln(1 + |x|), a log transform that also handles negative spend."""
    x = _to_column(value).cast("double")
    return F.signum(x) * F.log1p(F.abs(x))


def to_cents(amount: Column | str) -> Column:
    """Convert an amount to whole cents, so sums that differ only by floating-point error compare equal."""
    return F.round(_to_column(amount) * 100)


def round_money(amount: Column) -> Column:
    """Round off floating-point error in a monetary sum or difference, so offsetting amounts net to exactly 0."""
    return F.round(amount, MONEY_DECIMALS)


def money_ratio(amount: Column | str, total: Column) -> Column:
    """Divide an amount by a monetary total, returning null if the total is 0 within floating-point tolerance."""
    return F.when(F.abs(total) >= 0.5 * 10**-MONEY_DECIMALS, _to_column(amount) / total)


def sum_or_zero(value: Column | str) -> Column:
    """Sum a column, returning 0 instead of null when there are no non-null values."""
    return F.coalesce(F.sum(value), F.lit(0))


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return whole seconds between two TIMESTAMP_NTZ values, unaffected by DST in the session time zone."""
    return (_to_column(end) - _to_column(start)).cast("bigint")


def whole_days_between(start: Column | str, end: Column | str) -> Column:
    """Count full 24-hour periods between two timestamps, unlike ``datediff``, which counts calendar days."""
    return F.floor(seconds_between(start, end) / SECONDS_PER_DAY)
