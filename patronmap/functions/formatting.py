"""Display formatting for report tables. Nulls are preserved, and rounding is half-even."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronmap.functions.numeric import round_money


def thousands(value: Column) -> Column:
    """Format as an integer with thousands separators: '5,190'."""
    return F.format_number(F.bround(value), 0)


def pounds(value: Column) -> Column:
    """Format as whole pounds, with any minus sign first: '£1,743', '-£12'."""
    prefix = F.when(F.bround(value) < 0, "-£").otherwise("£")
    return F.concat(prefix, thousands(F.abs(value)))


def percent(share: Column) -> Column:
    """Format a fraction as a percentage with one decimal place: '26.0%'.

    Multiplying by 100 can perturb a rounding tie such as 0.0125, so floating-point error is rounded off first.
    """
    return F.concat(
        F.format_number(F.bround(F.round(share * 100, 11), 1), 1), F.lit("%")
    )


def format_fixed(value: Column, decimals: int) -> Column:
    """Format with thousands separators and ``decimals`` decimal places: '5,190.00'.

    The value is first rounded to six decimal places to remove floating-point error.
    """
    return F.format_number(F.bround(round_money(value), decimals), decimals)


def format_pounds(value: Column, decimals: int) -> Column:
    """Format as pounds with ``decimals`` decimal places and any minus sign first: '£1,743.50', '-£12'."""
    return F.replace(
        F.concat(F.lit("£"), format_fixed(value, decimals)), F.lit("£-"), F.lit("-£")
    )


def format_percent(share: Column) -> Column:
    """Format a fraction as a percentage with one decimal place and no thousands separators: '1250.0%'."""
    return F.concat(F.replace(format_fixed(share * 100, 1), F.lit(",")), F.lit("%"))


def day_count(days: Column) -> Column:
    """Format as whole days, truncating the fractional part: '15 d'."""
    return F.concat(days.cast("bigint").cast("string"), F.lit(" d"))


def shortened(text: Column, width: int = 35) -> Column:
    """Truncate text to ``width`` characters, including a trailing '...'."""
    truncated = F.concat(F.substring(text, 1, width - 3), F.lit("..."))
    return F.when(F.length(text) > width, truncated).otherwise(text)


def feature_label(name: Column) -> Column:
    """Strip the ``log_`` prefix and ``_winsor`` suffix from a feature name."""
    return F.regexp_replace(name, "log_|_winsor", "")


def format_report(
    df: DataFrame, formatters: Mapping[str, Callable[[Column], Column]]
) -> DataFrame:
    """Replace each column in ``formatters`` with its formatted value."""
    return df.withColumns(
        {name: formatter(F.col(name)) for name, formatter in formatters.items()}
    )
