"""String expressions for encoding repair, value mapping and segment labels."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

REPLACEMENT_CHARACTER = "�"


def _replace(text: Column, old: str, new: str) -> Column:
    return F.replace(text, F.lit(old), F.lit(new))


def drop_invalid_utf8(raw_bytes: Column) -> Column:
    """Decode bytes as UTF-8, dropping only the bytes that are not part of a valid sequence.

    Spark can only replace invalid bytes with U+FFFD. To remove those while preserving any U+FFFD in the original
    text, existing occurrences are escaped first and restored afterwards.
    """
    text = raw_bytes.cast("string")
    escaped = _replace(_replace(text, "~", "~0"), REPLACEMENT_CHARACTER, "~1")
    repaired = _replace(F.make_valid_utf8(escaped), REPLACEMENT_CHARACTER, "")
    restored = _replace(_replace(repaired, "~1", REPLACEMENT_CHARACTER), "~0", "~")
    return F.when(F.is_valid_utf8(text), text).otherwise(restored)


def map_values(key: Column, mapping: Mapping[str, str] | Mapping[int, str]) -> Column:
    """Look up each key in a small mapping, returning null for missing keys."""
    if not mapping:
        return F.lit(None).cast("string")
    return F.try_element_at(
        F.create_map(*(F.lit(item) for pair in mapping.items() for item in pair)), key
    )


def segment_letter(position: Column) -> Column:
    """Convert a one-based position to a letter label: A to Z, then AA, AB and so on, up to ZZ."""
    prefix = F.when(position > 26, F.char(F.floor((position - 27) / 26) + ord("A")))
    return F.concat_ws("", prefix, F.char(F.pmod(position - 1, F.lit(26)) + ord("A")))
