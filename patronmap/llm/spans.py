"""Column functions for spans: structs of ``start`` (inclusive) and ``end`` (exclusive), in 0-based code points."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

SPANS_TYPE = "array<struct<start: int, end: int>>"
PAGE_CHARS = 512


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once. Inside a lambda, Spark would re-evaluate it per element."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def _make_span(start: Column, end: Column) -> Column:
    return F.struct(start.alias("start"), end.alias("end"))


def merge_spans(spans: Column) -> Column:
    """Merge overlapping and adjacent spans, and return them in sorted order.

    With starts and ends sorted independently, a gap occurs exactly where a start is greater than the previous end.
    """

    def merge(starts: Column, ends: Column) -> Column:
        merged_starts = F.filter(
            starts, lambda start, i: F.coalesce(start > F.get(ends, i - 1), F.lit(True))
        )
        merged_ends = F.filter(
            ends, lambda end, i: F.coalesce(F.get(starts, i + 1) > end, F.lit(True))
        )
        return F.zip_with(merged_starts, merged_ends, _make_span)

    sorted_bounds = bind_once(
        spans,
        lambda arr: _make_span(F.sort_array(arr["start"]), F.sort_array(arr["end"])),
    )
    return bind_once(
        sorted_bounds, lambda bounds: merge(bounds["start"], bounds["end"])
    )


def total_span_length(spans: Column) -> Column:
    """Return the total length of the spans, which must not overlap."""
    return F.aggregate(
        spans,
        F.lit(0).cast("long"),
        lambda total, span: total + span["end"] - span["start"],
    )


def replace_spans(text: Column, spans: Column, replacement: str) -> Column:
    """Merge the spans and replace each resulting range of ``text`` with ``replacement``.

    Seeking to a code point requires scanning all preceding bytes, so the text is first split into fixed-size pages.
    This keeps the cost linear even for very long texts with many spans.
    """

    def substring(pages: Column, start: Column, end: Column) -> Column:
        first, last = ((offset / PAGE_CHARS).cast("int") for offset in (start, end))
        return F.array_join(F.slice(pages, first + 1, last - first + 1), "").substr(
            start % PAGE_CHARS + 1, end - start
        )

    def splice(pages: Column, merged: Column) -> Column:
        starts = F.concat(F.array(F.lit(0)), merged["end"])
        ends = F.concat(merged["start"], F.array(F.length(text)))
        return F.array_join(
            F.zip_with(starts, ends, lambda start, end: substring(pages, start, end)),
            replacement,
        )

    all_pages = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{PAGE_CHARS}}}"), 0)
    return bind_once(
        all_pages,
        lambda pages: bind_once(
            merge_spans(spans), lambda merged: splice(pages, merged)
        ),
    )
