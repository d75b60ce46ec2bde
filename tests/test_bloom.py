"""Tests for the Bloom filter that drops unmatched stored lines before a merge shuffles them."""

import re

import pytest
from pyspark.sql import functions as F

from patronmap.operators.bloom import bloom_prefilter
from patronmap.plans.deliveries import filter_new_lines
from tests.samples import invoice_lines, make_line
from tests.support import physical_plan, rows


@pytest.mark.parametrize(("words", "most"), [(1, 5000), (256, 120)])
def test_no_false_negatives_even_when_saturated(spark, words, most):
    df = spark.range(5000).select(F.nullif(F.col("id"), F.lit(0)).alias("key"))
    retained_keys = {
        key
        for key, in bloom_prefilter(
            df, df.filter("key IS NULL OR key < 100"), ["key"], words
        ).collect()
    }
    assert retained_keys >= {None, *range(1, 100)}
    assert len(retained_keys) <= most


def test_stored_lines_are_filtered_before_shuffle(at_scale):
    stored_df = invoice_lines(
        at_scale, [make_line(str(invoice_no), code=None) for invoice_no in range(50)]
    )
    new_lines = [make_line("7"), make_line("70", code=None)]
    result_df = filter_new_lines(
        invoice_lines(at_scale, [make_line("7", code=None), *new_lines]), stored_df
    )
    assert re.search("BroadcastHashJoin .*LeftSemi.*_bits", physical_plan(result_df))
    assert rows(result_df) == new_lines
