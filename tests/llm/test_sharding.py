"""Tests for shard distribution, rebalancing and slot assignment under rendezvous hashing."""

import zlib
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from patronmap.errors import SettingsError
from patronmap.llm import queries
from patronmap.llm.sharding import assign_shards, rendezvous_shard, write_shards
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    rows_by_doc_id,
    make_documents,
    rows,
    read_sample_rows,
)


def assert_contiguous_slots(assignments):
    shard_sizes = Counter(row["shard"] for row in assignments)
    expected = [
        (shard, slot)
        for shard in sorted(shard_sizes)
        for slot in range(shard_sizes[shard])
    ]
    assert sorted((row["shard"], row["slot"]) for row in assignments) == expected


def test_shard_sizes_follow_weights_and_rebalancing_is_minimal(spark):
    weights = {
        "before": [1, 2, 1, 4],
        "grown": [1, 2, 1, 4, 2],
        "retired": [1, 0, 1, 4],
    }
    shard_columns = {
        name: rendezvous_shard(F.col("id"), shard_weights)
        for name, shard_weights in weights.items()
    }
    int_key_shard = rendezvous_shard(F.col("id").cast("int"), weights["before"])
    assignments = (
        spark.range(40_000)
        .withColumns(shard_columns | {"narrow": int_key_shard})
        .toArrow()
        .to_pandas()
    )
    shard_fractions = assignments.before.value_counts(normalize=True).sort_index()
    assert list(shard_fractions) == pytest.approx(
        [1 / 8, 2 / 8, 1 / 8, 4 / 8], abs=0.01
    )
    assert set(assignments.grown[assignments.grown != assignments.before]) == {4}
    assert (assignments.grown != assignments.before).mean() == pytest.approx(
        0.2, abs=0.01
    )
    assert (
        (assignments.retired != assignments.before) == (assignments.before == 1)
    ).all()
    assert (assignments.narrow == assignments.before).all()


def test_null_and_hot_keys_get_same_contiguous_slots_regardless_of_partitioning(spark):
    texts = [*EDGE_CASE_TEXTS, "x" * 500_000, *map(str, range(300))]
    df = make_documents(
        spark,
        texts * 2,
        [None, 7, *range(101)] * 6,
        shard=["mine"] * 618,
        order=["mine"] * 618,
    )
    assignments = rows(assign_shards(df, [1, 1, 3], tie_breakers=["text"]))
    assert_contiguous_slots(assignments)
    assert len({(row["doc_id"], row["shard"]) for row in assignments}) == 102
    assert {row["order"] for row in assignments} == {"mine"}
    other_session = spark.newSession()
    other_session.conf.set("spark.sql.shuffle.partitions", "37")
    repartitioned_assignments = rows(
        assign_shards(
            other_session.createDataFrame(df.toArrow()),
            [1, 1, 3],
            tie_breakers=["text"],
        )
    )
    assert sorted(map(repr, repartitioned_assignments)) == sorted(
        map(repr, assignments)
    )
    assert assign_shards(df.limit(0), [1]).count() == 0


def test_shard_files_contain_consecutive_slots(spark, tmp_path):
    write_shards(
        assign_shards(spark.range(500), [1, 1], key="id"),
        str(tmp_path / "shards"),
        slots_per_file=100,
    )
    slots_by_file = {
        path: pq.ParquetFile(path).read()["slot"].to_pylist()
        for path in tmp_path.glob("shards/*/*/*.parquet")
    }
    assert sum(map(len, slots_by_file.values())) == 500
    for path, slots in slots_by_file.items():
        first_slot = 100 * int(path.parent.name.removeprefix("block="))
        assert slots == list(range(first_slot, first_slot + len(slots)))


@pytest.mark.parametrize("weights", [[], [0], [1, -1], [float("nan")]])
def test_rejects_invalid_weights(spark, weights):
    with pytest.raises(SettingsError):
        rendezvous_shard(F.lit(1), weights)


def test_query_returns_metadata_and_shard_for_every_document(spark, small_dir):
    manifest = rows_by_doc_id(queries.shard_manifest(spark, small_dir))
    assert_contiguous_slots(manifest.values())
    assert {row["shard"] for row in manifest.values()} == set(range(8))
    for document in read_sample_rows(small_dir):
        row, content = manifest[document["doc_id"]], document["text"].encode()
        assert (row["size"], row["text_crc32"], row["law"]) == (
            len(content) + 1,
            zlib.crc32(content),
            "key",
        )
        assert row["grown_shard"] in (row["shard"], 8)
