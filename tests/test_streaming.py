"""Tests that streaming jobs match batch results regardless of arrival order, micro-batch boundaries and restarts."""

import random
import shutil
import time
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from patronmap.config import Settings, StreamSettings
from patronmap.errors import DataError
from patronmap.queries import streams
from patronmap.queries.lines import union_lines
from patronmap.queries.revenue import DAILY_REVENUE_SQL
from patronmap.session import run_concurrently
from patronmap.small_tables import create_small_table
from patronmap.sources.model_store import load_model
from patronmap.sources.schemas import INVOICE_EXPORTS, INVOICE_LINES, NEW_CUSTOMERS
from patronmap.sources.store import TableStore
from patronmap.streaming import jobs
from patronmap.streaming.tables import (
    IncrementalAggregateTable,
    FingerprintStore,
    fingerprint,
    read_stream,
)
from tests.samples import EDGE_CASE_RECORDS, invoice_lines, make_line
from tests.support import assert_matches_sql, physical_plan, rows, read_stored_table


@pytest.fixture
def run_in_pieces(odd_dir, store, monkeypatch):
    """Stream a table to a job as four shuffled files, injecting one failure between a write and its commit."""

    def run(table, job, patch_target, writer_name):
        input_store = store.folder("inputs")
        source_table = pq.read_table(f"{odd_dir}/{table.name}.parquet")
        shuffled_indices = random.Random(1).sample(
            range(source_table.num_rows), source_table.num_rows
        )
        Path(input_store.path(table.name)).mkdir(parents=True)

        def write_chunks_and_run(*chunk_ids):
            for chunk_id in chunk_ids:
                pq.write_table(
                    source_table.take(shuffled_indices[chunk_id::4]),
                    f"{input_store.path(table.name)}/{chunk_id}.parquet",
                )
            return job(read_stream(input_store, table, max_files=1), store)

        original_write = getattr(patch_target, writer_name)

        def write_then_fail(*args):
            original_write(*args)
            raise InterruptedError("stopped for the test")

        write_chunks_and_run(0)
        with monkeypatch.context() as patch:
            patch.setattr(patch_target, writer_name, write_then_fail)
            with pytest.raises(StreamingQueryException, match="stopped for the test"):
                write_chunks_and_run(1)
        return write_chunks_and_run(2, 3)

    return run


def test_clean_lines_match_batch(run_in_pieces, odd_dir, store):
    cleaned_dfs = run_in_pieces(
        INVOICE_EXPORTS, jobs.clean_deliveries, jobs, "append_batch"
    )
    assert_matches_sql(
        union_lines(*cleaned_dfs, "line_type"), streams.DELIVERED_LINES_SQL, odd_dir
    )
    quarantined = [
        (bytes(row.raw_line), row.reject_reason)
        for row in read_stored_table(store, "rejected_records").collect()
    ]
    assert sorted(quarantined) == sorted(
        record for record in EDGE_CASE_RECORDS.items() if record[1]
    )


def test_daily_revenue_matches_batch(run_in_pieces, odd_dir):
    daily_df = run_in_pieces(
        INVOICE_LINES, jobs.track_daily_revenue, IncrementalAggregateTable, "upsert"
    )
    assert_matches_sql(daily_df, DAILY_REVENUE_SQL, odd_dir)


def test_customer_totals_match_batch(run_in_pieces, odd_dir):
    customers_df = run_in_pieces(
        INVOICE_LINES, jobs.track_customers, IncrementalAggregateTable, "upsert"
    )
    assert_matches_sql(customers_df, streams.CURRENT_RFM_SQL, odd_dir)


def test_scoring_matches_batch(spark, run_in_pieces, odd_dir, store):
    input_store = TableStore(spark, odd_dir)
    model = load_model(input_store)
    scored_df = run_in_pieces(
        NEW_CUSTOMERS,
        lambda stream_df, output_store: jobs.score_customer_stream(
            stream_df, model, output_store
        ),
        jobs,
        "append_batch",
    )
    assert_matches_sql(scored_df, streams.SCORED_REQUESTS_SQL, odd_dir)
    assert (
        scored_df.count() + read_stored_table(store, "rejected_customers").count()
        == input_store.read(NEW_CUSTOMERS).count()
    )
    with pytest.raises(DataError, match="tenure_days"):
        jobs.score_customer_stream(
            read_stream(input_store, NEW_CUSTOMERS).drop("tenure_days"), model, store
        )


def test_processing_time_trigger_ingests_new_files_until_stopped(spark, store):
    settings = Settings(streams=StreamSettings(trigger_seconds=1))
    store.write(INVOICE_LINES.name, invoice_lines(spark, [make_line("1")]))

    def append_and_stop_query():
        deadline = time.monotonic() + 60
        while not spark.streams.active and time.monotonic() < deadline:
            time.sleep(0.1)
        (query,) = spark.streams.active
        query.processAllAvailable()
        store.append(
            INVOICE_LINES.name, invoice_lines(spark, [make_line("1"), make_line("2")])
        )
        query.processAllAvailable()
        query.stop()

    job = partial(
        jobs.track_daily_revenue, read_stream(store, INVOICE_LINES), store, settings
    )
    daily_df, _ = run_concurrently(spark, job, append_and_stop_query)
    assert rows(daily_df.select("revenue", "invoices")) == [(2, 2)]


def test_deduplicates_rows_before_shuffle(spark, store):
    duplicates_df = invoice_lines(
        spark,
        [make_line()] * 5000
        + [make_line("2"), make_line(None, "2"), make_line("2", None)],
    )
    unseen_df = FingerprintStore(store, "lines").unseen(
        duplicates_df.select(
            *fingerprint(duplicates_df.columns), F.lit(1).alias("part")
        ),
        0,
    )
    assert unseen_df.count() == 4
    assert "HashAggregate" in physical_plan(unseen_df).partition("Exchange")[2]


def test_fingerprint_lookup_reads_only_matching_partitions(spark, store):
    fingerprint_store = FingerprintStore(store, "lines")
    ddl = "high long, low long, part int"
    fingerprint_store.record(
        create_small_table(spark, [(1, 1, 202401), (2, 2, 202402)], ddl), 0
    )
    unseen_df = fingerprint_store.unseen(
        create_small_table(
            spark, [(2, 2, 202402), (2, 3, 202402), (4, 4, 202403)], ddl
        ),
        1,
    )
    assert rows(unseen_df) == [(2, 3, 202402), (4, 4, 202403)]
    assert {Path(path).parents[1].name for path in unseen_df.inputFiles()} == {
        "part=202402"
    }


def test_small_batch_writes_only_changed_customers_and_no_string_columns(spark, store):
    input_store = store.folder("inputs")
    output_store = store.folder("output")

    def run_batch_and_snapshot_files(lines):
        input_store.append(INVOICE_LINES.name, invoice_lines(spark, lines))
        assert (
            jobs.track_customers(
                read_stream(input_store, INVOICE_LINES), output_store
            ).count()
            == 500
        )
        return {
            path: path.read_bytes()
            for path in Path(output_store.root).rglob("part-*.parquet")
        }

    files_before = run_batch_and_snapshot_files(
        [make_line(str(i), customer=i) for i in range(500)]
    )
    files_after = run_batch_and_snapshot_files(
        [make_line("7", customer=7), make_line("late", customer=8)]
    )
    assert files_before.items() <= files_after.items()
    added_tables = [
        pq.read_table(path)
        for path in files_after.keys() - files_before.keys()
        if "customer_totals.parquet" in path.parts
    ]
    assert [
        key for table in added_tables for key in table["customer_id"].to_pylist()
    ] == [8]
    assert not any(
        "string" in map(str, pq.read_schema(path).types) for path in files_after
    )
    assert not list(Path(output_store.root).rglob("state"))


class TestUpsert:
    @pytest.fixture
    def upsert(self, spark, store):
        totals_table = IncrementalAggregateTable(
            store, "totals", "key", {"total": F.sum}, compact_every=3
        )

        def upsert_and_read(batch_id, *updates):
            batch_df = create_small_table(spark, updates, "key int, total long")
            totals_table.upsert(batch_df, batch_id)
            return rows(totals_table.read(batch_df.schema))

        upsert_and_read(0, (1, 10), (2, 20), (3, 30))
        return upsert_and_read

    def test_updates_accumulate_and_compaction_supersedes_earlier_batches(
        self, upsert, store
    ):
        assert upsert(1, (3, 1), (5, 50)) == [(1, 10), (2, 20), (3, 31), (5, 50)]
        assert upsert(3, (3, 1)) == [(1, 10), (2, 20), (3, 32), (5, 50)]
        for batch_id in (0, 1):
            shutil.rmtree(Path(store.path("totals"), f"batch={batch_id}"))
        assert upsert(4, (1, 1)) == [(1, 11), (2, 20), (3, 32), (5, 50)]

    def test_replay_repairs_partial_write_and_is_idempotent(self, upsert, store):
        upsert(1, (3, 1))
        Path(store.path("totals"), "batch=1/whole=false/_SUCCESS").unlink()
        assert upsert(1, (3, 1)) == upsert(1, (3, 1)) == [(1, 10), (2, 20), (3, 31)]
