"""Tests for export ingestion, table storage, model persistence and the shared working directory."""

import random
from dataclasses import replace
from datetime import datetime
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from patronmap import session
from patronmap.errors import DataError, MissingInputError, SettingsError
from patronmap.functions.text import drop_invalid_utf8
from patronmap.operators.cleaning import clean_lines
from patronmap.plans.deliveries import ingest_deliveries
from patronmap.plans.prepare import load_clean_lines, write_clean_lines
from patronmap.small_tables import (
    broadcast_if_small,
    collect_at_most,
    create_small_table,
)
from patronmap.sources.exports import (
    get_accepted_lines,
    summarize_description_repairs,
    parse_records,
    read_export_files,
)
from patronmap.sources.model_store import (
    load_model,
    load_models,
    models_to_df,
    save_models,
)
from patronmap.sources.schemas import (
    CANCELLATION_LINES,
    INVOICE_LINES,
    SALE_LINES,
    SAVED_MODELS,
    Table,
)
from patronmap.sources.store import TableStore
from tests.samples import (
    HEADER,
    EDGE_CASE_LINES,
    EDGE_CASE_RECORDS,
    make_export,
    invoice_lines,
    make_line,
)
from tests.support import assert_same_table, physical_plan, rows, read_stored_table


@pytest.fixture
def csv_store(store):
    return replace(store, format="csv")


class TestDeliveries:
    def test_assigns_expected_reject_reasons(self, spark):
        parsed_df = parse_records(make_export(spark, EDGE_CASE_RECORDS)).select(
            "raw_line", "reject_reason"
        )
        assert {
            bytes(raw): reason for raw, reason in parsed_df.collect()
        } == EDGE_CASE_RECORDS

    def test_casts_values_without_trimming(self, spark):
        expected = [
            make_line("1", "A1", "Mug", 2, "2025-02-03 09:05", 1.5, 41),
            make_line("1", "A1", "Mug", 2, "2025-02-03 09:05", 1.5, 41),
            make_line(
                "2",
                "007",
                'Cup, 12" tall',
                3,
                "2024-12-31 23:59",
                2.0,
                42,
                "Nerith, North",
            ),
            make_line("C3", None, None, -1, "2025-02-03 09:05", -0.25, 42, None),
            make_line("4", "A1", " L\\R ", None, "2025-02-03 09:05", None, None),
        ]
        parsed_df = parse_records(make_export(spark, list(EDGE_CASE_RECORDS)[:5]))
        assert_same_table(get_accepted_lines(parsed_df), invoice_lines(spark, expected))

    def test_drops_only_invalid_utf8_bytes(self, spark):
        # Fuzz with a random mix of valid, truncated, overlong and surrogate sequences.
        fragments = [
            bytes([byte])
            for byte in b"~01a\x80\x90\xa0\xbd\xbf\xc0\xc3\xe0\xe2\xed\xef\xf0\xf4\xf5\xff"
        ]
        fragments += [text.encode() for text in ("\ufffd", "é", "€", "🎁")]
        rng = random.Random(1)
        byte_strings = [
            b"".join(rng.choices(fragments, k=rng.randrange(9))) for _ in range(20_000)
        ]
        df = create_small_table(spark, [(raw,) for raw in byte_strings], "raw binary")
        for raw, text in df.select("raw", drop_invalid_utf8(F.col("raw"))).collect():
            assert text == raw.decode("utf-8", "ignore")

    def test_repair_summary_counts_only_bytes_dropped_from_description(self, spark):
        repairs_df = summarize_description_repairs(
            parse_records(make_export(spark, EDGE_CASE_RECORDS))
        ).filter("repaired_records > 0")
        assert rows(repairs_df) == [
            ("A3", "CRME \ufffd ~1 ", 2, 2, 4),
            ("A4", None, 1, 1, 2),
        ]

    def test_ingestion_accounts_for_every_record_and_is_idempotent(self, spark, store):
        exports_df = (
            make_export(spark, EDGE_CASE_RECORDS)
            .union(
                make_export(
                    spark, [], "day2.csv", HEADER.replace(b"CustomerID", b"CustomerId")
                )
            )
            .union(make_export(spark, [], "day3.csv", b"Sku,Units"))
        )
        ingest_deliveries(exports_df, store)
        lines_df = ingest_deliveries(exports_df, store)
        accepted_count = list(EDGE_CASE_RECORDS.values()).count(None)
        assert lines_df.count() == accepted_count
        assert rows(read_stored_table(store, "delivery_log")) == [
            (
                "day1.csv",
                True,
                1,
                accepted_count,
                len(EDGE_CASE_RECORDS) - accepted_count,
            ),
            ("day2.csv", True, 1, 0, 0),
            ("day3.csv", False, 1, 0, 0),
        ]
        quarantined = {
            bytes(row.raw_line): row.reject_reason
            for row in read_stored_table(store, "rejected_records").collect()
        }
        assert quarantined == {
            raw: reason for raw, reason in EDGE_CASE_RECORDS.items() if reason
        }

    def test_preserves_bytes_and_line_numbers_across_input_splits(
        self, spark, tmp_path
    ):
        records = [
            raw for raw in EDGE_CASE_RECORDS if b"\n" not in raw and len(raw) < 100
        ] * 5
        (tmp_path / "a.csv").write_bytes(b"\n".join([HEADER, *records]))
        (tmp_path / "b.csv").write_bytes(b"\r\n".join([HEADER, *records[:3]]) + b"\r\n")
        small_split_session = spark.newSession()
        small_split_session.conf.set("spark.sql.files.maxPartitionBytes", "700")
        expected_df = make_export(spark, records, "a.csv").union(
            make_export(spark, records[:3], "b.csv")
        )
        assert_same_table(
            read_export_files(small_split_session, str(tmp_path)), expected_df
        )


class TestTables:
    def test_csv_write_is_lossless_and_idempotent(self, spark, csv_store):
        raw_df = invoice_lines(spark, EDGE_CASE_LINES)
        write_clean_lines(raw_df, csv_store)
        write_clean_lines(raw_df, csv_store)
        for loaded_df, expected_df in zip(
            load_clean_lines(csv_store), clean_lines(raw_df), strict=True
        ):
            assert_same_table(loaded_df, expected_df)

    def test_csv_round_trip_preserves_special_characters(self, spark, csv_store):
        rng = random.Random(2)

        def random_text():
            characters = rng.choices('"\\,\n\r\t #aé\x00\ufeff', k=rng.randrange(5))
            return None if rng.random() < 0.1 else "".join(characters)

        notes_table = Table(
            "notes", {"first": "string", "number": "double", "last": "string"}
        )
        df = create_small_table(
            spark,
            [
                (random_text(), rng.expovariate(1) ** 9, random_text())
                for _ in range(20_000)
            ],
            notes_table.ddl,
        )
        csv_store.write(notes_table.name, df)
        assert rows(csv_store.read(notes_table)) == rows(df)

    def test_csv_columns_are_matched_by_name(self, spark, csv_store):
        raw_df = invoice_lines(spark, EDGE_CASE_LINES)
        csv_store.write(INVOICE_LINES.name, raw_df.select(*reversed(raw_df.columns)))
        assert_same_table(csv_store.read(INVOICE_LINES).select(*raw_df.columns), raw_df)

    @pytest.mark.parametrize("format", ["parquet", "csv"])
    def test_error_names_missing_table_or_column(self, spark, store, format):
        store = replace(store, format=format)
        with pytest.raises(MissingInputError, match="invoice_lines was not found"):
            store.read(INVOICE_LINES)
        store.write(
            INVOICE_LINES.name, invoice_lines(spark, [make_line()]).drop("unit_price")
        )
        with pytest.raises(DataError, match="unit_price"):
            store.read(INVOICE_LINES)

    @pytest.mark.parametrize("left_behind", ["", "_temporary"])
    def test_read_rejects_partially_written_table(self, store, left_behind):
        Path(store.path(INVOICE_LINES.name), left_behind).mkdir(parents=True)
        with pytest.raises(MissingInputError, match="partly written"):
            store.read(INVOICE_LINES)

    def test_empty_cancellation_table_passes_validation(self, spark, csv_store):
        write_clean_lines(invoice_lines(spark, [make_line()]), csv_store)
        assert [df.count() for df in load_clean_lines(csv_store)] == [1, 0]

    def test_invalid_stored_lines_raise_when_evaluated(self, spark, csv_store):
        sales_df, _ = clean_lines(invoice_lines(spark, [make_line("77")]))
        csv_store.write(SALE_LINES.name, sales_df.withColumn("quantity", F.lit(0)))
        csv_store.write(CANCELLATION_LINES.name, sales_df)
        for df, message in zip(
            load_clean_lines(csv_store),
            ("not positive", "lacks the prefix 'C'"),
            strict=True,
        ):
            with pytest.raises(Exception, match=f"{message}, on invoice 77"):
                df.count()


class TestModels:
    @pytest.fixture
    def model(self, spark, tiny_dir):
        return load_model(TableStore(spark, tiny_dir))

    def test_save_and_load_round_trip(self, store, model):
        model_with_metadata = replace(
            model,
            version="a/b 1.10",
            snapshot=datetime(2024, 3, 31, 1, 30),
            cluster_source="kmeans",
            diagnostics={"kmeans_jaccard": (0.1 + 0.2, 1 / 3)},
        )
        save_models(store, model_with_metadata)
        assert load_model(store) == model_with_metadata

    def test_save_overwrites_only_matching_version(self, store, model):
        save_models(
            store, replace(model, version="1.1"), replace(model, version="1.10")
        )
        save_models(store, replace(model, version="1.1", training_rows=7))
        assert [
            (loaded.version, loaded.training_rows) for loaded in load_models(store)
        ] == [
            ("1.1", 7),
            ("1.10", model.training_rows),
        ]

    def test_loads_latest_model_by_creation_time_then_version(self, store, model):
        older_model = replace(model, version="9", created_at=datetime(2000, 1, 1))
        save_models(
            store, older_model, replace(model, version="2"), replace(model, version="3")
        )
        assert load_model(store).version == "3"
        assert load_model(store, "9") == older_model

    def test_error_names_missing_model_or_field(self, spark, store, model):
        with pytest.raises(MissingInputError, match="saved_models"):
            load_model(store)
        store.write(
            SAVED_MODELS.name,
            models_to_df(spark, [model]).withColumn(
                "n_components", F.lit(None).cast("int")
            ),
        )
        with pytest.raises(MissingInputError, match="version 5"):
            load_model(store, "5")
        with pytest.raises(DataError, match="n_components"):
            load_model(store)

    def test_rejects_mismatched_dimensions(self, model):
        with pytest.raises(DataError, match="label"):
            replace(model, labels=("A",))
        with pytest.raises(DataError, match="every feature"):
            replace(model.pca, center=(0.0,))


class TestSharedResources:
    def test_intermediate_data_uses_configured_checkpoint_dir(self, spark):
        checkpoint_dir = spark.conf.get(session.CHECKPOINT_DIR_KEY)
        files_before = set(Path(checkpoint_dir).rglob("part-*"))
        assert session.materialize(spark.range(5)).count() == 5
        assert set(Path(checkpoint_dir).rglob("part-*")) - files_before
        assert TableStore.at(spark, None, "job").root.startswith(checkpoint_dir)

    @staticmethod
    def stand_in(master, configured_dir=None, current_dir=None):
        spark = Mock()
        spark.conf.get.return_value = configured_dir
        spark.sparkContext.master = master
        spark.sparkContext.getCheckpointDir.return_value = current_dir
        return spark

    @pytest.mark.parametrize(
        "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
    )
    def test_cluster_requires_configured_checkpoint_dir(self, master):
        with pytest.raises(SettingsError, match=session.CHECKPOINT_DIR_KEY):
            session.get_shared_dir(self.stand_in(master))

    def test_local_mode_falls_back_to_temp_dir(self):
        spark = self.stand_in("local[2]")
        shared_dir = session.get_shared_dir(spark)
        assert Path(shared_dir).is_dir()
        spark.sparkContext.setCheckpointDir.assert_called_once_with(shared_dir)

    @pytest.mark.parametrize(
        ("in_use", "changes"),
        [(None, True), ("file:/old/1", True), ("hdfs://a/shared/1", False)],
    )
    def test_sets_checkpoint_dir_only_when_it_differs_from_config(
        self, in_use, changes
    ):
        spark = self.stand_in("yarn", "hdfs:///shared/", in_use)
        assert session.get_shared_dir(spark) == "hdfs:///shared"
        assert spark.sparkContext.setCheckpointDir.called == changes

    def test_failed_action_does_not_cancel_concurrent_actions(self, spark):
        results = []
        with pytest.raises(ZeroDivisionError):
            session.run_concurrently(
                spark, lambda: 1 / 0, lambda: results.append(spark.range(3).count())
            )
        assert results == [3]

    def test_collect_and_broadcast_enforce_row_limits(self, at_scale):
        df = at_scale.range(4)
        with pytest.raises(DataError, match="at most 3 numbers"):
            collect_at_most(df, 3, "numbers")
        for limit, is_broadcast in ((3, False), (4, True)):
            joined_df = df.join(broadcast_if_small(df, limit), "id")
            assert ("Broadcast" in physical_plan(joined_df)) == is_broadcast
            assert rows(joined_df) == rows(df)
