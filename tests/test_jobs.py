"""End-to-end job tests covering output tables, error handling and failure recovery."""

import shutil
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from patronmap.__main__ import main
from patronmap.config import (
    DEFAULTS,
    MODEL_FEATURES,
    VALUE_PERSONAS,
    Paths,
    load_settings,
)
from patronmap.errors import DataError, MissingInputError, RunFailedError
from patronmap.operators.cleaning import clean_lines
from patronmap.operators.features import build_customer_features
from patronmap.operators.scoring import score_customers
from patronmap.plans import end_to_end, reports
from patronmap.plans.checks import check_stage_outputs
from patronmap.plans.deliveries import ingest_deliveries, merge_deliveries
from patronmap.plans.fit import fit_segmentation, write_labelled_customers
from patronmap.plans.prepare import load_clean_lines, prepare_customer_features
from patronmap.queries import checks, runs
from patronmap.sources.exports import get_accepted_lines, parse_records
from patronmap.sources.model_store import load_model, load_models
from patronmap.sources.schemas import FEATURES, INVOICE_LINES, SCORES, SEGMENTS
from patronmap.sources.store import TableStore
from tests import brute_force
from tests.samples import (
    COMPONENTS,
    HEADER,
    EDGE_CASE_LINES,
    EDGE_CASE_RECORDS,
    make_export,
    invoice_lines,
    make_customer_table,
)
from tests.support import (
    assert_good_kmeans,
    assert_labels_ordered_by_spend,
    assert_same_table,
    to_sorted_pandas,
    read_pandas,
    rows,
    read_stored_table,
)

REPORT_TABLES = {
    "exploration": """headline histograms pearson pearson_order spearman spearman_order sample sample_densities
        sample_correlations daily_revenue revenue_by_weekday revenue_by_hour top_countries revenue_trend spike_days
        spike_invoices spike_products headline_display""",
    "components": "feature_summary price_tail variance loadings scores biplot pc1_histogram pc1_tail",
    "clustering": "unshared_ids elbow silhouette gap kmeans_clusters agreement merges overlap stability assignments",
    "profiles": """unshared_ids headline feature_profile box_stats signature country_mix top_products rule_tree
        rule_list rule_accuracy executive_summary executive_summary_display headline_display""",
    "final": "personas revenue_concentration net_spend_histogram variance biplot scores signature",
}

# The last record is a late-arriving sale for a customer who previously had only cancellations.
EXPORT_RECORDS = (*EDGE_CASE_RECORDS, b"50,A1,Mug,9,1/1/2010 9:00,2.00,4,Spain")


def list_committed_tables(folder):
    return {marker.parent.stem for marker in Path(folder).glob("*/_SUCCESS")}


def assert_good_segments(customers):
    assert_good_kmeans(
        brute_force.retained_pca_scores(
            customers[list(MODEL_FEATURES)].to_numpy(float)
        ),
        customers.segment.to_numpy(),
    )
    assert_labels_ordered_by_spend(customers, "segment")


def stop(*_):
    raise InterruptedError


@pytest.fixture(scope="module")
def finished(spark, tiny_dir, tmp_path_factory):
    output_dir = str(tmp_path_factory.mktemp("run"))
    assert main(["all", "--input-dir", tiny_dir, "--output-dir", output_dir]) == 0
    return TableStore(spark, output_dir)


class TestWholeRun:
    def test_every_stage_writes_its_tables(self, finished):
        stage_tables = "sale_lines cancellation_lines stored_features quality_summary component_model stored_scores"
        stage_tables += " stored_segments labelled_customers segment_headline feature_profile check_results"
        assert list_committed_tables(finished.root) >= set(stage_tables.split())
        diagnostic_tables = "elbow silhouette gap kmeans_clusters agreement kmeans_stability ward_stability"
        assert list_committed_tables(f"{finished.root}/diagnostics") == set(
            diagnostic_tables.split()
        )
        for report, table_names in REPORT_TABLES.items():
            assert list_committed_tables(f"{finished.root}/reports/{report}") == set(
                table_names.split()
            )

    def test_segments_are_valid_and_all_checks_pass(self, finished):
        customers = to_sorted_pandas(read_stored_table(finished, "labelled_customers"))
        assert_good_segments(customers)
        assert customers.persona.equals(customers.segment.map(VALUE_PERSONAS))
        assert (
            rows(
                read_stored_table(finished, "check_results").select(
                    "failures", "passed"
                )
            )
            == [(0, True)] * 8
        )

    def test_model_records_training_metadata_and_diagnostics(self, finished):
        model = load_model(finished)
        summary = read_stored_table(finished, "quality_summary").first()
        assert (model.training_rows, model.winsor_cap) == (
            summary.customers,
            pytest.approx(summary.winsor_cap),
        )
        assert (model.snapshot - summary.last_sale).total_seconds() == 24 * 3600
        assert sum(model.diagnostics["kmeans_sizes"]) == summary.customers
        assert (
            len(model.diagnostics["kmeans_jaccard"])
            == len(model.diagnostics["ward_jaccard"])
            == 3
        )

    def test_rerun_recovers_interrupted_run_with_duplicate_input(
        self, spark, finished, tiny_dir, store
    ):
        raw_df = TableStore(spark, tiny_dir).read(INVOICE_LINES)
        store.write(INVOICE_LINES.name, raw_df.union(raw_df).repartition(3))
        output_store = store.folder("output")
        shutil.copytree(
            finished.root,
            output_store.root,
            ignore=shutil.ignore_patterns("stored_scores.*", "reports"),
        )
        Path(output_store.path(SCORES.name), "_temporary").mkdir(parents=True)
        end_to_end.run_all(
            spark, replace(DEFAULTS, paths=Paths(store.root, output_store.root))
        )
        for name in (
            "sale_lines",
            "stored_segments",
            "labelled_customers",
            "reports/clustering/stability",
        ):
            assert_same_table(
                read_stored_table(output_store, name), read_stored_table(finished, name)
            )
        assert len(load_models(output_store)) == 1

    def test_report_failure_fails_run_without_blocking_other_reports(
        self, finished, store, monkeypatch
    ):
        shutil.copytree(
            finished.root, store.root, ignore=shutil.ignore_patterns("reports")
        )
        for name in ("exploration_report", "clustering_report", "profile_report"):
            monkeypatch.setattr(reports, name, stop)
        with pytest.raises(
            RunFailedError,
            match="report exploration, report clustering, report profiles$",
        ):
            end_to_end.raise_on_failures(end_to_end.write_reports(store), [])
        for report in ("components", "final"):
            assert list_committed_tables(f"{store.root}/reports/{report}") == set(
                REPORT_TABLES[report].split()
            )

    def test_cli_scores_with_saved_model(self, finished, tiny_dir):
        assert (
            main(
                [
                    "score-invoices",
                    "--input-dir",
                    tiny_dir,
                    "--output-dir",
                    finished.root,
                ]
            )
            == 0
        )
        columns = ["customer_id", "segment", "persona"]
        assert_same_table(
            read_stored_table(finished, "scored_customers").select(columns),
            read_stored_table(finished, "labelled_customers").select(columns),
        )

    def test_cli_writes_segment_history_and_model_cards(
        self, finished, tiny_dir, store
    ):
        shutil.copytree(
            finished.root, store.root, ignore=shutil.ignore_patterns("reports")
        )
        for job in ("history", "cards"):
            assert main([job, "--input-dir", tiny_dir, "--output-dir", store.root]) == 0
        assert list_committed_tables(store.root) >= {"segment_history", "model_cards"}

    def test_validation_reports_violated_rule_for_invalid_stored_lines(
        self, spark, finished, store
    ):
        shutil.copytree(
            finished.root, store.root, ignore=shutil.ignore_patterns("reports")
        )
        store.append(
            "sale_lines",
            read_stored_table(finished, "sale_lines")
            .limit(2)
            .withColumn("quantity", -F.col("quantity")),
        )
        missing_prefix_df = (
            read_stored_table(finished, "cancellation_lines")
            .limit(1)
            .withColumn("invoice_no", F.lit("7"))
        )
        store.append("cancellation_lines", missing_prefix_df)
        assert rows(
            checks.validate_stage_tables(spark, store.root)
            .where("NOT passed")
            .drop("passed")
        ) == [
            ("cancellation_lines", "cancellation_prefix", "invoice_no", 1),
            ("sale_lines", "not_positive", "quantity", 2),
        ]

    def test_missing_input_fails_run(self, spark, store, caplog):
        with pytest.raises(MissingInputError, match="invoice_lines"):
            runs.segment_end_to_end(spark, store.root)
        assert (
            main(["model", "--input-dir", store.root, "--output-dir", store.root]) == 1
        )
        assert "stored_features was not found" in caplog.text


class TestModelStage:
    def test_fits_valid_segments_from_stored_features(self, spark, small_dir):
        customers = to_sorted_pandas(runs.fit_segmentation(spark, small_dir)).merge(
            read_pandas(small_dir, "stored_features"), how="outer"
        )
        assert_good_segments(customers)
        assert (
            len(customers.groupby(["segment", "raw_cluster", "cluster_source", "k"]))
            == 3
        )

    def test_supports_ward_labels_gross_spend_and_csv_output(
        self, spark, odd_dir, store
    ):
        settings = replace(
            DEFAULTS,
            features=replace(DEFAULTS.features, monetary_source="gross"),
            pca=replace(DEFAULTS.pca, variance_target=0.97),
            clustering=replace(
                DEFAULTS.clustering, k=4, k_values=(6,), label_source="hclust"
            ),
        )
        output_store = replace(store, format="csv")
        model = fit_segmentation(
            TableStore(spark, odd_dir), output_store, settings
        ).model
        assert load_model(output_store) == model
        gap_df = spark.read.csv(
            output_store.folder("diagnostics").path("gap"), header=True
        )
        assert sorted(row.k for row in gap_df.collect()) == list("1246")
        assert "log_gross_monetary" in model.pca.feature_cols
        assert model.pca.n_components > 3
        customers = to_sorted_pandas(
            output_store.read(SCORES).join(output_store.read(SEGMENTS), "customer_id")
        )
        assert (set(customers.cluster_source), set(customers.segment)) == (
            {"hclust"},
            set("ABCD"),
        )
        cluster_means = customers.groupby("raw_cluster")[model.pca.score_columns].mean()
        assert cluster_means.to_numpy().ravel() == pytest.approx(sum(model.centers, ()))
        rescored = to_sorted_pandas(
            score_customers(TableStore(spark, odd_dir).read(FEATURES), model)
        )
        assert (rescored.segment == customers.segment).mean() > 0.8

    def test_invalid_feature_table_fails_before_any_write(self, spark, tiny_dir, store):
        features_df = TableStore(spark, tiny_dir).read(FEATURES)
        store.write(
            FEATURES.name,
            features_df.union(features_df.limit(1).withColumn("frequency", F.lit(0))),
        )
        with pytest.raises(
            DataError,
            match="repeated_key on customer_id: 1; out_of_range on frequency: 1",
        ):
            fit_segmentation(store, store.folder("output"))
        assert not Path(store.folder("output").root).exists()

    def test_unlabelled_customers_are_reported(self, spark, store):
        write_labelled_customers(
            make_customer_table(spark, x=[5, 6, 7]),
            make_customer_table(spark, segment=["A", "a"]),
            {"A": "Loyal"},
            store,
        )
        assert rows(read_stored_table(store, "labelled_customers")) == [
            (1, 5, "A", "Loyal"),
            (2, 6, "a", None),
        ]
        assert rows(read_stored_table(store, "unlabelled_customers")) == [(3,)]
        assert rows(read_stored_table(store, "label_coverage")) == [(3, 2, False)]

    def test_clustering_report_compares_kmeans_and_ward(self, spark, odd_dir):
        report = to_sorted_pandas(runs.clustering_report(spark, odd_dir))
        assert_good_kmeans(
            read_pandas(odd_dir, "stored_scores")[COMPONENTS].to_numpy(),
            report.kmeans_cluster.to_numpy(),
        )
        assert report.ward_cluster.unique().tolist() == [1, 2, 3]
        overlap_sizes = report.groupby(
            ["kmeans_cluster", "ward_cluster"]
        ).customer_id.transform("size")
        cluster_sizes = report.groupby("kmeans_cluster").customer_id.transform("size")
        assert report.overlap_share.to_numpy() == pytest.approx(
            overlap_sizes / cluster_sizes
        )
        assert report.adjusted_rand.to_numpy() == pytest.approx(
            brute_force.adjusted_rand(report.kmeans_cluster, report.ward_cluster)
        )


def test_all_checks_run_even_when_some_fail(spark, tiny_dir, store):
    features_df = TableStore(spark, tiny_dir).read(FEATURES)
    store.write(FEATURES.name, features_df.union(features_df.limit(1)))
    store.write(SCORES.name, features_df.select("customer_id"))
    store.write(
        SEGMENTS.name,
        features_df.selectExpr(
            "customer_id", "'A' AS segment", "'kmeans' AS cluster_source", "3 AS k"
        ),
    )
    assert {
        name: (failures, passed)
        for name, failures, passed in check_stage_outputs(store).collect()
    } == {
        "features_valid": (2, False),
        "scores_valid": (1, False),
        "segments_valid": (0, True),
        "scores_match_features": (1, False),
        "segments_match_features": (0, True),
        "segment_count": (2, False),
        "model_shape": (1, False),
        "rescoring_agrees": (1, False),
    }


@pytest.fixture(scope="module")
def prepared(spark, odd_dir, tmp_path_factory):
    store = TableStore(spark, str(tmp_path_factory.mktemp("prepared")))
    prepare_customer_features(TableStore(spark, odd_dir), store)
    return store.root


@pytest.fixture(scope="module")
def rebuilt(spark):
    accepted_df = get_accepted_lines(parse_records(make_export(spark, EXPORT_RECORDS)))
    lines = clean_lines(invoice_lines(spark, EDGE_CASE_LINES).union(accepted_df))
    return [df.toArrow() for df in (*lines, build_customer_features(*lines))]


class TestMerge:
    @staticmethod
    def assert_like(store, expected_tables):
        for actual, expected in zip(
            (*load_clean_lines(store), store.read(FEATURES)),
            expected_tables,
            strict=True,
        ):
            assert_same_table(actual, expected)

    def test_merge_is_independent_of_delivery_order_batching_and_duplicates(
        self, spark, store, prepared, rebuilt
    ):
        shutil.copytree(prepared, store.root)
        for records in (EXPORT_RECORDS[1:], EXPORT_RECORDS[:5]):
            merge_deliveries(make_export(spark, records), store)
        self.assert_like(store, rebuilt)

    @pytest.mark.parametrize(
        ("step", "stopped_at"),
        [("append", "cancellation_lines"), ("write", "stored_features")],
    )
    def test_failed_merge_can_be_retried(
        self, spark, store, prepared, rebuilt, step, stopped_at, monkeypatch
    ):
        shutil.copytree(prepared, store.root)
        original_write = getattr(TableStore, step)

        def failing_write(self, name, df):
            if name == stopped_at:
                df = df.withColumn(
                    "country", F.raise_error("stopped for the test").cast("string")
                )
            return original_write(self, name, df)

        with monkeypatch.context() as patch:
            patch.setattr(TableStore, step, failing_write)
            with pytest.raises(Exception, match="stopped for the test"):
                merge_deliveries(make_export(spark, EXPORT_RECORDS), store)
        merge_deliveries(make_export(spark, EXPORT_RECORDS), store)
        self.assert_like(store, rebuilt)

    def test_next_delivery_completes_interrupted_merge_and_rejects_are_stored_once(
        self, spark, store, prepared, rebuilt, monkeypatch
    ):
        shutil.copytree(prepared, store.root)
        first_delivery = make_export(
            spark, [EXPORT_RECORDS[-1], b"end of page"], "a.csv"
        )
        second_delivery = make_export(spark, EXPORT_RECORDS[:-1], "b.csv")
        with monkeypatch.context() as patch:
            patch.setattr("patronmap.plans.deliveries.features_from_totals", stop)
            with pytest.raises(InterruptedError):
                merge_deliveries(first_delivery, store)
        merge_deliveries(second_delivery, store)
        self.assert_like(store, rebuilt)
        assert read_stored_table(store, "pending_customers").isEmpty()
        merge_deliveries(first_delivery, store)
        assert rows(
            read_stored_table(store, "rejected_records").groupBy("file_name").count()
        ) == [("a.csv", 1), ("b.csv", sum(map(bool, EDGE_CASE_RECORDS.values())))]

    def test_unknown_header_is_logged_or_raises_in_strict_mode(
        self, spark, store, caplog
    ):
        reversed_header_df = make_export(
            spark, EXPORT_RECORDS[-1:], header=b",".join(HEADER.split(b",")[::-1])
        )
        with pytest.raises(DataError, match="day1.csv.*unknown header"):
            ingest_deliveries(reversed_header_df, store, strict=True)
        assert not Path(store.root).exists()
        assert ingest_deliveries(reversed_header_df, store).count() == 1
        assert "unknown header" in caplog.text

    def test_uncommitted_files_from_killed_merge_do_not_create_duplicates(
        self, spark, store, prepared, rebuilt
    ):
        shutil.copytree(prepared, store.root)
        sales_df, _ = clean_lines(
            get_accepted_lines(parse_records(make_export(spark, EXPORT_RECORDS[-1:])))
        )
        sales_df.write.parquet(
            f"{store.path('sale_lines')}/_temporary/0/task_202501010000_0001_m_000000"
        )
        merge_deliveries(make_export(spark, EXPORT_RECORDS), store)
        self.assert_like(store, rebuilt)

    def test_cli_merges_csv_files(self, store, prepared, tmp_path_factory):
        shutil.copytree(prepared, store.root)
        deliveries_dir = tmp_path_factory.mktemp("deliveries")
        (deliveries_dir / "late.csv").write_bytes(
            b"\n".join([HEADER, EXPORT_RECORDS[-1], b"end of page"])
        )
        assert (
            main(
                [
                    "merge",
                    "--deliveries",
                    str(deliveries_dir),
                    "--input-dir",
                    store.root,
                    "--output-dir",
                    store.root,
                ]
            )
            == 0
        )
        assert store.read(FEATURES).where("customer_id = 4").first().net_monetary == 13
        assert rows(
            read_stored_table(store, "last_delivery/rejected_records").drop("raw_line")
        ) == [("late.csv", 3, "wrong_field_count")]


class TestSettings:
    def test_file_overrides_only_specified_keys(self, tmp_path):
        path = tmp_path / "settings.toml"
        path.write_text(
            '[clustering]\nk = 4\n[reports]\nbulk_codes = ["1"]\n[personas]\nA = "Best"\n'
        )
        expected = replace(
            DEFAULTS,
            clustering=replace(DEFAULTS.clustering, k=4),
            reports=replace(DEFAULTS.reports, bulk_codes=("1",)),
            personas={"A": "Best"},
        )
        assert load_settings(path) == expected

    def test_example_file_matches_defaults(self):
        example = load_settings(Path(__file__).parents[1] / "settings.example.toml")
        assert replace(example, paths=DEFAULTS.paths) == DEFAULTS

    @pytest.mark.parametrize(
        ("text", "message"),
        [
            ("[pca]\ncomponents = 2", "Unknown.*components"),
            ("[clustering]\nk = 1", "k must"),
        ],
    )
    def test_invalid_settings_raise_value_error(self, tmp_path, text, message):
        path = tmp_path / "settings.toml"
        path.write_text(text)
        with pytest.raises(ValueError, match=message):
            load_settings(path)
