"""Tests for sale line labelling, segment rules and profiles, scoring and validation."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from patronmap.config import MODEL_FEATURES
from patronmap.errors import DataError
from patronmap.operators import rules, scoring, validation
from patronmap.operators.cleaning import with_amount
from patronmap.operators.labelling import label_transactions
from patronmap.operators.profiles import (
    compute_segment_country_mix,
    get_top_products_by_segment,
)
from patronmap.operators.skew import find_skewed_customers
from patronmap.plans.score import score_new_customers
from patronmap.queries import segments as queries
from patronmap.small_tables import create_small_table
from patronmap.sources.model_store import load_model
from patronmap.sources.store import TableStore
from tests import brute_force
from tests.samples import invoice_lines, make_line, make_customer_table
from tests.support import to_sorted_pandas, read_pandas, rows, read_stored_table


def shuffle_join_session(spark):
    """Return a session with auto-broadcast and AQE disabled, so unhinted joins shuffle across all partitions."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    return session


class TestRules:
    @pytest.mark.parametrize(
        "folder", ["odd_dir", "tiny_dir", "small_dir", "large_dir"]
    )
    def test_tree_has_exact_counts_respects_limits_and_matches_greedy_accuracy(
        self, spark, folder, request
    ):
        data_dir = request.getfixturevalue(folder)
        customers = read_pandas(data_dir, "stored_features").merge(
            read_pandas(data_dir, "stored_segments")
        )
        nodes = {
            node.node_id: node
            for node in queries.segment_rules(spark, data_dir).collect()
        }
        root_errors = len(customers) - customers.segment.value_counts().max()

        def check_and_predict(node_id, members):
            node = nodes[node_id]
            assert node.customers == len(members) >= 50
            assert node.predicted_segment == members.segment.mode()[0]
            assert node[-3:] == pytest.approx(
                [(members.segment == name).mean() for name in "ABC"]
            )
            if node.split_feature is None:
                return pd.Series(node.predicted_segment, members.index), 0
            left_mask = members[node.split_feature] < node.threshold
            child_predictions, child_split_counts = zip(
                check_and_predict(2 * node_id, members[left_mask]),
                check_and_predict(2 * node_id + 1, members[~left_mask]),
                strict=True,
            )
            predicted = pd.concat(child_predictions).sort_index()
            error_reduction = (predicted == members.segment).sum() - (
                members.segment == node.predicted_segment
            ).sum()
            assert error_reduction >= 0.01 * root_errors * (sum(child_split_counts) + 1)
            return predicted, sum(child_split_counts) + 1

        predicted, split_count = check_and_predict(1, customers)
        accuracy = (predicted == customers.segment).mean()
        assert len(nodes) == 2 * split_count + 1
        assert max(nodes) < 32
        feature_matrix = customers[list(rules.RULE_FEATURES)].to_numpy(float)
        assert accuracy == pytest.approx(
            brute_force.tree_accuracy(feature_matrix, customers.segment.to_numpy())
        )

        confusion_matrix = queries.rule_accuracy(spark, data_dir).collect()
        assert len(confusion_matrix) == customers.segment.nunique() ** 2
        for cell in confusion_matrix:
            actual_mask = customers.segment == cell.actual_segment
            assert (
                cell.customers
                == (predicted[actual_mask] == cell.predicted_segment).sum()
            )
            assert cell.actual_total == actual_mask.sum()
            assert cell.accuracy == pytest.approx(accuracy)

    def test_each_rule_predicate_matches_its_leaf_count_and_purity(
        self, spark, small_dir
    ):
        labelled_df = queries.read_labelled(spark, small_dir)
        leaves = queries.segment_rule_list(spark, small_dir).collect()
        assert sum(leaf.customers for leaf in leaves) == labelled_df.count()
        for leaf in leaves:
            matched_segments = to_sorted_pandas(labelled_df.where(leaf.rule)).segment
            assert leaf.customers == len(matched_segments)
            assert leaf.purity == pytest.approx(
                (matched_segments == leaf.predicted_segment).mean()
            )

    def test_rules_generalise_to_held_out_customers(self, spark):
        spend, noise = np.random.default_rng(1).lognormal(5, 1, size=(2, 4000))
        customers_df = make_customer_table(
            spark,
            spend=spend,
            noise=noise,
            segment=np.where(spend > 400, "A", np.where(spend > 90, "B", "C")),
        )
        tree = rules.fit_rules(
            customers_df.where("customer_id <= 2000"), ["noise", "spend"]
        )
        assert sorted(tree.splits.values()) == [
            ("spend", pytest.approx(90, rel=0.02)),
            ("spend", pytest.approx(400, rel=0.02)),
        ]
        assert (
            rules.evaluate_rules(customers_df.where("customer_id > 2000"), tree)
            .first()
            .accuracy
            > 0.99
        )

    @pytest.mark.parametrize("segments", ["A", "AAAA", "BABA"])
    def test_too_few_rows_to_split_yields_single_leaf(self, spark, segments):
        tree = rules.fit_rules(
            make_customer_table(
                spark, x=np.arange(len(segments)), segment=list(segments)
            ),
            ["x"],
        )
        assert [row[:5] for row in rows(rules.build_tree_node_table(spark, tree))] == [
            (1, None, None, len(segments), "A")
        ]


class TestSaleLines:
    def test_skewed_customer_is_spread_across_partitions_without_row_loss(self, spark):
        session = shuffle_join_session(spark)
        sales_df = invoice_lines(
            session,
            [make_line(str(i), customer=i if i % 3 else -1) for i in range(3000)],
        )
        segments_df = sales_df.select(
            "customer_id", F.lit("A").alias("segment")
        ).distinct()
        labelled_df = label_transactions(
            sales_df, segments_df, find_skewed_customers(sales_df)
        )
        partition_sizes = [
            row["count"]
            for row in labelled_df.groupBy(F.spark_partition_id()).count().collect()
        ]
        assert sum(partition_sizes) == labelled_df.distinct().count() == 3000
        assert max(partition_sizes) < 1.3 * 3000 / 8

    def test_top_products_keep_ties_and_null_stock_codes(self, spark):
        codes_and_prices = [
            ("bulk", 9.0),
            (None, 5.0),
            ("a", 0.3),
            ("b", 0.1),
            ("b", 0.2),
            ("c", 0.2),
        ]
        sales_df = with_amount(
            invoice_lines(
                spark,
                [make_line(code=code, price=price) for code, price in codes_and_prices],
            )
        )
        top_products_df = get_top_products_by_segment(
            sales_df.withColumn("segment", F.lit("A")), n=2, bulk_codes=["bulk"]
        )
        assert rows(
            top_products_df.select("variant", "revenue_rank", "stock_code")
        ) == [
            ("all", 1, "bulk"),
            ("all", 2, None),
            ("without_bulk", 1, None),
            ("without_bulk", 2, "a"),
            ("without_bulk", 2, "b"),
        ]


def test_country_mix_ranks_null_country_as_its_own_group(spark):
    customers_df = make_customer_table(
        spark, segment=["A"] * 4, country=[None, None, "Spain", "Italy"]
    )
    assert rows(compute_segment_country_mix(customers_df, n=1)) == [
        ("A", None, 2, 0.5),
        ("A", "Other", 2, 0.5),
    ]


class TestScoring:
    @pytest.fixture
    def model(self, spark, tiny_dir):
        return load_model(TableStore(spark, tiny_dir))

    @staticmethod
    def requests(spark, ids_and_tenures):
        ddl = "customer_id bigint, " + ", ".join(
            f"{name} double" for name in MODEL_FEATURES
        )
        return create_small_table(
            spark,
            [
                (customer_id, *[1.0] * 6, tenure)
                for customer_id, tenure in ids_and_tenures
            ],
            ddl,
        )

    def test_every_row_is_scored_or_quarantined_with_reject_reason(
        self, spark, store, model
    ):
        requests_df = self.requests(
            spark,
            [(1, 5.0), (None, 5.0), (2, 5.0), (2, None), (3, math.nan), (4, -math.inf)],
        )
        assert rows(
            score_new_customers(requests_df, model, store).select("customer_id")
        ) == [(1,)]
        assert rows(
            read_stored_table(store, "rejected_customers").select(
                "customer_id", "reject_reason"
            )
        ) == [
            (None, "missing_id"),
            (2, "repeated_id"),
            (2, "repeated_id"),
            (3, "unusable_feature:tenure_days"),
            (4, "unusable_feature:tenure_days"),
        ]
        assert rows(read_stored_table(store, "repeated_ids")) == [(2, 2)]
        assert rows(
            read_stored_table(store, "scoring_input_report")
            .where("not passed")
            .drop("passed")
        ) == [
            ("missing", "customer_id", 1),
            ("missing", "tenure_days", 2),
            ("not_finite", "tenure_days", 3),
            ("repeated_key", "customer_id", 1),
        ]

    def test_skewed_id_is_spread_across_partitions_and_other_duplicates_are_detected(
        self, spark, model, monkeypatch
    ):
        monkeypatch.setattr(scoring, "MAX_BROADCAST_IDS", 1)
        requests_df = self.requests(
            shuffle_join_session(spark),
            [(customer_id, 5.0) for customer_id in [0] * 2000 + [1, 1, 2]],
        ).repartition(64)
        validated_df = scoring.with_reject_reason(
            requests_df, model, scoring.repeated_ids(requests_df)
        )
        assert rows(validated_df.groupBy("customer_id", "reject_reason").count()) == [
            (0, "repeated_id", 2000),
            (1, "repeated_id", 2),
            (2, None, 1),
        ]
        assert (
            to_sorted_pandas(validated_df.withColumn("task", F.spark_partition_id()))
            .task.value_counts()
            .max()
            < 2000 / 3
        )

    def test_missing_feature_column_raises_data_error(self, spark, store, model):
        with pytest.raises(DataError, match="log_recency"):
            score_new_customers(
                self.requests(spark, [(1, 5.0)]).drop("log_recency"), model, store
            )


class TestValidators:
    @staticmethod
    def broken(report_df):
        return rows(report_df.where("not passed").drop("passed"))

    def test_detects_duplicate_keys_empty_table_and_row_count_mismatch(self, spark):
        df = make_customer_table(spark, x=[1, 2])
        validation.raise_on_violations(validation.validate_keyed_table(df), "The table")
        with pytest.raises(DataError, match="repeated_key on customer_id: 2"):
            validation.raise_on_violations(
                validation.validate_keyed_table(df.union(df)), "The table"
            )
        assert self.broken(validation.validate_keyed_table(df.limit(0))) == [
            ("empty_table", "customer_id", 1)
        ]
        assert self.broken(validation.validate_join_cardinality(df.limit(1), df)) == [
            ("row_count", "customer_id", 1)
        ]

    def test_detects_invalid_sale_and_cancellation_lines(self, spark):
        lines_df = with_amount(
            invoice_lines(
                spark,
                [
                    make_line("C1", quantity=0),
                    make_line(None, price=-1.0),
                    make_line("c3", price=None),
                ],
            )
        )
        assert self.broken(validation.validate_transactions(lines_df)) == [
            ("not_positive", "quantity", 1),
            ("not_positive", "unit_price", 1),
        ]
        assert self.broken(validation.validate_cancellations(lines_df)) == [
            ("cancellation_prefix", "invoice_no", 2)
        ]
        assert self.broken(validation.validate_cancellations(lines_df.limit(0))) == []

    def test_detects_invalid_scores_and_clusters(self, spark):
        scores_df = make_customer_table(spark, pc1=[1.0, 2.0], pc2=[None, math.nan])
        assert self.broken(validation.validate_pc_scores(scores_df, 2)) == [
            ("not_finite", "pc2", 2)
        ]
        with pytest.raises(DataError, match="pc3"):
            validation.validate_pc_scores(scores_df, 3)
        clusters_df = make_customer_table(
            spark, segment=["A", "B", None], cluster_source=["kmeans"] * 3, k=[3] * 3
        )
        assert self.broken(validation.validate_clusters(clusters_df, 3)) == [
            ("label_count", "segment", 1),
            ("missing", "segment", 1),
        ]

    def test_rejects_string_customer_id(self, spark, tiny_dir):
        features_df = spark.read.parquet(f"{tiny_dir}/stored_features.parquet")
        with pytest.raises(DataError, match="numeric"):
            validation.validate_customer_features(
                features_df.withColumn(
                    "customer_id", F.col("customer_id").cast("string")
                )
            )
