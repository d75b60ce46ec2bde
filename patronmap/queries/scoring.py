"""Queries that score customers with saved models and compare the predicted segments with the stored ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from patronmap.config import MODEL_FEATURES
from patronmap.operators import agreement, labelling, scoring
from patronmap.plans import score
from patronmap.plans.model_cards import write_model_cards
from patronmap.queries.customers import features_sql
from patronmap.queries.segments import read_labelled
from patronmap.sources.model_store import (
    load_model,
    load_models,
    flatten_model_parameters,
    read_model_table,
    save_model_table,
)
from patronmap.sources.schemas import (
    FEATURES,
    INVOICE_LINES,
    CUSTOMER_KEY,
    NEW_CUSTOMERS,
    SEGMENTS,
)
from patronmap.sources.store import TableStore, read_table

SCORED_COLUMNS = ("raw_cluster", "segment", "persona", "pc1", "pc2", "pc3")

LATEST_MODEL_SQL = (
    "(SELECT * FROM saved_models ORDER BY created_at DESC, model_version DESC LIMIT 1)"
)
_SCORABLE_FEATURES = (
    *MODEL_FEATURES,
    "log_gross_monetary",
    "recency",
    "frequency",
    "gross_monetary",
    "net_monetary",
)


def scored_sql(customers_relation: str, models_relation: str = LATEST_MODEL_SQL) -> str:
    """Build SQL that scores ``customers_relation`` with each model, skipping rows with null or non-finite features."""
    map_entries = ", ".join(f"'{name}': {name}::DOUBLE" for name in _SCORABLE_FEATURES)
    return f"""
    WITH inputs AS (
        SELECT *, list_transform(feature_cols, lambda name: (MAP {{{map_entries}}})[name]) AS x
        FROM (SELECT *, unnest((SELECT list(model_version) FROM {models_relation})) AS model_version FROM {customers_relation})
        JOIN saved_models USING (model_version)
    ), scores AS (
        SELECT *, list_transform(generate_series(1, n_components), lambda j: list_sum(list_transform(
            x, lambda v, i: (v - pca_model.center[i]) / pca_model.scale[i] * pca_model.rotation[i][j]
        ))) AS y
        FROM inputs WHERE len(list_filter(x, lambda v: isfinite(v))) = len(x)
    ), distances AS (SELECT *, list_transform(centers, lambda c: list_distance(c, y)) AS d FROM scores)
    SELECT customer_id, net_monetary, model_version, list_position(d, list_min(d))::INT AS raw_cluster,
        cluster_labels[raw_cluster] AS segment, map_from_entries(personas)[segment] AS persona,
        y[1] AS pc1, y[2] AS pc2, y[3] AS pc3
    FROM distances"""


_UNIQUE_ID_CUSTOMERS_SQL = """(
    SELECT * FROM new_customers WHERE customer_id IS NOT NULL QUALIFY count(*) OVER (PARTITION BY customer_id) = 1
)"""
SCORED_CUSTOMERS_SQL = f"SELECT customer_id, {', '.join(SCORED_COLUMNS)} FROM ({scored_sql(_UNIQUE_ID_CUSTOMERS_SQL)})"


def score_new_customers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score new customers with the latest model, quarantining invalid rows. Write and return the result."""
    input_store = TableStore(spark, data_dir)
    output_store = TableStore.at(spark, output_dir, "score")
    scored = score.score_new_customers(
        input_store.read(NEW_CUSTOMERS), load_model(input_store), output_store
    )
    return scored.select(CUSTOMER_KEY, *SCORED_COLUMNS)


_CAPPED_FEATURES_SQL = features_sql(
    "invoice_lines", f"(SELECT preprocessing.winsor_cap FROM {LATEST_MODEL_SQL})"
)
SCORED_BUYERS_SQL = f"""
SELECT customer_id, net_monetary, {", ".join(SCORED_COLUMNS)} FROM ({scored_sql(f"({_CAPPED_FEATURES_SQL})")})
"""


def score_from_invoices(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score customers with purchases in the raw invoice lines using the latest model. Write and return the result."""
    input_store = TableStore(spark, data_dir)
    output_store = TableStore.at(spark, output_dir, "score")
    scored = score.score_from_invoices(
        input_store.read(INVOICE_LINES), load_model(input_store), output_store
    )
    return scored.select(CUSTOMER_KEY, "net_monetary", *SCORED_COLUMNS)


def segment_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Snapshot each buyer's RFM metrics and segment at the end of each month with sales, using the latest model."""
    input_store = TableStore(spark, data_dir)
    output_store = TableStore.at(spark, output_dir, "history")
    history = score.segment_history(
        input_store.read(INVOICE_LINES), load_model(input_store), output_store
    )
    return history.select(
        "snapshot_month",
        CUSTOMER_KEY,
        "recency",
        "frequency",
        "net_monetary",
        "segment",
        "previous_segment",
    )


MIGRATION_SQL = f"""
SELECT from_segment, to_segment, customers, customers / sum(customers) OVER (PARTITION BY from_segment) AS row_share,
    revenue_net
FROM (
    SELECT coalesce(earlier.segment, 'none') AS from_segment, coalesce(later.segment, 'none') AS to_segment,
        count(*) AS customers, coalesce(sum(net_monetary), 0) AS revenue_net
    FROM stored_segments AS earlier FULL JOIN ({SCORED_BUYERS_SQL}) AS later USING (customer_id) GROUP BY ALL
)
"""


def segment_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the migration matrix from the stored segments to those scored from the current invoice lines."""
    return agreement.segment_migration(
        read_table(spark, data_dir, SEGMENTS), score_from_invoices(spark, data_dir)
    )


MODEL_PARAMETERS_SQL = """
WITH fields AS (
    SELECT model_version, personas, unnest(['center', 'scale', 'sdev', 'rotation', 'centers']) AS field,
        unnest([feature_cols, feature_cols, NULL, feature_cols, cluster_labels]) AS labels,
        unnest([
            list_transform(pca_model.center, lambda v: [v]), list_transform(pca_model.scale, lambda v: [v]),
            list_transform(pca_model.sdev, lambda v: [v]), pca_model.rotation, centers
        ]) AS matrix
    FROM saved_models
), matrix_rows AS (SELECT *, generate_subscripts(matrix, 1) AS place, unnest(matrix) AS numbers FROM fields)
SELECT model_version, field, place::INT AS row_no, generate_subscripts(numbers, 1)::INT AS col_no,
    labels[place] AS row_label,
    CASE WHEN field = 'centers' THEN map_from_entries(personas)[labels[place]] END AS persona,
    unnest(numbers) AS value
FROM matrix_rows
"""


def model_store_round_trip(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save all models to a new store, reload them from that store and return their flattened parameters."""
    store = TableStore.at(spark, output_dir, "models")
    save_model_table(store, read_model_table(TableStore(spark, data_dir)))
    return flatten_model_parameters(read_model_table(store))


def model_card(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save each model with its provenance and cluster separation on the stored features. Return the model cards."""
    input_store = TableStore(spark, data_dir)
    output_store = TableStore.at(spark, output_dir, "cards")
    return write_model_cards(
        load_models(input_store), input_store.read(FEATURES), output_store
    )


_ASSIGNED_SQL = scored_sql("stored_features", "saved_models")
LABEL_MAP_SQL = f"""
SELECT model_version, raw_cluster, customers, median_net,
    chr(64 + (row_number() OVER (PARTITION BY model_version ORDER BY median_net DESC, raw_cluster))::INT) AS segment,
    saved_segment
FROM (
    SELECT model_version, raw_cluster, segment AS saved_segment,
        count(*) AS customers, median(net_monetary) AS median_net
    FROM ({_ASSIGNED_SQL}) GROUP BY ALL
)
"""


def segment_label_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each saved model's clusters by current median net spend, alongside the labels saved with the model."""
    input_store = TableStore(spark, data_dir)
    assignments = scoring.assign_clusters_per_model(
        input_store.read(FEATURES), load_models(input_store)
    )
    label_map = labelling.build_segment_label_map(
        assignments, within=["model_version"], keep=["saved_segment"]
    )
    return label_map.select(
        "model_version",
        "raw_cluster",
        "customers",
        "median_net",
        "segment",
        "saved_segment",
    )


_RESCORED_SQL = f"""
SELECT model_version, raw_cluster, rescored.segment AS saved_segment, stored_segments.segment
FROM ({_ASSIGNED_SQL}) AS rescored JOIN stored_segments USING (customer_id)
"""
LABEL_AGREEMENT_SQL = f"""
SELECT model_version, count(segment) AS customers, count(*) FILTER (segment = saved_segment) AS agreeing,
    agreeing / nullif(customers, 0) AS agreement, coalesce(agreement > 0.99, false) AS passed
FROM saved_models LEFT JOIN ({_RESCORED_SQL}) USING (model_version) GROUP BY model_version
"""


def label_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the agreement rate between stored and rescored segments for each saved model."""
    models = load_models(TableStore(spark, data_dir))
    assignments = scoring.assign_clusters_per_model(
        read_labelled(spark, data_dir), models
    )
    agreement_rates = agreement.label_agreement(
        assignments, "segment", "saved_segment", by=["model_version"]
    )
    return agreement.fill_missing_versions(
        agreement_rates, [model.version for model in models]
    )


ADJUSTED_RAND_SQL = f"""
WITH partners AS (
    SELECT model_version,
        count(*) OVER (PARTITION BY model_version, segment, raw_cluster) - 1 AS in_both,
        count(*) OVER (PARTITION BY model_version, segment) - 1 AS in_segment,
        count(*) OVER (PARTITION BY model_version, raw_cluster) - 1 AS in_cluster
    FROM ({_RESCORED_SQL})
), pairs AS (
    SELECT model_version, count(in_both) AS customers, sum(in_both) / 2 AS s, sum(in_segment) / 2 AS a,
        sum(in_cluster) / 2 AS b, a * b / nullif(customers * (customers - 1) / 2, 0) AS e
    FROM saved_models LEFT JOIN partners USING (model_version) GROUP BY model_version
)
SELECT model_version, customers, (s - e) / nullif((a + b) / 2 - e, 0) AS adjusted_rand FROM pairs
"""


def adjusted_rand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the adjusted Rand index (ARI) between each saved model's clusters and the stored segments."""
    models = load_models(TableStore(spark, data_dir))
    assignments = scoring.assign_clusters_per_model(
        read_labelled(spark, data_dir), models
    )
    ari_scores = agreement.adjusted_rand(
        assignments, "segment", "raw_cluster", by=["model_version"]
    )
    return agreement.fill_missing_versions(
        ari_scores, [model.version for model in models]
    )


CLUSTER_OVERLAP_SQL = f"""
WITH rescored AS (
    SELECT segment, raw_cluster, len(centers) AS k FROM ({_RESCORED_SQL}) JOIN {LATEST_MODEL_SQL} USING (model_version)
), grid AS (SELECT segment, unnest(generate_series(1, max(k)))::INT AS raw_cluster FROM rescored GROUP BY segment)
SELECT *, customers / sum(customers) OVER (PARTITION BY segment) AS row_share,
    row_number() OVER (PARTITION BY segment ORDER BY customers DESC, raw_cluster) = 1 AS best_match
FROM (
    SELECT segment, raw_cluster, count(k) AS customers
    FROM grid LEFT JOIN rescored USING (segment, raw_cluster) GROUP BY ALL
)
"""


def cluster_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate the stored segments against the latest model's clusters to show which segments split."""
    model = load_model(TableStore(spark, data_dir))
    assignments = scoring.with_raw_cluster(read_labelled(spark, data_dir), model)
    cluster_ids = range(1, len(model.centers) + 1)
    return agreement.crosstab_clusters(
        assignments, "segment", "raw_cluster", cluster_ids
    ).drop("row_total")
