"""Assign customers to segments using a saved model.

Scoring uses only column expressions over literals. It needs no shuffle, state or Python UDF, so it also works on
streaming DataFrames, and each customer is scored independently.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronmap.functions.numeric import is_finite
from patronmap.functions.vectors import nearest_centroid
from patronmap.model import SegmentationModel
from patronmap.operators.labelling import attach_personas, map_cluster_to_segment
from patronmap.operators.pca import with_scores
from patronmap.sources.schemas import CUSTOMER_KEY, require_columns

# Any id not broadcast has at most 1 / MAX_BROADCAST_IDS of the rows, less than a task's share even on a large cluster.
MAX_BROADCAST_IDS = 20_000


def with_raw_cluster(customers: DataFrame, model: SegmentationModel) -> DataFrame:
    """Add the principal component scores and raw_cluster, the index of the nearest centroid."""
    scores = with_scores(customers, model.pca)
    return scores.withColumn(
        "raw_cluster", nearest_centroid(model.pca.score_columns, model.centers)
    )


def score_customers(
    customers: DataFrame, model: SegmentationModel, keep: Sequence[str] = ()
) -> DataFrame:
    """Return each row's id, ``keep`` columns, raw_cluster, segment, persona and principal component scores."""
    segmented = with_raw_cluster(customers, model).withColumn(
        "segment", map_cluster_to_segment(F.col("raw_cluster"), model.labels)
    )
    output_cols = [
        CUSTOMER_KEY,
        *keep,
        "raw_cluster",
        "segment",
        "persona",
        *model.pca.score_columns,
    ]
    return attach_personas(segmented, model.personas).select(*output_cols)


def assign_clusters_per_model(
    customers: DataFrame, models: Sequence[SegmentationModel]
) -> DataFrame:
    """Return one row per customer and model with model_version, raw_cluster and saved_segment, in a single scan."""
    assigned, result_cols = customers, []
    for model in models:
        result = F.struct(
            F.lit(model.version).alias("model_version"),
            "raw_cluster",
            map_cluster_to_segment(F.col("raw_cluster"), model.labels).alias(
                "saved_segment"
            ),
        )
        result_cols.append(f"_model_{len(result_cols)}")
        assigned = with_raw_cluster(assigned, model).select(
            *assigned.columns, result.alias(result_cols[-1])
        )
    return assigned.select(*customers.columns, F.inline(F.array(*result_cols)))


def repeated_ids(customers: DataFrame) -> DataFrame:
    """Return duplicate customer ids with their row counts in ``copies``."""
    counts = (
        customers.filter(F.isnotnull(CUSTOMER_KEY))
        .groupBy(CUSTOMER_KEY)
        .agg(F.count("*").alias("copies"))
    )
    return counts.filter(F.col("copies") > 1)


def _with_duplicate_flag(customers: DataFrame, repeated: DataFrame) -> DataFrame:
    """Add the _repeated flag, using a broadcast join for the most frequent ids and a regular join for the rest.

    Rows already matched by the broadcast, or with a null id, can be numerous and need no match in the second join.
    They use their input partition id as the join key, which avoids skewing a single task.
    """
    hot_keys = repeated.orderBy(F.desc("copies"), CUSTOMER_KEY).limit(MAX_BROADCAST_IDS)
    is_hot_key = F.isnotnull("_common")
    return (
        customers.join(
            F.broadcast(hot_keys.select(CUSTOMER_KEY, F.lit(True).alias("_common"))),
            CUSTOMER_KEY,
            "left",
        )
        .withColumn(
            "_sought",
            F.when(
                is_hot_key | F.isnull(CUSTOMER_KEY), F.spark_partition_id()
            ).otherwise(F.col(CUSTOMER_KEY)),
        )
        .join(
            repeated.select(
                F.col(CUSTOMER_KEY).alias("_sought"), F.lit(True).alias("_listed")
            ),
            "_sought",
            "left",
        )
        .withColumn(
            "_repeated",
            is_hot_key | (F.isnotnull(CUSTOMER_KEY) & F.isnotnull("_listed")),
        )
    )


def with_reject_reason(
    customers: DataFrame, model: SegmentationModel, repeated: DataFrame | None = None
) -> DataFrame:
    """Add reject_reason, which is null for rows the model can score.

    A valid row has an id and a finite value for every model feature. If ``repeated`` ids are given, all rows with
    those ids are also rejected, since there is no way to tell which duplicate is correct.
    """
    features = model.pca.feature_cols
    require_columns(
        customers, (CUSTOMER_KEY, *features), f"the input of model {model.version}"
    )
    invalid_features = F.concat_ws(
        ",", *(F.when(~is_finite(name), name) for name in features)
    )
    reason = F.when(F.isnull(CUSTOMER_KEY), "missing_id")
    flagged = customers
    if repeated is not None:
        flagged = _with_duplicate_flag(customers, repeated)
        reason = reason.when(F.col("_repeated"), "repeated_id")
    reason = reason.when(
        invalid_features != "", F.concat(F.lit("unusable_feature:"), invalid_features)
    )
    return flagged.select(*customers.columns, reason.alias("reject_reason"))
