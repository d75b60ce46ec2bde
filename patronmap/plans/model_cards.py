"""Model cards summarising each saved model's training data, preprocessing, caveats and cluster separation."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronmap.model import SegmentationModel
from patronmap.operators.scoring import with_raw_cluster
from patronmap.operators.silhouette import compute_silhouette_widths
from patronmap.operators.validation import raise_on_violations, validate_scoring_input
from patronmap.session import run_concurrently
from patronmap.sources.model_store import read_model_table, save_models
from patronmap.sources.store import TableStore

MODEL_CARDS = "model_cards"


def _with_evaluation_metrics(
    model: SegmentationModel, features: DataFrame
) -> SegmentationModel:
    """Return a copy of the model with the scored customer count and mean silhouette added to its diagnostics."""
    widths = compute_silhouette_widths(
        with_raw_cluster(features, model), model.pca.score_columns, "raw_cluster"
    )
    customer_count, mean_silhouette = widths.agg(F.count("*"), F.avg("width")).first()
    metrics = {
        "scored_customers": (float(customer_count),),
        "scored_silhouette": () if mean_silhouette is None else (mean_silhouette,),
    }
    return replace(model, diagnostics={**model.diagnostics, **metrics})


def model_cards(saved_models: DataFrame) -> DataFrame:
    """Build one model card per row of a table of saved, evaluated models."""

    def sum_variances(std_devs: Column) -> Column:
        return F.aggregate(std_devs, F.lit(0.0), lambda acc, x: acc + x * x)

    def get_metric(name: str) -> Column:
        return F.get(F.try_element_at("diagnostics", F.lit(name)), 0)

    std_devs = F.col("pca_model.sdev")
    return saved_models.select(
        "model_version",
        "created_at",
        "training_rows",
        F.array_join("feature_cols", ",").alias("features"),
        "preprocessing.monetary_source",
        "preprocessing.winsor_cap",
        "provenance.log_transform",
        "provenance.pca_center",
        "provenance.pca_scale",
        "n_components",
        F.try_divide(
            sum_variances(F.slice(std_devs, 1, "n_components")), sum_variances(std_devs)
        ).alias("variance_kept"),
        F.size("centers").alias("k"),
        F.array_join("provenance.notes", " ").alias("notes"),
        get_metric("scored_customers").cast("bigint").alias("customers"),
        get_metric("scored_silhouette").alias("mean_silhouette"),
    )


def write_model_cards(
    models: Sequence[SegmentationModel], features: DataFrame, output: TableStore
) -> DataFrame:
    """Evaluate each model on the features, save it with its metrics, and write cards for the saved models.

    Scoring is strict: duplicate keys or missing or non-finite features fail the job with their violation counts.
    """
    required_cols = list(
        dict.fromkeys(name for model in models for name in model.pca.feature_cols)
    )
    raise_on_violations(
        validate_scoring_input(features, required_cols),
        "The feature table",
        allow_empty=True,
    )
    save_models(
        output,
        *run_concurrently(
            output.spark,
            *(partial(_with_evaluation_metrics, model, features) for model in models),
        ),
    )
    saved_models = read_model_table(output).filter(
        F.col("model_version").isin([model.version for model in models])
    )
    return output.write(MODEL_CARDS, model_cards(saved_models))
