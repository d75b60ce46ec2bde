"""Save and load segmentation models. Each model is stored as one nested Parquet row, partitioned by version."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from patronmap.errors import DataError, MissingInputError
from patronmap.model import PcaModel, SegmentationModel
from patronmap.small_tables import collect_at_most, create_small_table
from patronmap.sources.schemas import SAVED_MODELS
from patronmap.sources.store import TableStore

MAX_MODELS = 200

_OPTIONAL_FIELDS = (
    "snapshot timestamp_ntz, cluster_source string, diagnostics map<string,array<double>>, winsor_quantile double, "
    "provenance struct<log_transform boolean, pca_center boolean, pca_scale boolean, winsor_rule string, "
    "notes array<string>>"
)


def models_to_df(spark: SparkSession, models: Sequence[SegmentationModel]) -> DataFrame:
    """Convert models to rows of the saved_models table."""
    rows = [
        (
            model.version,
            model.created_at,
            model.training_rows,
            model.pca.feature_cols,
            (model.monetary_source, model.winsor_cap),
            (model.pca.center, model.pca.scale, model.pca.sdev, model.pca.rotation),
            model.pca.n_components,
            model.centers,
            model.labels,
            list(model.personas.items()),
            model.snapshot,
            model.cluster_source,
            list(model.diagnostics.items()),
            model.winsor_quantile,
            model.provenance._asdict(),
        )
        for model in models
    ]
    return create_small_table(spark, rows, f"{SAVED_MODELS.ddl}, {_OPTIONAL_FIELDS}")


def save_models(store: TableStore, *models: SegmentationModel) -> None:
    """Save each model to its own partition. Saving an existing version overwrites only that partition."""
    save_model_table(store, models_to_df(store.spark, models))


def save_model_table(store: TableStore, models_df: DataFrame) -> None:
    """Like ``save_models``, but for a DataFrame with any number of model rows."""
    # The prefix stops partition type inference from parsing a version such as 1.10 as a number.
    versioned_df = models_df.withColumn(
        "version", F.concat(F.lit("v"), F.url_encode("model_version"))
    )
    writer = (
        versioned_df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("version")
    )
    writer.parquet(store.path(SAVED_MODELS.name, "parquet"))


def read_model_table(store: TableStore) -> DataFrame:
    """Read all saved models, validating in one aggregation that at least one exists and no required field is null."""
    models_df = store.read(SAVED_MODELS)
    model_count, *null_counts = models_df.agg(
        F.count("*"), *(F.count_if(F.isnull(name)) for name in SAVED_MODELS.columns)
    ).first()
    if not model_count:
        raise MissingInputError(
            f"No saved model was found in {store.root}. Fit and save one first."
        )
    if missing_fields := [
        f"{name} ({count:,})"
        for name, count in zip(SAVED_MODELS.columns, null_counts, strict=True)
        if count
    ]:
        raise DataError(
            f"Saved models lack the required fields: {', '.join(missing_fields)}"
        )
    return models_df


def load_model(store: TableStore, version: str | None = None) -> SegmentationModel:
    """Load the given model version, or by default the latest by created_at, with ties going to the greatest version."""
    models_df = store.read(SAVED_MODELS)
    candidates_df = (
        models_df
        if version is None
        else models_df.filter(F.col("model_version") == version)
    )
    row = candidates_df.orderBy(F.desc("created_at"), F.desc("model_version")).first()
    if row is None:
        error_prefix = (
            "No saved model"
            if version is None
            else f"No saved model of version {version}"
        )
        raise MissingInputError(
            f"{error_prefix} was found in {store.root}. Fit and save one first."
        )
    return _model_from_row(row)


def load_models(store: TableStore) -> list[SegmentationModel]:
    """Load all saved models, sorted by version."""
    rows = collect_at_most(store.read(SAVED_MODELS), MAX_MODELS, "saved models")
    if not rows:
        raise MissingInputError(
            f"No saved model was found in {store.root}. Fit and save one first."
        )
    return sorted(map(_model_from_row, rows), key=lambda model: model.version)


def _model_from_row(row: Row) -> SegmentationModel:
    fields = row.asDict()
    missing_fields = [name for name in SAVED_MODELS.columns if fields[name] is None]
    if missing_fields:
        raise DataError(
            f"Saved model {row.model_version} lacks the required fields: {', '.join(missing_fields)}"
        )
    center, scale, sdev, rotation = map(tuple, row.pca_model)
    return SegmentationModel(
        version=row.model_version,
        created_at=row.created_at,
        training_rows=row.training_rows,
        pca=PcaModel(
            tuple(row.feature_cols),
            center,
            scale,
            sdev,
            tuple(map(tuple, rotation)),
            row.n_components,
        ),
        centers=tuple(map(tuple, row.centers)),
        labels=tuple(row.cluster_labels),
        personas={entry.segment: entry.persona for entry in row.personas},
        monetary_source=row.preprocessing.monetary_source,
        winsor_cap=row.preprocessing.winsor_cap,
        snapshot=fields.get("snapshot"),
        cluster_source=fields.get("cluster_source"),
        winsor_quantile=fields.get("winsor_quantile"),
        diagnostics={
            name: tuple(values)
            for name, values in (fields.get("diagnostics") or {}).items()
        },
    )


def flatten_model_parameters(models_df: DataFrame) -> DataFrame:
    """Flatten saved models to one row per parameter value, for auditing and comparing versions."""

    def build_field_struct(
        name: str, values_col: str, labels_col: str | None, is_matrix: bool = False
    ) -> Column:
        matrix = (
            F.col(values_col)
            if is_matrix
            else F.transform(values_col, lambda value: F.array(value))
        )
        labels = F.col(labels_col) if labels_col else F.lit(None).cast("array<string>")
        return F.struct(
            F.lit(name).alias("field"), matrix.alias("matrix"), labels.alias("labels")
        )

    fields = F.array(
        build_field_struct("center", "pca_model.center", "feature_cols"),
        build_field_struct("scale", "pca_model.scale", "feature_cols"),
        build_field_struct("sdev", "pca_model.sdev", None),
        build_field_struct(
            "rotation", "pca_model.rotation", "feature_cols", is_matrix=True
        ),
        build_field_struct("centers", "centers", "cluster_labels", is_matrix=True),
    )
    label = F.get("labels", "row")
    persona = F.when(
        F.col("field") == "centers",
        F.try_element_at(F.map_from_entries("personas"), label),
    )
    return (
        models_df.select("model_version", "personas", F.inline(fields))
        .select("*", F.posexplode("matrix").alias("row", "values"))
        .select("*", F.posexplode("values").alias("col", "value"))
        .select(
            "model_version",
            "field",
            (F.col("row") + 1).alias("row_no"),
            (F.col("col") + 1).alias("col_no"),
            label.alias("row_label"),
            persona.alias("persona"),
            "value",
        )
    )
