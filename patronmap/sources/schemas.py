"""Explicit schemas for every table that a job reads. Types are never inferred from the data."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from patronmap.errors import DataError

CUSTOMER_KEY = "customer_id"


@dataclass(frozen=True, eq=False)
class Table:
    """A table's name and column types.

    All columns are required unless ``required`` lists a subset. Undeclared columns in a CSV file are read as
    ``other_type``.
    """

    name: str
    types: Mapping[str, str]
    required: tuple[str, ...] | None = None
    other_type: str = "string"

    @property
    def columns(self) -> list[str]:
        return list(self.types)

    @property
    def ddl(self) -> str:
        return ", ".join(f"{name} {dtype}" for name, dtype in self.types.items())

    def conform(self, df: DataFrame) -> DataFrame:
        """Cast columns to their declared types, raising if a required one is missing. Extra columns pass through."""
        require_columns(df, self.required or self.columns, self.name)
        if CUSTOMER_KEY in self.types:
            require_numeric_key(df, self.name)
        casts = {
            name: F.col(name).cast(self.types[name])
            for name, dtype in df.dtypes
            if self.types.get(name, dtype) != dtype
        }
        return df.withColumns(casts) if casts else df


def require_columns(df: DataFrame, columns: Iterable[str], table_name: str) -> None:
    """Raise ``DataError`` listing any required columns that are missing from the DataFrame."""
    missing = [name for name in dict.fromkeys(columns) if name not in df.columns]
    if missing:
        raise DataError(
            f"{table_name} lacks the required columns: {', '.join(missing)}"
        )


def require_numeric_key(df: DataFrame, table_name: str) -> None:
    """Raise ``DataError`` if the customer ID column is not numeric."""
    dtype = df.schema[CUSTOMER_KEY].dataType
    if not isinstance(dtype, NumericType):
        raise DataError(
            f"{CUSTOMER_KEY} of {table_name} must be numeric, but is {dtype.simpleString()}"
        )


INVOICE_LINES = Table(
    "invoice_lines",
    {
        "invoice_no": "string",
        "stock_code": "string",
        "description": "string",
        "quantity": "bigint",
        "invoice_date": "timestamp_ntz",
        "unit_price": "double",
        "customer_id": "bigint",
        "country": "string",
    },
)
LINE_COLUMNS = tuple(INVOICE_LINES.columns)

INVOICE_EXPORTS = Table(
    "invoice_exports",
    {"file_name": "string", "line_no": "bigint", "raw_line": "binary"},
)

CANCELLATION_LINES = Table(
    "cancellation_lines", {**INVOICE_LINES.types, "amount": "double"}
)

SALE_LINES = Table(
    "sale_lines",
    {
        **CANCELLATION_LINES.types,
        "sale_date": "date",
        "sale_time": "string",
        "sale_hour": "int",
        "weekday_name": "string",
        "sale_month": "int",
    },
)

FEATURES = Table(
    "stored_features",
    {
        "customer_id": "bigint",
        "recency": "bigint",
        "frequency": "bigint",
        "gross_monetary": "double",
        "total_quantity": "bigint",
        "unique_products": "bigint",
        "first_purchase": "timestamp_ntz",
        "last_purchase": "timestamp_ntz",
        "tenure_days": "bigint",
        "single_purchase": "int",
        "avg_unit_price": "double",
        "avg_order_value": "double",
        "avg_order_items": "double",
        "return_invoices": "bigint",
        "return_value_abs": "double",
        "country": "string",
        "net_monetary": "double",
        "return_rate": "double",
        "return_value_rate": "double",
        "avg_unit_price_winsor": "double",
        "log_recency": "double",
        "log_frequency": "double",
        "log_gross_monetary": "double",
        "log_total_quantity": "double",
        "log_unique_products": "double",
        "log_avg_order_value": "double",
        "log_net_monetary": "double",
        "monetary": "double",
        "log_monetary": "double",
    },
)

SCORES = Table(
    "stored_scores",
    {"customer_id": "bigint", "pc1": "double", "pc2": "double", "pc3": "double"},
    required=("customer_id", "pc1"),
    other_type="double",
)

SEGMENTS = Table(
    "stored_segments",
    {
        "customer_id": "bigint",
        "segment": "string",
        "raw_cluster": "int",
        "cluster_source": "string",
        "k": "int",
    },
    required=("customer_id", "segment", "cluster_source", "k"),
)

NEW_CUSTOMERS = Table(
    "new_customers",
    {
        "customer_id": "bigint",
        "recency": "bigint",
        "frequency": "bigint",
        "gross_monetary": "double",
        "net_monetary": "double",
        "log_recency": "double",
        "log_frequency": "double",
        "log_net_monetary": "double",
        "log_unique_products": "double",
        "log_avg_order_value": "double",
        "avg_unit_price_winsor": "double",
        "tenure_days": "double",
        "log_gross_monetary": "double",
        "country": "string",
    },
    required=("customer_id",),
)

SAVED_MODELS = Table(
    "saved_models",
    {
        "model_version": "string",
        "created_at": "timestamp_ntz",
        "training_rows": "bigint",
        "feature_cols": "array<string>",
        "preprocessing": "struct<monetary_source:string,winsor_cap:double>",
        "pca_model": (
            "struct<center:array<double>,scale:array<double>,sdev:array<double>,rotation:array<array<double>>>"
        ),
        "n_components": "int",
        "centers": "array<array<double>>",
        "cluster_labels": "array<string>",
        "personas": "array<struct<segment:string,persona:string>>",
    },
)
