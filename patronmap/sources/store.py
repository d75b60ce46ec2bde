"""Directory-based table storage. Inputs and outputs share a layout, so one job's output can be the next one's input."""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping
from dataclasses import dataclass, replace
from functools import partial

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from patronmap.config import Paths
from patronmap.errors import MissingInputError, SettingsError
from patronmap.session import new_work_dir, run_concurrently
from patronmap.sources.csv_tables import read_csv, write_csv
from patronmap.sources.files import is_committed, path_exists, read_with_split_size
from patronmap.sources.schemas import INVOICE_LINES, Table

FORMATS = ("parquet", "csv")
# Raw lines are shuffled directly after the scan. A map task that writes hundreds of shuffle partitions first buffers
# all of its rows in memory, where they take over twenty times their Parquet size, so splits are kept small.
LINE_SPLIT_BYTES = 2**24

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class TableStore:
    """Stores tables at ``<root>/<name>.parquet`` or ``<root>/<name>.csv``, as a single file or a directory of files."""

    spark: SparkSession
    root: str
    format: str = "parquet"

    @classmethod
    def at(
        cls, spark: SparkSession, root: str | None, prefix: str, format: str = "parquet"
    ) -> TableStore:
        """Return a store at ``root`` or, if none is given, at a new path under the cluster's shared directory."""
        return cls(spark, root or new_work_dir(spark, prefix), format)

    def folder(self, name: str) -> TableStore:
        """Return a store rooted at the given subdirectory."""
        return replace(self, root=f"{self.root}/{name}")

    def path(self, name: str, format: str | None = None) -> str:
        return f"{self.root}/{name}.{format or self.format}"

    def has(self, name: str) -> bool:
        """Check whether a table exists in any supported format."""
        return any(
            path_exists(self.spark, self.path(name, format)) for format in FORMATS
        )

    def is_complete(self, name: str) -> bool:
        """Check whether the last write to a table was committed."""
        return is_committed(self.spark, self.path(name))

    def read(self, table: Table) -> DataFrame:
        """Read a table with its declared types. Raises if it is missing, partially written or lacks a required column."""
        available_formats = (
            fmt
            for fmt in (self.format, *FORMATS)
            if path_exists(self.spark, self.path(table.name, fmt))
        )
        if (format := next(available_formats, None)) is None:
            raise MissingInputError(
                f"Table {table.name} was not found in {self.root}. Run the job that writes it."
            )
        path = self.path(table.name, format)
        partial_write_error = MissingInputError(
            f"Table {table.name} at {path} is only partly written. Run its job again."
        )
        if path_exists(self.spark, f"{path}/_temporary") and not is_committed(
            self.spark, path
        ):
            raise partial_write_error
        try:
            if format == "csv":
                return table.conform(
                    read_csv(self.spark, path, table.types, table.other_type)
                )
            if table is INVOICE_LINES:
                return table.conform(
                    read_with_split_size(self.spark, path, LINE_SPLIT_BYTES)
                )
            return table.conform(self.spark.read.parquet(path))
        except AnalysisException as error:
            if error.getCondition() == "UNABLE_TO_INFER_SCHEMA":
                raise partial_write_error from error
            raise

    def write(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a table and read it back, so that downstream steps don't recompute it."""
        self._save(name, df.write.mode("overwrite"))
        if self.format == "csv":
            return read_csv(self.spark, self.path(name), dict(df.dtypes))
        return self.spark.read.schema(df.schema).parquet(self.path(name))

    def append(self, name: str, df: DataFrame) -> None:
        """Append rows to a table. Not atomic: an interrupted append may leave some rows, which are visible immediately.

        With the default output committer, a killed job's committed tasks stay hidden until the next append to the
        directory publishes them. A rerun would not see those rows and would duplicate them.
        """
        self._save(
            name,
            df.write.mode("append").option(
                "mapreduce.fileoutputcommitter.algorithm.version", "2"
            ),
        )

    def _save(self, name: str, writer: DataFrameWriter) -> None:
        if self.format == "csv":
            write_csv(writer, self.path(name))
        else:
            writer.parquet(self.path(name))
        _log.info("Wrote %s", self.path(name))

    def write_all(
        self, tables: Mapping[str, DataFrame | Callable[[], DataFrame]]
    ) -> dict[str, DataFrame]:
        """Write independent tables concurrently. Pass a callable for any DataFrame that is expensive to build."""

        def write_table(name: str) -> DataFrame:
            table = tables[name]
            return self.write(name, table if isinstance(table, DataFrame) else table())

        return dict(
            zip(
                tables,
                run_concurrently(
                    self.spark, *(partial(write_table, name) for name in tables)
                ),
                strict=True,
            )
        )


def open_stores(spark: SparkSession, paths: Paths) -> tuple[TableStore, TableStore]:
    """Return the stores for the configured input and output directories."""
    if not paths.input_dir or not paths.output_dir:
        raise SettingsError("Both input_dir and output_dir must be set")
    return TableStore(spark, paths.input_dir), TableStore(
        spark, paths.output_dir, paths.output_format
    )


def read_table(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    """Read a table from ``data_dir`` with its declared types."""
    return TableStore(spark, data_dir).read(table)
