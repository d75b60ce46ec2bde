"""Shared test helpers for reading results and making assertions."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from tests import brute_force


def as_arrow(table):
    return table if isinstance(table, pa.Table) else table.toArrow()


def _sorted_rows(table):
    """Return rows sorted by non-float columns first, so floating-point noise cannot misalign compared rows."""
    is_float = [pa.types.is_floating(data_type) for data_type in table.schema.types]
    sort_order = sorted(range(len(is_float)), key=is_float.__getitem__)
    columns = table.sort_by(
        [(table.column_names[index], "ascending") for index in sort_order]
    ).columns
    return list(zip(*(column.to_pylist() for column in columns), strict=True))


def _values_match(found, wanted):
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-8) or (
            math.isnan(found) and math.isnan(wanted)
        )
    return found == wanted


def assert_same_table(found, wanted):
    found, wanted = as_arrow(found), as_arrow(wanted)
    assert found.column_names == wanted.column_names
    assert found.schema.types == wanted.schema.types
    assert found.num_rows == wanted.num_rows
    for actual_row, expected_row in zip(
        _sorted_rows(found), _sorted_rows(wanted), strict=True
    ):
        assert actual_row == expected_row or all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} is not {expected_row}"


def run_sql(sql, data_dir):
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            file_pattern = f"{path}/**/*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{file_pattern}')"
            )
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(result, sql, data_dir):
    assert_same_table(result, run_sql(sql, data_dir))


def to_sorted_pandas(table, *sort_columns):
    """Convert a table to pandas, sorted by ``sort_columns`` (``customer_id`` by default)."""
    return (
        as_arrow(table)
        .to_pandas()
        .sort_values(list(sort_columns or ["customer_id"]), ignore_index=True)
    )


def read_pandas(data_dir, table_name):
    return to_sorted_pandas(pq.read_table(f"{data_dir}/{table_name}.parquet"))


def rows(df):
    """Collect a DataFrame's rows as sorted tuples, with nulls first."""
    return sorted(
        map(tuple, df.collect()),
        key=lambda row: [(value is not None, value) for value in row],
    )


def read_stored_table(store, table_name):
    """Read a stored table directly from Parquet, bypassing the library's reader."""
    return store.spark.read.parquet(store.path(table_name))


def physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def assert_good_kmeans(points, labels, k=3):
    """Assert that the labels form k converged clusters with a near-optimal within-cluster sum of squares."""
    assert len(set(labels)) == k
    assert brute_force.within_ss(
        points, labels
    ) <= 1.005 * brute_force.lowest_within_ss(points, k)
    assert brute_force.nearest_centroid_accuracy(points, labels) > 0.995


def assert_labels_ordered_by_spend(customers, label_column):
    medians = customers.groupby(label_column).net_monetary.median()
    assert medians.index.tolist() == ["A", "B", "C"]
    assert medians.is_monotonic_decreasing
