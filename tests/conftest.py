"""Shared fixtures for Spark sessions and test data directories."""

import os
import shutil

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from patronmap.session import CHECKPOINT_DIR_KEY, session_builder
from patronmap.sources.store import TableStore
from tests.samples import EDGE_CASE_LINES, EDGE_CASE_RECORDS, make_export, invoice_lines


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        session_builder("patronmap tests")
        .master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "6g")
        .config(
            "spark.driver.extraJavaOptions",
            "-XX:+UseParallelGC -XX:+UseTransparentHugePages",
        )
        .config(CHECKPOINT_DIR_KEY, str(tmp_path_factory.mktemp("shared")))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def at_scale(spark):
    """Return a session with automatic broadcast joins disabled, to get the query plans used on large data."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.maxMetadataStringLength", "2000")
    return session


@pytest.fixture(scope="session")
def tiny_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def small_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def large_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def odd_dir(spark, tiny_dir, tmp_path_factory):
    """Return a directory of edge-case invoice lines, export records and customer tables.

    The customer tables contain many ties, negative monetary values, a constant feature and singleton labels.
    """
    data_dir = tmp_path_factory.mktemp("odd")
    pq.write_table(
        invoice_lines(spark, EDGE_CASE_LINES).toArrow(),
        data_dir / "invoice_lines.parquet",
    )
    pq.write_table(
        make_export(spark, EDGE_CASE_RECORDS).toArrow(),
        data_dir / "invoice_exports.parquet",
    )
    shutil.copy(f"{tiny_dir}/saved_models.parquet", data_dir)

    def copy_with_overrides(name, **overrides):
        table = pq.read_table(f"{tiny_dir}/{name}.parquet")
        for column, values in overrides.items():
            index = table.schema.get_field_index(column)
            cycled = np.resize(np.array(values, dtype=object), table.num_rows)
            table = table.set_column(
                index, column, pa.array(cycled, table.schema.types[index])
            )
        pq.write_table(table, data_dir / f"{name}.parquet")

    copy_with_overrides(
        "stored_features",
        customer_id=range(1, 1000),
        net_monetary=[0.0, 0.0, -1.0, -250.5, -0.5, 12.5, 12.5, 1e6, 0.0, 7.0, 1742.5],
        return_value_rate=[0.1],
        country=[
            "Other",
            "Other",
            "spain",
            "Spain",
            "Spain ",
            "Ørn",
            "",
            "A",
            "B",
            "C",
        ],
    )
    copy_with_overrides(
        "stored_scores",
        customer_id=range(4, 1000),
        pc1=[9.5, -1.0, 0.0, -0.0, 2.25, 9.5, 0.5],
    )
    copy_with_overrides(
        "stored_segments", customer_id=range(5, 1000), segment=["a", "Z", *"ABCAC" * 50]
    )
    copy_with_overrides(
        "new_customers",
        customer_id=[None, 7, 7, *range(10, 60)],
        log_recency=[1.0, 2.0, 3.0, np.nan, None, np.inf, -np.inf, 4.0, 5.0],
    )
    return str(data_dir)


@pytest.fixture
def store(spark, tmp_path):
    return TableStore(spark, str(tmp_path / "store"))
