"""File system helpers that use the Hadoop FileSystem API, so they work on any storage Spark can read."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession

MIN_PARTITIONS_CONF = "spark.sql.files.minPartitionNum"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Check whether a file or directory exists."""
    sc = spark.sparkContext
    hadoop_path = sc._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(sc._jsc.hadoopConfiguration()).exists(hadoop_path)


def is_committed(spark: SparkSession, directory: str) -> bool:
    """Check whether a directory has the ``_SUCCESS`` marker, which Spark adds once a write has completed."""
    return path_exists(spark, f"{directory}/_SUCCESS")


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """List the files and directories that match a glob pattern."""
    sc = spark.sparkContext
    hadoop_path = sc._jvm.org.apache.hadoop.fs.Path(pattern)
    statuses = hadoop_path.getFileSystem(sc._jsc.hadoopConfiguration()).globStatus(
        hadoop_path
    )
    return [status.getPath().toString() for status in statuses or []]


def get_input_bytes(df: DataFrame) -> int:
    """Return the total size in bytes of a DataFrame's input files, or 0 if it has none."""
    sc = df.sparkSession.sparkContext
    path_cls = sc._jvm.org.apache.hadoop.fs.Path
    uri_cls = sc._jvm.java.net.URI
    hadoop_conf = sc._jsc.hadoopConfiguration()
    hadoop_paths = (path_cls(uri_cls(file_uri)) for file_uri in df.inputFiles())
    return sum(
        path.getFileSystem(hadoop_conf).getFileStatus(path).getLen()
        for path in hadoop_paths
    )


def read_with_split_size(spark: SparkSession, path: str, split_bytes: int) -> DataFrame:
    """Read Parquet files so that each task scans at most about ``split_bytes``, or one row group if that is larger.

    Split size is a session-level setting, so large tables are read in a cloned session to leave the caller's unchanged.
    """
    df = spark.read.parquet(path)
    num_splits = math.ceil(get_input_bytes(df) / split_bytes)
    if num_splits <= int(
        spark.conf.get(MIN_PARTITIONS_CONF, None)
        or spark.sparkContext.defaultParallelism
    ):
        return df
    cloned_session = SparkSession(
        spark.sparkContext, spark._jsparkSession.cloneSession()
    )
    cloned_session.conf.set(MIN_PARTITIONS_CONF, num_splits)
    # A union inherits the session of its left input, so the result stays bound to the caller's session.
    return df.limit(0).union(cloned_session.read.schema(df.schema).parquet(path))
