"""Synthetic texts and helpers for the text operator tests."""

import random
import re
import string

import pyarrow as pa
import pyarrow.parquet as pq

# Column names that collide with intermediate and output columns, plus one that needs quoting.
COLLIDING_COLUMNS = (
    "key",
    "row",
    "blob",
    "n_rows",
    "slice",
    "spans",
    "kept",
    "new_text",
    "first",
    "hits_0",
    "a.b",
)
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "x",
    "é 😀   İ ß z",
    "a\x00b",
    "a a a a",
    "tie tie\ntie tie\n\n \n",
]


def random_text(n_words, seed):
    """Generate a text of random words. Texts with different seeds share no phrases."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(string.ascii_lowercase + "éß", k=rng.randint(2, 9)))
        for _ in range(n_words)
    )


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_ascii(text):
    return (text or "").encode().lower().decode()


def make_documents(spark, texts, ids=None, partitions=3, **extra_columns):
    """Build a DataFrame with doc_id, text, n_chars, any extra columns and the COLLIDING_COLUMNS."""
    columns = {
        "doc_id": pa.array(range(len(texts)) if ids is None else ids, pa.int64()),
        "text": pa.array(texts, pa.string()),
        "n_chars": pa.array(
            [None if text is None else len(text) for text in texts], pa.int64()
        ),
    }
    columns |= {
        name: pa.array(values, pa.string()) for name, values in extra_columns.items()
    }
    columns |= {
        name: pa.array(["mine"] * len(texts), pa.string()) for name in COLLIDING_COLUMNS
    }
    return spark.createDataFrame(pa.table(columns)).coalesce(partitions)


def rows(df):
    return df.toArrow().to_pylist()


def rows_by_doc_id(df):
    return {row["doc_id"]: row for row in rows(df)}


def read_sample_rows(data_dir, name="documents"):
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def assert_columns_preserved(result_df, input_df):
    assert result_df.dtypes == input_df.dtypes
    assert all(
        row[name] == "mine" for row in rows(result_df) for name in COLLIDING_COLUMNS
    )


def physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()
