"""Tests for the corpus pipeline stages, using synthetic documents."""

from collections import Counter

from tokenizers import Tokenizer

import corpus_pipeline
from patronmap.llm.queries import resolve_tokenizer_path
from patronmap.llm.tables import stored
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    make_documents,
    random_text,
    rows,
)

QUESTION = random_text(30, 100)


def write_benchmark(spark, data_dir):
    benchmark_df = spark.createDataFrame(
        [(1, QUESTION), (2, None)], "item_id long, text string"
    )
    benchmark_df.write.parquet(f"{data_dir}/benchmark.parquet")


def test_each_stage_applies_and_keeps_clean_documents(spark, tmp_path):
    write_benchmark(spark, tmp_path)
    base_text = random_text(200, 1)
    long_text = random_text(60_000, 2)
    # The password below is a dummy test value.
    input_rows = [
        (0, base_text),
        (0, base_text),
        (1, f"{base_text} ending"),
        (2, f"{random_text(100, 3)} {QUESTION}"),
        (3, f"{random_text(100, 4)} password=NotARealOne123"),
        (None, long_text),
        *enumerate(EDGE_CASE_TEXTS, start=10),
    ]
    ids, texts = zip(*input_rows, strict=True)
    df = input_df = make_documents(
        spark,
        texts,
        ids,
        source=["a.org"] * 6 + [None] * len(EDGE_CASE_TEXTS),
        lang=[None] * len(ids),
    )
    expected_ids_by_stage = [
        [0, 0, 1, 2, 3, None],
        [0, 2, 3, None],
        [0, 3, None],
        [0, 3, None],
        [0, 3, None],
    ]
    for (name, stage), expected_ids in zip(
        corpus_pipeline.STAGES, expected_ids_by_stage, strict=True
    ):
        assert_columns_preserved(df, input_df)
        df = stored(stage(spark, df, str(tmp_path)), name)
        assert Counter(row["doc_id"] for row in rows(df)) == Counter(expected_ids), name

    tokenizer = Tokenizer.from_file(resolve_tokenizer_path())
    expected_texts = {
        0: base_text,
        3: f"{random_text(100, 4)} password=[SECRET]",
        None: long_text,
    }
    assert all(
        row["token_ids"] == tokenizer.encode(expected_texts[row["doc_id"]]).ids
        for row in rows(df)
    )


def test_pipeline_handles_empty_input(spark, tmp_path):
    write_benchmark(spark, tmp_path)
    make_documents(spark, [], source=[]).write.parquet(f"{tmp_path}/documents.parquet")
    result_df = corpus_pipeline.run_pipeline(spark, str(tmp_path))
    assert (result_df.columns, result_df.count()) == (
        ["doc_id", "n_tokens", "token_ids"],
        0,
    )
