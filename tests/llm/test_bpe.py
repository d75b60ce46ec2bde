"""Tests for byte-pair encoding and decoding, with the tokenizers library as the reference."""

import hashlib
import json
import sys

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from patronmap.errors import SettingsError
from patronmap.llm import bpe, queries
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    rows_by_doc_id,
    make_documents,
    random_text,
    rows,
    read_sample_rows,
)

EDGE_CASE_FRAGMENTS = [
    "<|endoftext|>",
    "<|startoftext|>",
    "<|ENDOFTEXT|>",
    "'S",
    "'ll",
    "é",
    "̸",
    "ΟΣ",
    "İ",
    "\x85",
    "\x1c",
]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(queries.resolve_tokenizer_path())


@pytest.fixture(scope="module")
def codec():
    return bpe.BpeCodec(bpe.read_tokenizer(queries.resolve_tokenizer_path()))


def reference_token_ids(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def assert_same_ids(codec, tokenizer, texts):
    for text, packed in zip(
        texts, codec.encode(pa.array(texts, pa.string())).to_pylist(), strict=True
    ):
        assert np.frombuffer(packed, "<u4").tolist() == reference_token_ids(
            tokenizer, text
        )


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(
            st.sampled_from([*EDGE_CASE_FRAGMENTS, " ", "aaa", "12"])
            | st.text(max_size=8)
        ).map("".join),
        max_size=4,
    )
)
def test_encode_matches_reference_on_arbitrary_text(codec, library, texts):
    assert_same_ids(codec, library, texts)


def test_encode_matches_reference_on_latin_and_sampled_unicode(codec, library):
    code_points = [
        *range(0x400),
        *range(0x400, 0xD800, 13),
        *range(0xE000, sys.maxunicode, 211),
    ]
    assert_same_ids(
        codec, library, [f"{chr(cp)} a{chr(cp)}b 1{chr(cp) * 2}!" for cp in code_points]
    )


def test_encode_matches_reference_around_short_word_limit(codec, library):
    lengths = bpe.SHORT_WORD_BYTES, bpe.SHORT_WORD_BYTES + 1, 50_001
    letters = "".join(filter(str.isascii, random_text(15_000, 1).replace(" ", "")))
    words = letters, "a" * 60_000, "=-" * 30_000
    assert_same_ids(
        codec, library, [word[:length] for word in words for length in lengths]
    )


@pytest.mark.parametrize("packed", [False, True])
def test_round_trip_matches_reference_on_edge_cases(spark, library, packed):
    texts = [" ".join(EDGE_CASE_FRAGMENTS), random_text(100_000, 1), *EDGE_CASE_TEXTS]
    df = make_documents(
        spark, [*texts, texts[0], texts[0]], [*range(len(texts)), 0, None], partitions=1
    )
    encoded_df = bpe.encode_documents(df, queries.resolve_tokenizer_path(), packed)
    actual = rows(bpe.decode_documents(encoded_df, queries.resolve_tokenizer_path()))
    assert len(actual) == len(texts) + 2
    for row in actual:
        assert row["decoded"] == library.decode(
            reference_token_ids(library, texts[row["doc_id"] or 0]),
            skip_special_tokens=False,
        )


def test_decode_skips_null_and_unknown_ids(codec, library):
    id_lists = pa.array([[320, None, -5, 10**6, 49407], None, []], pa.list_(pa.int32()))
    expected = library.decode([320, 10**6, 49407], skip_special_tokens=False)
    assert codec.decode(id_lists).to_pylist() == [expected, "", ""]


def test_token_digests_query_matches_reference(spark, library, tiny_dir):
    actual = rows_by_doc_id(queries.token_digests(spark, tiny_dir))
    for row in read_sample_rows(tiny_dir):
        ids = reference_token_ids(library, row["text"])
        payloads = (
            np.array(ids, "<u4").tobytes(),
            library.decode(ids, skip_special_tokens=False).encode(),
        )
        digests = (hashlib.sha256(payload).hexdigest() for payload in payloads)
        assert tuple(actual[row["doc_id"]].values()) == (
            row["doc_id"],
            len(ids),
            *digests,
        )


def test_rejects_unsupported_tokenizer_type(tmp_path):
    (tmp_path / "other.json").write_text(json.dumps({"model": {"type": "Unigram"}}))
    with pytest.raises(SettingsError):
        bpe.read_tokenizer(str(tmp_path / "other.json"))


@pytest.mark.parametrize("packed", [False, True])
def test_readable_decoding_restores_normalised_words(spark, packed):
    unchanged = [
        "plain words",
        "żółć 日本語 😀😀",
        "ab" * 5000,
        "a <|endoftext|> b",
        "",
    ]
    cases = {text: text for text in unchanged} | {
        " It's\tCAFÉ,\n12 ": "it 's café , 1 2",
        "</w>": "</ w >",
        None: "",
    }
    df = spark.createDataFrame(list(enumerate(cases)), "doc_id long, text string")
    encoded_df = bpe.encode_documents(df, queries.resolve_tokenizer_path(), packed)
    decoded_df = bpe.decode_documents(
        encoded_df, queries.resolve_tokenizer_path(), readable=True
    )
    assert dict(decoded_df.collect()) == dict(enumerate(cases.values()))


def test_readable_decoding_handles_invalid_utf8_and_unknown_ids(spark, library):
    vocabulary = library.get_vocab()
    data = [(1, [vocabulary["a"], vocabulary["Ã"], None, -1, 10**6]), (2, None)]
    df = spark.createDataFrame(data, "doc_id long, token_ids array<int>").coalesce(1)
    assert dict(
        bpe.decode_documents(
            df, queries.resolve_tokenizer_path(), readable=True
        ).collect()
    ) == {1: "a\ufffd", 2: ""}
