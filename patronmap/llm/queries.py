"""Predefined queries that run the text operators with default settings on a directory of Parquet tables.

Every query is a function of ``(spark, data_dir)``. Where an operator's output is large, the query returns a hash of
it so that runs can be compared. Each ``*_SQL`` constant is a DuckDB reference implementation of a query's leading
columns, assuming unique document ids. The library never runs this SQL; the tests compare it with the Spark results.
"""

from __future__ import annotations

import math
import os
from dataclasses import replace
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from patronmap.errors import SettingsError
from patronmap.llm.bpe import encode_documents
from patronmap.llm.chat import format_chats
from patronmap.llm.decontamination import find_contamination
from patronmap.llm.html_extraction import extract_main_text
from patronmap.llm.jaccard_join import jaccard_join
from patronmap.llm.language_model import score_documents
from patronmap.llm.quality import evaluate_quality
from patronmap.llm.secret_scan import FORMAT_RULES, GENERIC_RULES, scan_secrets
from patronmap.llm.sharding import assign_shards, rendezvous_shard
from patronmap.llm.substring_dedup import remove_repeated_substrings
from patronmap.llm.tables import stored, text_or_empty
from patronmap.session import new_work_dir

TOKENIZER_FILE = "word_bpe_49k.json"
NUM_SHARDS = 8
MAX_LONE_FILE_BYTES, BYTES_PER_TASK = 2**27, 2**20


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_table_repartitioned(
    spark: SparkSession, data_dir: str, name: str
) -> DataFrame:
    """Read a table for expensive per-row work, repartitioning a single small file that would run as one task."""
    df = read_table(spark, data_dir, name)
    file_size = (
        len(df.inputFiles()) == 1
        and df.select(df.metadataColumn("_metadata")["file_size"]).first()
    )
    if file_size and BYTES_PER_TASK < file_size[0] <= MAX_LONE_FILE_BYTES:
        return df.repartition(
            min(
                math.ceil(file_size[0] / BYTES_PER_TASK),
                spark.sparkContext.defaultParallelism,
            )
        )
    return df


def resolve_tokenizer_path(tokenizer_dir: str | None = None) -> str:
    """Return the default tokenizer's path in ``tokenizer_dir``, falling back to the TOKENIZER_DIR variable."""
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise SettingsError(
            f"Set TOKENIZER_DIR to the folder that holds {TOKENIZER_FILE}."
        )
    return os.path.join(tokenizer_dir, TOKENIZER_FILE)


def secret_findings(
    spark: SparkSession, data_dir: str, ledger: str | None = None
) -> DataFrame:
    """Return per-document counts and a hash of the generic-rule findings, plus all findings as ``kind:start:end``.

    A generic finding spans the whole match, so for an assignment it includes both the name and the value.
    Reuse the same ``ledger`` directory across runs to scan incrementally. By default a new ledger is created.
    """

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("findings", lambda finding: finding["kind"].isin(*kinds))

    def format_findings(findings: Column) -> Column:
        return F.array_join(
            F.transform(
                findings, lambda f: F.concat_ws(":", f["kind"], f["start"], f["end"])
            ),
            ",",
        )

    generic_kinds = [rule.kind for rule in GENERIC_RULES]
    rules = (
        *(replace(rule, whole_match=True) for rule in GENERIC_RULES),
        *FORMAT_RULES,
    )
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return scan_secrets(
        documents, ledger or new_work_dir(spark, "secret-ledger"), rules
    ).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in generic_kinds
        ),
        F.sha2(format_findings(filter_by_kind(*generic_kinds)), 256).alias(
            "base_sha256"
        ),
        format_findings(F.col("findings")).alias("spans"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a recurrent model and a unigram baseline, with a 20% holdout."""
    is_held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 1
    return score_documents(
        read_table_repartitioned(spark, data_dir, "documents"), is_held_out
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate class and link count, at Jaccard similarity 0.8 on 5-word shingles."""
    return jaccard_join(read_table_repartitioned(spark, data_dir, "documents"))


def host_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document quality metrics and filter results. base_failed flags short or mostly repetitive text."""
    return evaluate_quality(
        read_table_repartitioned(spark, data_dir, "documents")
    ).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        F.arrays_overlap("failed_rules", F.lit(["too_short", "repeated_words"])).alias(
            "base_failed"
        ),
        "kept",
        F.array_join("failed_rules", ",").alias("failed_rules"),
        "domain",
        "host_failure_rate",
        "host_rejected",
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text from each HTML page."""
    return extract_main_text(
        read_table_repartitioned(spark, data_dir, "pages").select(
            "page_id", "url", "html"
        )
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 13-grams, and summarize the matching benchmark items."""
    overlap = find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return overlap.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def maximal_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop duplicate and prefix conversations, and return the rest as ChatML with their training spans."""
    return format_chats(read_table(spark, data_dir, "conversations"))


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and the SHA-256 digests of its token ids and decoded text."""
    documents = read_table_repartitioned(spark, data_dir, "documents")
    return encode_documents(
        documents, resolve_tokenizer_path(), packed=True, with_decoded=True
    ).select(
        "doc_id",
        "n_tokens",
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def shard_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's size (with separator), checksum, shard and slot, and its shard after adding one more."""
    records = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (F.octet_length(text_or_empty()).cast("long") + 1).alias("size"),
        F.crc32(text_or_empty().cast("binary")).alias("text_crc32"),
        F.lit("key").alias("law"),
    )
    assigned = assign_shards(
        stored(records, "manifest"), [1] * NUM_SHARDS, tie_breakers=["text_crc32"]
    )
    return assigned.withColumn(
        "grown_shard", rendezvous_shard(F.col("doc_id"), [1] * (NUM_SHARDS + 1))
    )


def deduplicated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages that already occur in an earlier document or earlier in the same document."""
    return remove_repeated_substrings(
        read_table_repartitioned(spark, data_dir, "documents")
    )


TEXT_MEASURES_SQL = r"""
WITH split AS (
    SELECT doc_id, coalesce(text, '') AS body, regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
        [line FOR line IN string_split(body, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents),
placed AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS i FROM split),
windows AS (
    SELECT doc_id, i, word || ' ' || lead(word) OVER w || ' ' || lead(word, 2) OVER w AS three
    FROM placed WINDOW w AS (PARTITION BY doc_id ORDER BY i)),
recurring AS (SELECT * FROM windows WHERE three IS NOT NULL QUALIFY count(*) OVER (PARTITION BY doc_id, three) > 1),
repeats AS (
    SELECT doc_id, count(DISTINCT j) AS n FROM (SELECT doc_id, unnest([i, i + 1, i + 2]) AS j FROM recurring)
    GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(n, 0) AS n_repeat_words, n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM split LEFT JOIN repeats USING (doc_id)
"""

GENERIC_SECRETS_SQL = r"""
WITH searches AS (
    SELECT doc_id, coalesce(text, '') AS body, unnest([1, 2, 3]) AS place, unnest(['assign', 'access', 'hex']) AS kind,
        unnest([12, 18, 16]) AS shortest, unnest([
            '(?:[Pp][Aa][Ss][Ss][Ww](?:[Oo][Rr])?[Dd]|[Ss][Ee][Cc][Rr][Ee][Tt]|[Tt][Oo][Kk][Ee][Nn]'
                || '|[Aa][Pp][Ii]_?[Kk][Ee][Yy])["'']?\x20*[:=]\x20*["'']?([A-Za-z0-9+/_.=-]+)',
            '(AKIA[A-Z0-9]+)', '([0-9a-f]{16,})'
        ]) AS pattern
    FROM documents),
matches AS (
    SELECT doc_id, place, kind, shortest, generate_subscripts(regexp_extract_all(body, pattern), 1) AS number,
        length(unnest(string_split_regex(body, pattern))) + length(unnest(regexp_extract_all(body, pattern))) AS step,
        length(unnest(regexp_extract_all(body, pattern))) AS width,
        length(unnest(regexp_extract_all(body, pattern, 1))) AS secret_width
    FROM searches),
secrets AS (
    SELECT *, sum(step) OVER (PARTITION BY doc_id, kind ORDER BY number) AS stop
    FROM matches QUALIFY secret_width >= shortest),
listed AS (
    SELECT doc_id, count(*) FILTER (place = 1) AS a, count(*) FILTER (place = 2) AS b, count(*) FILTER (place = 3) AS c,
        string_agg(concat_ws(':', kind, stop - width, stop), ',' ORDER BY stop - width, place) AS spans
    FROM secrets GROUP BY doc_id)
SELECT doc_id, coalesce(a, 0) AS n_assign, coalesce(b, 0) AS n_access, coalesce(c, 0) AS n_hex,
    sha256(coalesce(spans, '')) AS base_sha256
FROM documents LEFT JOIN listed USING (doc_id)
"""

_LOWER_TEXT_SQL = (
    f"translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}')"
)
# DuckDB has no CRC-32 function, so compute it bit by bit. 3988292384 is the polynomial 0xEDB88320.
_ID_CRC32_SQL = """xor(4294967295, list_reduce(
    flatten([[(ascii(digit)::BIGINT >> b) & 1 FOR b IN range(8)] FOR digit IN string_split(doc_id::VARCHAR, '')]),
    lambda crc, b: xor(crc >> 1, 3988292384 * (xor(crc, b) & 1)), 4294967295))"""
UNIGRAM_SCORES_SQL = rf"""
WITH tokens AS (
    SELECT doc_id, {_ID_CRC32_SQL} % 5 = 1 AS held_out,
        unnest(list_append(regexp_extract_all({_LOWER_TEXT_SQL}, '[^\x20\x09-\x0D]+'), '')) AS token
    FROM documents),
counts AS (SELECT token, count(*) AS c FROM tokens WHERE NOT held_out GROUP BY token)
SELECT doc_id, held_out, count(*) AS n_tokens, count(c) AS n_known,
    (SELECT coalesce(sum(c), 0)::BIGINT FROM counts) AS train_tokens,
    sum(log10((coalesce(c, 0) + 0.5) / (SELECT coalesce(sum(c), 0) + 0.5 * (count(*) + 1) FROM counts))) AS base_score
FROM tokens LEFT JOIN counts USING (token) GROUP BY doc_id, held_out
"""

_NORMALIZED_WORDS_SQL = (
    rf"regexp_extract_all({_LOWER_TEXT_SQL}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
)
BENCHMARK_OVERLAP_SQL = f"""
WITH items AS (
    SELECT coalesce(item_id::VARCHAR, '') AS item, {_NORMALIZED_WORDS_SQL} AS words, least(len(words), 13) AS width
    FROM benchmark),
ngrams AS (
    SELECT DISTINCT item, width, unnest([words[i:i + width - 1] FOR i IN range(1, len(words) - width + 2)]) AS ngram
    FROM items WHERE width > 0),
split AS (SELECT doc_id, {_NORMALIZED_WORDS_SQL} AS words FROM documents),
placed AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS i FROM split),
windows AS (
    SELECT doc_id, i, unnest([ahead[1:w] FOR w IN widths]) AS ngram
    FROM (
        SELECT doc_id, i, list(word) OVER (PARTITION BY doc_id ORDER BY i ROWS BETWEEN 0 PRECEDING AND 12 FOLLOWING)
            AS ahead, (SELECT list(DISTINCT width) FROM ngrams) AS widths
        FROM placed)),
hits AS (
    SELECT doc_id, count(DISTINCT j) AS n, list_sort(list(DISTINCT item)) AS ids
    FROM (SELECT doc_id, item, unnest(range(i, i + width)) AS j FROM windows JOIN ngrams USING (ngram)) GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, coalesce(n, 0) AS n_hit, coalesce(len(ids), 0) AS n_items,
    sha256(coalesce(array_to_string(ids, ','), '')) AS items_sha256, n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM split LEFT JOIN hits USING (doc_id)
"""
