"""Document-level and host-level quality filters, implemented using only built-in Spark functions.

A host that mostly serves low-quality content also serves some that no individual rule catches. Rule failures are
therefore aggregated per domain, each domain's failure rate is shrunk towards a beta prior fitted across all domains,
and the results are joined back to the documents.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronmap.llm.spans import bind_once
from patronmap.llm.tables import (
    document_key,
    skew_join_groups,
    packed,
    with_join_hint,
    stored,
    text_or_empty,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SYMBOL_PATTERN = r"[#*$%&|<>]"
METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
)
WEAKEST_PRIOR, STRONGEST_PRIOR = 2.0, 1000.0


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for document quality metrics and for the per-host failure rate."""

    min_words: int = 50
    max_repeat_word_percent: int = 50
    max_dup_line_percent: int = 50
    max_symbols_per_100_words: int = 10
    min_mean_word_length: float = 2.0
    max_mean_word_length: float = 15.0
    max_host_failure_rate: float = 0.5

    def failures(self) -> Column:
        """Return an array column with the names of the rules that a row of METRIC_COLUMNS fails."""
        n_words = F.col("n_words")
        n_chars = F.col("word_chars")
        failure_conditions = {
            "too_short": n_words < self.min_words,
            "repeated_words": 100 * F.col("n_repeat_words")
            > self.max_repeat_word_percent * n_words,
            "repeated_lines": 100 * F.col("n_dup_lines")
            > self.max_dup_line_percent * F.col("n_lines"),
            "symbols": 100 * F.col("n_symbols")
            > self.max_symbols_per_100_words * n_words,
            "word_length": ~n_chars.between(
                self.min_mean_word_length * n_words, self.max_mean_word_length * n_words
            ),
        }
        return F.array_compact(
            F.array(
                *(
                    F.when(condition, name)
                    for name, condition in failure_conditions.items()
                )
            )
        )


def _filter_duplicate_entries(entries: Column, key_fn) -> Column:
    """Return the entries whose key occurs more than once. Sorting the entries must also order them by ``key_fn``."""

    def is_duplicate(sorted_entries: Column, entry: Column, i: Column) -> Column:
        return (key_fn(entry) == key_fn(F.get(sorted_entries, i - 1))) | (
            key_fn(entry) == key_fn(F.get(sorted_entries, i + 1))
        )

    return bind_once(
        F.sort_array(entries),
        lambda sorted_entries: F.filter(
            sorted_entries, lambda entry, i: is_duplicate(sorted_entries, entry, i)
        ),
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by a trigram that occurs more than once.

    Trigrams are first sorted as integers, with a hash in the high bits and the position in the low bits. Only those
    with a duplicate hash are then compared as text, which keeps the count exact despite hash collisions.
    """

    def get_trigram(i: Column) -> list[Column]:
        return [words[i], words[i + 1], words[i + 2]]

    def decode_trigram(entry: Column) -> Column:
        i = entry.bitwiseAND(2**32 - 1).cast("int")
        return F.struct(F.concat_ws(" ", *get_trigram(i)).alias("text"), i.alias("i"))

    hashed = F.transform(
        F.sequence(F.lit(0), F.size(words) - 3),
        lambda i: F.shiftleft(F.xxhash64(*get_trigram(i)), 32) + i,
    )
    candidates = F.transform(
        _filter_duplicate_entries(hashed, lambda entry: F.shiftright(entry, 32)),
        decode_trigram,
    )
    start_positions = _filter_duplicate_entries(
        candidates, lambda entry: entry["text"]
    )["i"]
    covered_positions = F.array_distinct(
        F.flatten(F.transform(start_positions, lambda i: F.array(i, i + 1, i + 2)))
    )
    return F.when(F.size(words) > 3, F.size(covered_positions)).otherwise(0)


def compute_text_metrics(text: Column) -> Column:
    """Return a struct of METRIC_COLUMNS. Words are split on ASCII whitespace, and blank lines are ignored."""

    def build_metrics(words: Column, lines: Column) -> Column:
        values = (
            F.size(words),
            F.length(F.array_join(words, "")),
            F.regexp_count(text, F.lit(SYMBOL_PATTERN)),
            F.size(lines) - F.size(F.array_distinct(lines)),
            _count_repeated_words(words),
            F.size(lines),
        )
        return F.struct(
            *(
                value.cast("long").alias(name)
                for name, value in zip(METRIC_COLUMNS, values, strict=True)
            )
        )

    non_blank_lines = F.filter(
        F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)
    )
    return bind_once(
        F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0),
        lambda words: bind_once(
            non_blank_lines, lambda lines: build_metrics(words, lines)
        ),
    )


def extract_domain(source: Column) -> Column:
    """Return the URL's host (or the value itself if not a URL), lowercased and without a leading ``www.``; null if blank."""
    trimmed = F.trim(source.cast("string"))
    host = F.lower(F.coalesce(F.try_parse_url(trimmed, F.lit("HOST")), trimmed))
    return F.nullif(F.regexp_replace(host, r"^www\.", ""), F.lit(""))


def fit_beta_prior(hosts: DataFrame) -> tuple[float, float]:
    """Fit a beta prior to host failure rates by the method of moments and return its mean and strength (in documents).

    Hosts are weighted equally, so a very large host cannot dominate the prior. The sampling variance of small hosts is
    subtracted; if no variance remains, or it cannot be estimated, the strength is STRONGEST_PRIOR.
    """
    failure_rate = F.col("n_failed") / F.col("n_rows")
    mean, variance, mean_inverse_size = hosts.agg(
        F.avg(failure_rate), F.var_samp(failure_rate), F.avg(1 / F.col("n_rows"))
    ).first()
    if not variance or mean_inverse_size == 1:
        return mean or 0.0, STRONGEST_PRIOR
    correlation = (variance / (mean * (1 - mean)) - mean_inverse_size) / (
        1 - mean_inverse_size
    )
    return mean, max(1 / max(correlation, 1 / (STRONGEST_PRIOR + 1)) - 1, WEAKEST_PRIOR)


def evaluate_hosts(rule_results: DataFrame, max_failure_rate: float) -> DataFrame:
    """Aggregate ``failed_rules`` by ``domain`` into n_rows, n_failed, host_failure_rate (smoothed) and host_rejected.

    A host is rejected only if both its observed and smoothed rates exceed the limit, so the prior alone never rejects it.
    """
    by_domain = rule_results.filter(F.isnotnull("domain")).groupBy("domain")
    hosts = stored(
        by_domain.agg(
            F.count("*").alias("n_rows"),
            F.count_if(F.size("failed_rules") > 0).alias("n_failed"),
        ),
        "hosts",
    )
    prior_mean, prior_strength = fit_beta_prior(hosts)
    smoothed_rate = (F.col("n_failed") + prior_mean * prior_strength) / (
        F.col("n_rows") + prior_strength
    )
    is_rejected = (
        F.least(smoothed_rate, F.col("n_failed") / F.col("n_rows")) > max_failure_rate
    )
    return hosts.withColumns(
        {"host_failure_rate": smoothed_rate, "host_rejected": is_rejected}
    )


def _document_domain_key(source: str) -> Column:
    return F.struct(
        document_key().alias("document"), extract_domain(F.col(source)).alias("domain")
    )


def _evaluate_documents(
    documents: DataFrame, rules: QualityRules, source: str
) -> DataFrame:
    metrics = documents.select(
        "doc_id",
        _document_domain_key(source).alias("key"),
        F.inline(F.array(compute_text_metrics(text_or_empty()))),
    )
    rule_results = stored(
        metrics.withColumns(
            {"domain": F.col("key.domain"), "failed_rules": rules.failures()}
        ),
        "quality",
    )
    return (
        skew_join_groups(
            rule_results,
            evaluate_hosts(rule_results, rules.max_host_failure_rate),
            "domain",
            F.col("key"),
        )
        .fillna({"host_rejected": False})
        .withColumn("kept", (F.size("failed_rules") == 0) & ~F.col("host_rejected"))
    )


def evaluate_quality(
    documents: DataFrame, rules: QualityRules = QualityRules(), source: str = "source"
) -> DataFrame:
    """Return doc_id, METRIC_COLUMNS, failed_rules, domain, host_failure_rate, host_rejected and kept for each input row.

    A row is kept if it passes every rule and its host is not rejected; values exactly at a threshold pass. ``source``
    names a column of URLs or host names. Rows without a source are evaluated on their text alone. Null or empty texts
    fail as too short. Duplicate rows each count towards their host's failure rate, and ids may be null or non-unique.
    Texts are read once, in full, and are never shuffled.
    """
    results = _evaluate_documents(documents, rules, source)
    return results.select(
        "doc_id",
        *METRIC_COLUMNS,
        "failed_rules",
        "domain",
        "host_failure_rate",
        "host_rejected",
        "kept",
    )


def filter_by_quality(
    documents: DataFrame, rules: QualityRules = QualityRules(), source: str = "source"
) -> DataFrame:
    """Return the rows that ``evaluate_quality`` marks as kept, preserving all columns."""
    rejected_keys = stored(
        _evaluate_documents(documents, rules, source)
        .filter(~F.col("kept"))
        .select("key")
        .distinct(),
        "rejected",
    )
    return (
        packed(documents, _document_domain_key(source))
        .join(with_join_hint(rejected_keys), "key", "left_anti")
        .select("row.*")
    )
