"""Incremental secret scanning backed by a ledger of scanned blobs, using only built-in Spark functions.

Most revisions in a history, and most pages in a new crawl, duplicate content that has already been scanned. Each text
is therefore content-addressed by its SHA-256, and a ledger records the rule versions applied to each blob and their
findings. A run scans only the missing (blob, rule) pairs and joins the findings back to every row with that blob.

The ledger is an append-only Parquet directory. It stores offsets, never the secrets themselves. Each row is
self-contained and duplicates are harmless, so an interrupted run can be recovered by rerunning it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence
from dataclasses import astuple, dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from patronmap.errors import SettingsError
from patronmap.llm.spans import replace_spans
from patronmap.llm.tables import (
    fits_broadcast,
    skew_join_groups,
    packed,
    stored,
    text_or_empty,
    unpack_with_text,
)
from patronmap.sources.files import path_exists

FINDINGS_TYPE = "array<struct<kind: string, start: int, end: int>>"
LEDGER_SCHEMA = "blob binary, rules array<string>, findings array<struct<rule: string, start: int, end: int>>"


@dataclass(frozen=True)
class SecretRule:
    """A detection rule that finds the leftmost, non-overlapping matches of a Java regular expression.

    The capturing ``group`` holds the secret and must end where the match ends; use a lookahead for trailing context.
    Matches whose secret is shorter than ``min_length`` are dropped. The pattern must not match the empty string.
    A finding spans the secret or, with ``whole_match``, the entire match, including a prefix such as a variable name.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1
    whole_match: bool = False

    @property
    def version(self) -> str:
        """The rule's identifier in the ledger. It changes whenever the rule definition changes."""
        return f"{self.kind}@{hashlib.sha256(repr(astuple(self)).encode()).hexdigest()[:12]}"


GENERIC_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        12,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{14,}"),
    SecretRule("hex", r"[0-9a-f]{16,}"),
)
# Publicly documented key and token formats.
FORMAT_RULES = (
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]*PRIVATE KEY-----[A-Za-z0-9+/=\s\\]+-----END [A-Z ]*PRIVATE KEY-----",
    ),
    SecretRule("web_token", r"eyJ(?<![\w-]eyJ)[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]{8,}"),
    SecretRule(
        "service_token",
        r"gh[pousr]_[A-Za-z0-9]{36,}|xox[abprs]-[A-Za-z0-9-]{10,}|sk_live_[A-Za-z0-9]{16,}",
    ),
    SecretRule("url_password", r"://[^\s:/@]+:([^\s/@]+)(?=@)", 1, 4),
)
DEFAULT_RULES = GENERIC_RULES + FORMAT_RULES


def read_ledger(spark: SparkSession, ledger_dir: str) -> DataFrame:
    """Return one row per blob scan, with the ``rules`` applied and their ``findings``. Empty if no ledger exists."""
    if path_exists(spark, ledger_dir):
        return spark.read.schema(LEDGER_SCHEMA).parquet(ledger_dir)
    return spark.range(0).select(
        F.inline(F.array(F.lit(None).cast(f"struct<{LEDGER_SCHEMA}>")))
    )


def _blob_hash() -> Column:
    return F.unhex(F.sha2(text_or_empty(), 256))


def _find_matches(rule: SecretRule) -> Column:
    """Return each match's end offset relative to the end of the previous match, and the length of its finding."""
    text, pattern = F.col("text"), F.lit(rule.pattern)
    parts = F.arrays_zip(
        F.split(text, rule.pattern).alias("gap"),
        F.regexp_extract_all(text, pattern, 0).alias("match"),
        F.regexp_extract_all(text, pattern, rule.group).alias("secret"),
    )

    def measure_match(part: Column, index: Column) -> Column:
        length = F.length(part["match" if rule.whole_match else "secret"])
        return F.struct(
            F.lit(rule.version).alias("rule"),
            index.alias("number"),
            (F.length(part["gap"]) + F.length(part["match"])).alias("advance"),
            F.when(F.length(part["secret"]) >= rule.min_length, length).alias("width"),
        )

    return F.when(
        F.array_contains("rules", rule.version) & text.rlike(rule.pattern),
        F.transform(parts, measure_match),
    )


def _scan_blobs(blobs: DataFrame, rules: Sequence[SecretRule]) -> DataFrame:
    """Scan distinct blobs, given their ``text`` and pending ``rules``, and return the new ledger rows."""
    matches = F.flatten(F.array_compact(F.array(*map(_find_matches, rules))))
    running_window = (
        Window.partitionBy("blob", "rule")
        .orderBy("number")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    finding = F.struct("rule", (F.col("end") - F.col("width")).alias("start"), "end")
    return (
        blobs.select("blob", "rules", F.inline_outer(matches))
        .withColumn("end", F.sum("advance").over(running_window).cast("int"))
        .groupBy("blob", "rules")
        .agg(F.collect_list(F.when(F.isnotnull("width"), finding)).alias("findings"))
    )


def _update_ledger(
    documents: DataFrame, blobs: DataFrame, ledger_dir: str, rules: Sequence[SecretRule]
) -> None:
    """Scan and append the (blob, rule) pairs missing from the ledger. If they are few, shuffle only their texts."""
    rule_versions = F.lit([rule.version for rule in rules])
    scans = read_ledger(documents.sparkSession, ledger_dir)
    scanned = scans.groupBy("blob").agg(F.flatten(F.collect_set("rules")).alias("seen"))
    missing = F.coalesce(F.array_except(rule_versions, "seen"), rule_versions).alias(
        "rules"
    )
    pending = stored(
        blobs.join(scanned, "blob", "left")
        .select("blob", missing)
        .filter(F.size("rules") > 0),
        "unseen",
    )
    if pending.isEmpty():
        return
    texts = documents.select(_blob_hash().alias("blob"), text_or_empty().alias("text"))
    if fits_broadcast(pending, F.size("rules")):
        to_scan = texts.join(F.broadcast(pending), "blob").dropDuplicates(["blob"])
    else:
        to_scan = texts.dropDuplicates(["blob"]).join(pending, "blob")
    _scan_blobs(to_scan, rules).write.mode("append").parquet(ledger_dir)


def _with_findings(
    rows: DataFrame,
    documents: DataFrame,
    path_col: str,
    ledger_dir: str,
    rules: Sequence[SecretRule],
) -> DataFrame:
    """Update the ledger, then left join its findings to packed rows keyed by blob hash (null if there are none)."""
    if not rules:
        raise SettingsError("A secret scan needs at least one rule.")
    rows = rows.withColumnRenamed("key", "blob")
    blobs = stored(rows.groupBy("blob").agg(F.count("*").alias("n_rows")), "blobs")
    _update_ledger(documents, blobs, ledger_dir, rules)

    def add_kind(finding: Column) -> Column:
        kind = F.lit([rule.kind for rule in rules])[finding["place"] - 1]
        return F.struct(
            kind.alias("kind"),
            finding["start"].alias("start"),
            finding["end"].alias("end"),
        )

    results = (
        read_ledger(rows.sparkSession, ledger_dir)
        .select("blob", F.inline("findings"))
        .withColumn(
            "place",
            F.array_position(F.lit([rule.version for rule in rules]), F.col("rule")),
        )
        .filter(F.col("place") > 0)
        .groupBy("blob")
        .agg(
            F.transform(
                F.sort_array(F.collect_set(F.struct("start", "place", "end"))), add_kind
            ).alias("findings")
        )
        .join(blobs, "blob")
    )
    return skew_join_groups(
        rows,
        stored(results, "findings"),
        "blob",
        F.col("row")[path_col],
        entries=F.size("findings"),
    )


def scan_secrets(
    documents: DataFrame,
    ledger_dir: str,
    rules: Sequence[SecretRule] = DEFAULT_RULES,
    path_col: str = "doc_id",
) -> DataFrame:
    """Scan for secrets and return each row without ``text``, adding the hex ``blob`` hash and its ``findings``.

    ``path_col`` is the column that identifies a document's location. Other columns, such as a revision, pass through
    unless their name collides with an output column. Findings are (kind, start, end) in code points, sorted by start
    and then by the order of ``rules``; findings from different rules may overlap. Texts are scanned in full. Null text
    is treated as the empty blob, which has no findings. Duplicate rows and rows with null paths are preserved.
    """
    blob_refs = packed(documents, _blob_hash()).withColumn(
        "row", F.col("row").dropFields("text")
    )
    scanned = _with_findings(
        stored(blob_refs, "addresses"), documents, path_col, ledger_dir, rules
    )
    row = F.col("row").withField("blob", F.lower(F.hex("blob")))
    row = row.withField(
        "findings", F.coalesce("findings", F.array().cast(FINDINGS_TYPE))
    )
    return scanned.select(row.alias("row")).select("row.*")


def redact_secrets(
    documents: DataFrame,
    ledger_dir: str,
    rules: Sequence[SecretRule] = DEFAULT_RULES,
    path_col: str = "doc_id",
    mask: str = "[SECRET]",
) -> DataFrame:
    """Replace each span that ``scan_secrets`` finds with ``mask``, preserving all rows and columns.

    ``n_chars``, if present, is recomputed for redacted texts. Other rows, including null texts, are unchanged.
    """
    scanned = _with_findings(
        packed(documents, _blob_hash()), documents, path_col, ledger_dir, rules
    )
    redacted_text = replace_spans(F.col("row.text"), F.col("findings"), mask)
    return unpack_with_text(scanned, F.when(F.isnotnull("findings"), redacted_text))
