"""Scoring stage: assign customers to segments using a saved model, without refitting."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from patronmap.config import DEFAULTS, CleaningRules
from patronmap.model import SegmentationModel
from patronmap.operators.cleaning import clean_lines
from patronmap.operators.features import build_customer_features
from patronmap.operators.history import build_monthly_features
from patronmap.operators.scoring import (
    repeated_ids,
    score_customers,
    with_reject_reason,
)
from patronmap.operators.validation import (
    raise_on_violations,
    validate_monthly_features,
    validate_scoring_input,
)
from patronmap.sources.schemas import CUSTOMER_KEY
from patronmap.sources.store import TableStore

SCORED_CUSTOMERS = "scored_customers"
REJECTED_CUSTOMERS = "rejected_customers"
DUPLICATE_IDS = "repeated_ids"
INPUT_REPORT = "scoring_input_report"
SEGMENT_HISTORY = "segment_history"


def score_new_customers(
    customers: DataFrame,
    model: SegmentationModel,
    output: TableStore,
    strict: bool = False,
) -> DataFrame:
    """Score unvalidated feature rows. Invalid rows are quarantined with a reject reason and counted in a report.

    If ``strict`` is set, any invalid row fails the job instead, before anything is written.
    """
    report = validate_scoring_input(customers, model.pca.feature_cols)
    if strict:
        raise_on_violations(report, "The scoring input", allow_empty=True)
    # Write the duplicate IDs first so they are computed once and their size is known, avoiding a shuffle if they are few.
    validated = with_reject_reason(
        customers, model, output.write(DUPLICATE_IDS, repeated_ids(customers))
    )
    tables = {
        SCORED_CUSTOMERS: score_customers(
            validated.filter(F.isnull("reject_reason")), model
        ),
        REJECTED_CUSTOMERS: validated.filter(F.isnotnull("reject_reason")),
        INPUT_REPORT: report,
    }
    return output.write_all(tables)[SCORED_CUSTOMERS]


def score_from_invoices(
    raw_lines: DataFrame,
    model: SegmentationModel,
    output: TableStore,
    rules: CleaningRules = DEFAULTS.cleaning,
) -> DataFrame:
    """Score every customer with a sale in the raw invoice lines, winsorising prices at the model's training cap."""
    features = build_customer_features(
        *clean_lines(raw_lines, rules), price_cap=model.winsor_cap
    )
    raise_on_violations(
        validate_scoring_input(features, model.pca.feature_cols),
        "The built feature table",
        allow_empty=True,
    )
    return output.write(
        SCORED_CUSTOMERS, score_customers(features, model, keep=["net_monetary"])
    )


def segment_history(
    raw_lines: DataFrame,
    model: SegmentationModel,
    output: TableStore,
    rules: CleaningRules = DEFAULTS.cleaning,
) -> DataFrame:
    """Write point-in-time ``score_from_invoices`` results for each month end, including the model's features.

    ``previous_segment`` is the customer's segment in the previous month that had sales, or null in their first month.
    """
    monthly_features = build_monthly_features(
        *clean_lines(raw_lines, rules), model.winsor_cap
    )
    raise_on_violations(
        validate_monthly_features(monthly_features, model.pca.feature_cols),
        "The monthly feature table",
    )
    passthrough_cols = dict.fromkeys(
        [
            "snapshot_month",
            "recency",
            "frequency",
            "net_monetary",
            *model.pca.feature_cols,
        ]
    )
    previous_segment = F.lag("segment").over(
        Window.partitionBy(CUSTOMER_KEY).orderBy("snapshot_month")
    )
    scored = score_customers(monthly_features, model, list(passthrough_cols))
    return output.write(
        SEGMENT_HISTORY, scored.withColumn("previous_segment", previous_segment)
    )
