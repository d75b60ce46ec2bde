"""End-to-end pipeline from raw invoice lines to validated segments: data, model, reports and checks, in that order."""

from __future__ import annotations

import logging
from collections.abc import Callable
from functools import partial

from pyspark.sql import SparkSession

from patronmap.config import DEFAULTS, Settings
from patronmap.errors import RunFailedError
from patronmap.plans import reports
from patronmap.plans.checks import RESCORING_CHECK, check_stage_outputs
from patronmap.plans.fit import FittedSegmentation, fit_segmentation
from patronmap.plans.prepare import load_clean_lines, prepare_customer_features
from patronmap.plans.study import ClusterStudy
from patronmap.session import run_concurrently
from patronmap.sources.model_store import load_model
from patronmap.sources.schemas import FEATURES, SCORES, SEGMENTS
from patronmap.sources.store import TableStore, open_stores

CHECK_RESULTS = "check_results"

_log = logging.getLogger(__name__)


def write_reports(
    store: TableStore, settings: Settings = DEFAULTS, study: ClusterStudy | None = None
) -> list[str]:
    """Write all five reports from the stage tables in ``store``, and return the names of those that failed."""
    features, scores, segments = map(store.read, (FEATURES, SCORES, SEGMENTS))
    sales, cancellations = load_clean_lines(store, settings.cleaning)
    model = load_model(store, settings.model_version)
    writers: dict[str, Callable[[TableStore, Settings], object]] = {
        "exploration": partial(
            reports.exploration_report, sales, cancellations, features
        ),
        "components": partial(reports.component_report, features),
        "clustering": partial(reports.clustering_report, scores, features, study=study),
        "profiles": partial(reports.profile_report, features, segments, sales),
        "final": partial(reports.final_report, features, segments, scores, model),
    }

    def run_report(name: str) -> bool:
        try:
            writers[name](store.folder(f"reports/{name}"), settings)
        except Exception:
            _log.exception("The %s report failed", name)
            return True
        return False

    failure_flags = run_concurrently(
        store.spark, *(partial(run_report, name) for name in writers)
    )
    return [name for name, failed in zip(writers, failure_flags, strict=True) if failed]


def write_checks(store: TableStore, settings: Settings = DEFAULTS) -> list[str]:
    """Check the stage tables in ``store``, write the results, and return the names of the failed checks.

    A rescoring failure is ignored for Ward labels, because nearest-centroid assignment need not reproduce them.
    """
    results = store.write(
        CHECK_RESULTS, check_stage_outputs(store, settings, settings.model_version)
    ).collect()
    ignored_checks = (
        [RESCORING_CHECK] if settings.clustering.label_source == "hclust" else []
    )
    return sorted(
        row.check_name
        for row in results
        if not row.passed and row.check_name not in ignored_checks
    )


def raise_on_failures(failed_reports: list[str], failed_checks: list[str]) -> None:
    """Raise ``RunFailedError`` if any report or check failed."""
    failures = [
        *(f"report {name}" for name in failed_reports),
        *(f"check {name}" for name in failed_checks),
    ]
    if failures:
        raise RunFailedError(f"Failed: {', '.join(failures)}")


def run_all(spark: SparkSession, settings: Settings) -> FittedSegmentation:
    """Run every stage in order, each reading the tables written by the earlier ones.

    Every table is fully overwritten and depends only on the input and the seed, so an interrupted run
    can be recovered by rerunning it.
    """
    inputs, output = open_stores(spark, settings.paths)
    prepare_customer_features(inputs, output, settings)
    fitted = fit_segmentation(output, output, settings)
    raise_on_failures(
        write_reports(output, settings, fitted.study), write_checks(output, settings)
    )
    return fitted
