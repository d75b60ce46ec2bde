"""CLI entry point: run ``python -m patronmap <job> --config settings.toml``, or pass this file to spark-submit."""

from __future__ import annotations

import argparse
import logging
import sys
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from patronmap.config import DEFAULTS, Settings, load_settings
from patronmap.errors import JobError
from patronmap.plans.deliveries import (
    LAST_DELIVERY,
    ingest_deliveries,
    merge_deliveries,
)
from patronmap.plans.end_to_end import (
    raise_on_failures,
    run_all,
    write_checks,
    write_reports,
)
from patronmap.plans.fit import fit_segmentation
from patronmap.plans.model_cards import write_model_cards
from patronmap.plans.prepare import prepare_customer_features
from patronmap.plans.score import (
    score_from_invoices,
    score_new_customers,
    segment_history,
)
from patronmap.session import session_builder
from patronmap.sources.exports import read_export_files
from patronmap.sources.model_store import load_model, load_models
from patronmap.sources.schemas import (
    FEATURES,
    INVOICE_EXPORTS,
    INVOICE_LINES,
    NEW_CUSTOMERS,
    Table,
)
from patronmap.sources.store import open_stores
from patronmap.streaming import jobs as streams
from patronmap.streaming.tables import read_stream

JOBS = {
    "all": "run data, model, reports and check in order",
    "data": "clean the invoice lines and build the customer features",
    "model": "fit, validate, name and save the segmentation",
    "reports": "write the tables of the five reports",
    "check": "check the stored tables and the saved model against one another",
    "score": "score the table new_customers with a saved model",
    "score-invoices": "score the customers in the invoice lines with a saved model",
    "history": "score the customers in the invoice lines as they stood at each month's end",
    "cards": "measure every saved model on the stored features and write its card",
    "ingest": "read CSV deliveries into a typed table, setting bad records aside",
    "merge": "merge CSV deliveries into the stored lines and features",
    "stream-lines": "clean the deliveries that have arrived since the last run",
    "stream-revenue": "bring daily revenue up to date",
    "stream-rfm": "bring every customer's frequency and spend up to date",
    "stream-scores": "score the customer rows that have arrived since the last run",
}


def parse_arguments(argv: Sequence[str] | None = None) -> argparse.Namespace:
    """Parse the job name and its options."""
    job_help = "\n".join(
        f"  {name:16}{description}" for name, description in JOBS.items()
    )
    parser = argparse.ArgumentParser(
        "patronmap",
        epilog=f"jobs:\n{job_help}",
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument("job", choices=JOBS, metavar="job")
    parser.add_argument("--config", help="a TOML file of settings")
    parser.add_argument(
        "--input-dir", help="the folder of input tables; overrides the file"
    )
    parser.add_argument(
        "--output-dir", help="the folder of everything written; overrides the file"
    )
    parser.add_argument(
        "--deliveries",
        help="a folder of CSV files, instead of the table invoice_exports",
    )
    parser.add_argument(
        "--model-version", help="the saved model to score with; by default the newest"
    )
    parser.add_argument(
        "--strict",
        action="store_true",
        help="stop on an unknown header or a row that can't be scored",
    )
    return parser.parse_args(argv)


def build_settings(args: argparse.Namespace) -> Settings:
    """Load settings from the config file, if any, and apply command-line path overrides."""
    settings = load_settings(args.config) if args.config else DEFAULTS
    path_overrides = {
        name: getattr(args, name)
        for name in ("input_dir", "output_dir")
        if getattr(args, name)
    }
    return replace(settings, paths=replace(settings.paths, **path_overrides))


def run_job(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run the selected job to completion."""
    settings = build_settings(args)
    inputs, output = open_stores(spark, settings.paths)
    version = args.model_version
    live_store = output.folder("live")

    def read_exports() -> DataFrame:
        if args.deliveries:
            return read_export_files(spark, args.deliveries)
        return inputs.read(INVOICE_EXPORTS)

    def open_stream(table: Table) -> DataFrame:
        return read_stream(inputs, table, settings.streams.max_files_per_batch)

    match args.job:
        case "all":
            run_all(spark, settings).headline.orderBy("segment").show()
        case "data":
            prepare_customer_features(inputs, output, settings).quality.show(
                vertical=True
            )
        case "model":
            fit_segmentation(output, output, settings).headline.orderBy(
                "segment"
            ).show()
        case "reports":
            raise_on_failures(write_reports(output, settings), [])
        case "check":
            raise_on_failures([], write_checks(output, settings))
        case "score":
            score_new_customers(
                inputs.read(NEW_CUSTOMERS),
                load_model(output, version),
                output,
                args.strict,
            )
        case "score-invoices":
            score_from_invoices(
                inputs.read(INVOICE_LINES),
                load_model(output, version),
                output,
                settings.cleaning,
            )
        case "history":
            segment_history(
                inputs.read(INVOICE_LINES),
                load_model(output, version),
                output,
                settings.cleaning,
            )
        case "cards":
            write_model_cards(load_models(output), output.read(FEATURES), output).show(
                vertical=True, truncate=False
            )
        case "ingest":
            ingest_deliveries(read_exports(), output.folder(LAST_DELIVERY), args.strict)
        case "merge":
            merge_deliveries(read_exports(), output, settings, args.strict)
        case "stream-lines":
            streams.clean_deliveries(open_stream(INVOICE_EXPORTS), live_store, settings)
        case "stream-revenue":
            streams.track_daily_revenue(
                open_stream(INVOICE_LINES), live_store, settings
            )
        case "stream-rfm":
            streams.track_customers(open_stream(INVOICE_LINES), live_store, settings)
        case "stream-scores":
            streams.score_customer_stream(
                open_stream(NEW_CUSTOMERS),
                load_model(output, version),
                live_store,
                settings,
            )


def main(argv: Sequence[str] | None = None) -> int:
    """Run the CLI and return the exit code: 1 for invalid settings or data, a missing input or a failed check."""
    args = parse_arguments(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logger = logging.getLogger("patronmap")
    logger.setLevel(logging.INFO)
    try:
        run_job(session_builder(f"patronmap {args.job}").getOrCreate(), args)
    except JobError as error:
        logger.error("%s", error)
        return 1
    return 0


if __name__ == "__main__":
    sys.exit(main())
