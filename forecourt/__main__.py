"""Command line: ``python -m forecourt COMMAND`` (or through spark-submit).

``transform INPUT OUTPUT`` runs the transform stage (clean, train and score, summarise) on
a listing feed and writes the stage folders under OUTPUT. INPUT is a data folder holding
``car_listings.parquet``, or with ``--csv`` a folder of feed CSV files.

``publish RUN TABLE`` replaces the serving table in the folder TABLE by the scored listings
that a transform stage left under RUN. It fails, and changes nothing, if a VIN is missing or
repeated; ``--skip-null-vins`` leaves rows without a VIN out instead.
"""

from __future__ import annotations

import argparse
import logging

from pyspark.sql import SparkSession

from forecourt.plans.listings import raw_listings
from forecourt.plans.serving import FolderServingTable, publish_run
from forecourt.plans.training import transform
from forecourt.sources import read_listing_csv

log = logging.getLogger("forecourt")


def main(argv=None, spark: SparkSession | None = None) -> dict:
    """Parse the command line and run it; returns the transform's metrics or the publish's report."""
    parser = argparse.ArgumentParser(prog="forecourt")
    commands = parser.add_subparsers(dest="command", required=True)
    run = commands.add_parser("transform", help="clean, train and score, summarise")
    run.add_argument("input", help="data folder with car_listings.parquet, or a CSV folder with --csv")
    run.add_argument("output", help="folder for the stage outputs")
    run.add_argument("--csv", action="store_true", help="read feed CSV files instead of the Parquet table")
    publish = commands.add_parser("publish", help="replace the serving table by stored scored listings")
    publish.add_argument("run", help="folder that a transform stage has written")
    publish.add_argument("table", help="folder of the serving table")
    publish.add_argument("--skip-null-vins", action="store_true", help="leave out rows without a VIN instead of refusing")
    args = parser.parse_args(argv)

    logging.basicConfig(level=logging.INFO, format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    session = spark or SparkSession.builder.appName(f"forecourt-{args.command}").getOrCreate()
    if args.command == "publish":
        table = FolderServingTable(session, args.table)
        report = publish_run(session, args.run, table, skip_null_vins=args.skip_null_vins).first().asDict()
        log.info("publish report %s", report)
        if not report["published"]:
            raise SystemExit("the publish was refused, and the serving table is unchanged")
        return report
    raw = read_listing_csv(session, args.input) if args.csv else raw_listings(session, args.input)
    result = transform(session, raw, args.output)
    log.info("test RMSE %s", result.metrics.get("rmse"))
    return result.metrics


if __name__ == "__main__":
    main()
