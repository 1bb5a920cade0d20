"""Command line: ``python -m casaflow refresh <folder>`` or ``python -m casaflow run <job> <folder>``."""

from __future__ import annotations

import argparse
import sys

from casaflow import jobs
from casaflow.operators.quality import QualityCheckFailed
from casaflow.plans.layers import Layers
from casaflow.plans.refresh import full_refresh
from casaflow.session import build_session
from casaflow.sinks.store import WAREHOUSE_CONF, TableStore


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="casaflow")
    sub = parser.add_subparsers(dest="command", required=True)
    ref = sub.add_parser("refresh", help="rebuild all layers and check them")
    ref.add_argument("folder", help="folder of Parquet feeds, or the home-value CSV file if --rent-csv is given")
    ref.add_argument("--rent-csv", help="the rent CSV file")
    ref.add_argument("--warehouse")
    ref.add_argument("--run-id", help="resume the refresh with this id")
    run = sub.add_parser("run", help="run one job and show its first rows")
    run.add_argument("job")
    run.add_argument("folder")
    run.add_argument("--warehouse")
    args = parser.parse_args(argv)

    spark = build_session()
    if args.warehouse:
        spark.conf.set(WAREHOUSE_CONF, args.warehouse)
    if args.command == "refresh":
        layers = Layers.from_csv(spark, args.folder, args.rent_csv) if args.rent_csv else Layers(spark, args.folder)
        try:
            report = full_refresh(spark, layers.home_feed, layers.rent_feed, TableStore.from_session(spark),
                                  run_id=args.run_id)
            report.show(30, truncate=False)
        except QualityCheckFailed as failure:
            print(f"refresh failed: {failure}", file=sys.stderr)
            return 1
        return 0
    getattr(jobs, args.job)(spark, args.folder).show(20, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
