"""Command line runner: ``python -m ledgerflow JOB LANDING_DIR [--output PATH]``.

Runs one job over a landing folder of source tables, or over the database of a JDBC
URL, and writes its result as Parquet to ``--output`` (or prints the first rows when no
output is given). The jobs ``sync`` and ``stream`` keep their deliveries and state in
``--output``: run again, they add what is new.
"""

from __future__ import annotations

import argparse

from ledgerflow.plans.catalog import JOBS
from ledgerflow.plans.deliveries import DELIVERIES
from ledgerflow.session import build_session


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m ledgerflow", description=__doc__)
    parser.add_argument("job", choices=sorted(JOBS | DELIVERIES))
    parser.add_argument("landing_dir", help="folder holding <table>.parquet for every source table, or a JDBC URL")
    parser.add_argument("--output", help="write the result here as Parquet")
    parser.add_argument("--master", help="Spark master, e.g. local[8]; omit under spark-submit")
    parser.add_argument("--shuffle-partitions", type=int, default=None)
    args = parser.parse_args(argv)
    if args.job in DELIVERIES and not args.output:
        parser.error(f"{args.job} needs --output, the folder of its deliveries and state")

    spark = build_session(args.master, shuffle_partitions=args.shuffle_partitions)
    if args.job in DELIVERIES:
        DELIVERIES[args.job](spark, args.landing_dir, args.output).groupBy("feed").count().show()
        return
    result = JOBS[args.job](spark, args.landing_dir)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        result.show(20, truncate=False)


if __name__ == "__main__":
    main()
