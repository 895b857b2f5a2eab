"""Command line.

``python -m market_movers ingest <landing_root> <data_dir> [--master EQUITY_L.csv]`` adds
newly landed quote files (and the master file) to a data folder;
``python -m market_movers <job> <data_dir> [--out PATH] [--show N] [--master URL]`` runs
one job over it.

Runs one job over the tables of a data folder and either writes its result as Parquet
to ``--out`` or shows the first rows.  Spark settings come from the usual
``spark-submit`` / ``spark-defaults.conf`` mechanisms.
"""

from __future__ import annotations

import argparse

from market_movers.catalog import JOBS
from market_movers.session import build_session


def ingest_main(argv) -> None:
    """``python -m market_movers ingest <landing_root> <data_dir> [--master FILE]``."""
    from market_movers.plans.ingest import ingest_landing_folder, ingest_master
    parser = argparse.ArgumentParser(prog="market_movers ingest")
    parser.add_argument("landing_root")
    parser.add_argument("data_dir")
    parser.add_argument("--master", help="securities master CSV file")
    parser.add_argument("--master-url", dest="master_url", help="Spark master URL")
    args = parser.parse_args(argv)
    spark = build_session("market_movers ingest", master=args.master_url)
    if args.master:
        ingest_master(spark, args.master, args.data_dir)
    added = ingest_landing_folder(spark, args.landing_root, args.data_dir)
    added.show(50, truncate=False)


def main(argv=None) -> None:
    import sys
    argv = sys.argv[1:] if argv is None else argv
    if argv and argv[0] == "ingest":
        ingest_main(argv[1:])
        return
    parser = argparse.ArgumentParser(prog="market_movers")
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("data_dir")
    parser.add_argument("--out", help="write the result as Parquet here")
    parser.add_argument("--tables", help="folder of lasting tables that a load or stream job continues")
    parser.add_argument("--show", type=int, default=20, help="rows to print when --out is absent")
    parser.add_argument("--master", help="Spark master URL (default: from the Spark configuration)")
    args = parser.parse_args(argv)
    spark = build_session(f"market_movers {args.job}", master=args.master)
    result = JOBS[args.job](spark, args.data_dir, **({"tables_dir": args.tables} if args.tables else {}))
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
