"""Command line: run one job over a folder of tables and show or save its rows.

    python -m tickerlake current_indicator_table /data/tables --out /data/out/indicators
    python -m tickerlake run_downloads /data/tables --show 20

With --symbols, build and publish the tables of these symbols for a range of dates:

    python -m tickerlake run_ticker_range /data/tables --symbols ABCD EFGH --start 2024-01-01 --end 2025-01-01 --out /data/out
"""

from __future__ import annotations

import argparse
import inspect
import logging

from tickerlake.plans import jobs, pipeline, sinks, streams
from tickerlake.session import local_session
from tickerlake.sources import tables

MODULES = (jobs, pipeline, sinks, streams)


def job_names() -> list[str]:
    names = set()
    for module in MODULES:
        for name in dir(module):
            fn = getattr(module, name)
            if (callable(fn) and not name.startswith("_") and getattr(fn, "__module__", "") == module.__name__
                    and list(inspect.signature(fn).parameters) == ["spark", "data_dir"]):
                names.add(name)
    return sorted(names)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="tickerlake", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", help="job name, e.g. current_indicator_table; 'list' shows them all")
    parser.add_argument("data_dir", nargs="?", help="folder holding bars_raw.parquet, fetch_runs.parquet, tickers.parquet")
    parser.add_argument("--out", help="write the result as Parquet, partitioned by symbol when it has one")
    parser.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    parser.add_argument("--symbols", nargs="+", help="run_ticker_range only: the symbols to publish under --out")
    parser.add_argument("--start", default="0001-01-01", help="with --symbols: first day")
    parser.add_argument("--end", default="9999-12-31", help="with --symbols: day after the last")
    args = parser.parse_args(argv)
    if args.job == "list":
        print("\n".join(job_names()))
        return
    logging.basicConfig(level=logging.INFO, format="%(levelname)s %(name)s: %(message)s")
    fn = next((getattr(m, args.job) for m in MODULES if hasattr(m, args.job)), None)
    if fn is None or not args.data_dir:
        parser.error("unknown job or missing data_dir (try: python -m tickerlake list)")
    if args.symbols and (args.job != "run_ticker_range" or not args.out):
        parser.error("--symbols goes with run_ticker_range and --out")
    spark = local_session()
    if args.symbols:
        chosen = spark.createDataFrame([(s,) for s in args.symbols], "symbol string")
        pipeline.publish_range(spark, tables.bars_raw(spark, args.data_dir), tables.fetch_runs(spark, args.data_dir),
                               chosen, args.start, args.end, args.out).show(len(args.symbols), truncate=False)
        return
    df = fn(spark, args.data_dir)
    if args.out:
        writer = df.write.mode("overwrite")
        if "symbol" in df.columns:
            writer = writer.partitionBy("symbol")
        writer.parquet(args.out)
    else:
        df.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
