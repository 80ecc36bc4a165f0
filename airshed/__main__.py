"""Command line: run one query over a data directory and write its result.

    python -m airshed list
    python -m airshed run aqi_transform /data/airquality /out/aqi [--format parquet]
    python -m airshed sql aqi_transform
    python -m airshed load /drop/2025-03-10.ndjson /out/aqi [--format orc] [--option compression=zlib]

``run`` writes the query's rows with Spark (Parquet by default) using the
active or a new session; ``sql`` prints the query's reference SQL, if any;
``load`` appends the air quality rows of one uploaded path to a sink.
"""

from __future__ import annotations

import argparse
import sys

from airshed.plans import airquality, approx, jobs, models, quality, reports, spatial, uploads

MODULES = (airquality, reports, uploads, quality, jobs, approx, spatial, models)


def find_query(name: str):
    """The ``(spark, data_dir)`` function of query ``name``."""
    for mod in MODULES:
        fn = getattr(mod, name + "_query", None) or getattr(mod, name, None)
        if callable(fn) and getattr(fn, "__module__", "") == mod.__name__:
            return fn
    raise SystemExit(f"unknown query: {name}")


def query_names() -> list[str]:
    names = []
    for mod in MODULES:
        for attr in dir(mod):
            fn = getattr(mod, attr)
            if (callable(fn) and not attr.startswith("_") and getattr(fn, "__module__", "") == mod.__name__
                    and list(getattr(fn, "__annotations__", {}))[:2] == ["spark", "data_dir"]):
                names.append(attr.removesuffix("_query"))
    return sorted(names)


def main(argv: list[str] | None = None) -> int:
    p = argparse.ArgumentParser(prog="python -m airshed")
    sub = p.add_subparsers(dest="cmd", required=True)
    sub.add_parser("list", help="list the queries")
    r = sub.add_parser("run", help="run a query and write its rows")
    r.add_argument("query")
    r.add_argument("data_dir")
    r.add_argument("output")
    r.add_argument("--format", default="parquet")
    r.add_argument("--master", default=None, help="master URL when no session is active")
    u = sub.add_parser("load", help="append the air quality rows of one uploaded path to a sink")
    u.add_argument("path")
    u.add_argument("sink", nargs="?", help="left out for connectors that take no path")
    u.add_argument("--format", default="parquet")
    u.add_argument("--option", action="append", default=[], metavar="NAME=VALUE", help="writer option")
    u.add_argument("--master", default=None, help="master URL when no session is active")
    s = sub.add_parser("sql", help="print a query's reference SQL")
    s.add_argument("query")
    args = p.parse_args(argv)
    if args.cmd == "list":
        print("\n".join(query_names()))
        return 0
    if args.cmd == "sql":
        for mod in MODULES:
            text = getattr(mod, args.query.upper() + "_SQL", None)
            if text:
                print(text.strip())
                return 0
        print(f"no reference SQL for {args.query}", file=sys.stderr)
        return 1
    from pyspark.sql import SparkSession

    from airshed.session import build_session
    spark = SparkSession.getActiveSession() or (
        build_session(args.master) if args.master else SparkSession.builder.getOrCreate())
    if args.cmd == "load":
        jobs.load_path(spark, args.path, args.sink, args.format, dict(o.split("=", 1) for o in args.option))
        return 0
    find_query(args.query)(spark, args.data_dir).write.format(args.format).mode("errorifexists").save(args.output)
    return 0


if __name__ == "__main__":
    raise SystemExit(main())
