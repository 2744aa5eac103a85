"""Run a job from the command line or ``spark-submit``.

    python -m lodgemart list
    python -m lodgemart run booking_report --base /data/hotel_shop --out /data/out/booking_report \\
        --param as_of="2025-11-20 10:30:00"

``run`` reads the tables under ``--base``, runs the job and writes its result
as Parquet to ``--out`` (or prints a sample with ``--show N``).  ``--param``
passes a keyword argument of the job (repeatable).
"""

from __future__ import annotations

import argparse
import importlib
import inspect
import sys
from collections.abc import Callable

from pyspark.sql import SparkSession

from lodgemart.session import build_session

JOB_MODULES = (
    "lodgemart.plans.hotel", "lodgemart.plans.sweep", "lodgemart.plans.shop", "lodgemart.plans.trends",
    "lodgemart.plans.buyers", "lodgemart.plans.costing", "lodgemart.plans.rooms", "lodgemart.plans.functions_in_sql",
    "lodgemart.plans.guests", "lodgemart.plans.demand",
    "lodgemart.plans.quality", "lodgemart.plans.maintenance", "lodgemart.plans.feed",
    "lodgemart.streaming.stock", "lodgemart.streaming.cancellations", "lodgemart.streaming.sweep",
    "lodgemart.streaming.orders_feed", "lodgemart.streaming.payments", "lodgemart.streaming.balances",
)


def jobs() -> dict[str, Callable]:
    """Every ``<name>_query(spark, base, ...)`` function, by name."""
    found = {}
    for module_name in JOB_MODULES:
        module = importlib.import_module(module_name)
        for attr, fn in inspect.getmembers(module, inspect.isfunction):
            if attr.endswith("_query") and fn.__module__ == module_name:
                found[attr[: -len("_query")]] = fn
    return dict(sorted(found.items()))


def _parse_params(pairs: list[str]) -> dict[str, object]:
    params = {}
    for pair in pairs:
        key, _, value = pair.partition("=")
        params[key] = int(value) if value.lstrip("-").isdigit() else value
    return params


def main(argv: list[str] | None = None, spark: SparkSession | None = None) -> int:
    parser = argparse.ArgumentParser(prog="lodgemart")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("--base", required=True, help="folder holding <table>.parquet")
    run.add_argument("--out", help="write the result here as Parquet (a new location)")
    run.add_argument("--overwrite", action="store_true", help="replace what is at --out")
    run.add_argument("--show", type=int, default=0, help="print this many rows")
    run.add_argument("--param", action="append", default=[], help="key=value job argument")
    args = parser.parse_args(argv)
    registry = jobs()
    if args.command == "list":
        for name, fn in registry.items():
            job = getattr(inspect.getmodule(fn), name, None)
            doc = inspect.getdoc(job) if callable(job) else None
            summary = (doc or inspect.getdoc(fn) or "").split("\n")[0]
            print(f"{name}\t{summary}")
        return 0
    if args.job not in registry:
        parser.error(f"unknown job {args.job}; see 'list'")
    session = spark or build_session()
    result = registry[args.job](session, args.base, **_parse_params(args.param))
    if args.out:
        result.write.mode("overwrite" if args.overwrite else "errorifexists").parquet(args.out)
    if args.show:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
