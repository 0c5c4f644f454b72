"""Run one job from the command line (for example under ``spark-submit``).

    python -m showpulse JOB TABLES_DIR [--out PATH] [--param NAME=VALUE ...]

Without ``--out`` the first rows are printed; with it the result is written
as Parquet.  Parameters are passed to the job as strings, or as integers when
they look like one.
"""

from __future__ import annotations

import argparse
import inspect

from showpulse.plans import calendar, jobs, log_quality, log_views, popularity, recommend, serving, store_admin
from showpulse.session import build_session
from showpulse.sources import log_files, sql
from showpulse.streaming import dedupe, ingest, refresh, trending

MODULES = [popularity, calendar, jobs, serving, store_admin, log_quality, log_views, recommend, log_files, sql,
           refresh, trending, dedupe, ingest]


def available_jobs() -> dict:
    """Every job: a public function taking (spark, tables_dir, ...) and returning a DataFrame."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            sig = inspect.signature(fn)
            if list(sig.parameters)[:2] == ["spark", "tables_dir"] and sig.return_annotation == "DataFrame":
                found[name] = fn
    return found


def _value(text: str):
    try:
        return int(text)
    except ValueError:
        return None if text.lower() == "null" else text


def main(argv: list[str] | None = None) -> None:
    registry = available_jobs()
    parser = argparse.ArgumentParser(prog="showpulse", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=sorted(registry))
    parser.add_argument("tables_dir")
    parser.add_argument("--out")
    parser.add_argument("--param", action="append", default=[], metavar="NAME=VALUE")
    parser.add_argument("--master")
    parser.add_argument("--cluster", action="store_true", help="use the large-cluster settings")
    args = parser.parse_args(argv)
    params = dict(p.split("=", 1) for p in args.param)
    spark = build_session(f"showpulse-{args.job}", master=args.master, cluster=args.cluster)
    result = registry[args.job](spark, args.tables_dir, **{k: _value(v) for k, v in params.items()})
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(50, truncate=False)


if __name__ == "__main__":
    main()
