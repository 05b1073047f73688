"""Command line: run one job over a data folder and show or save its result.

    python -m citytrace congestion_report /data/run --show 20
    python -m citytrace region_report /data/run --param x=21.91 --param y=43.32 --param size=SMALL
    python -m citytrace lane_report /data/run --output /data/reports/lanes

Job names are the function names in ``citytrace.plans``; ``--list`` shows them.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from citytrace.plans import batch, comparison, forecast, history, incidents, models, preparation, refresh, streams, trips


def jobs() -> dict:
    """Every job of ``citytrace.plans`` that takes ``(spark, data_dir)`` and returns a table."""
    found = {}
    for module in (batch, comparison, forecast, history, incidents, preparation, models, refresh, streams, trips):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            sig = inspect.signature(fn)
            if list(sig.parameters)[:2] == ["spark", "data_dir"] and sig.return_annotation == "DataFrame":
                found[name] = fn
    return found


def _value(text: str):
    if text.lower() in ("true", "false"):
        return text.lower() == "true"
    for kind in (int, float):
        try:
            return kind(text)
        except ValueError:
            pass
    return text


def main(argv: list[str] | None = None) -> None:
    """Run one job from the command line."""
    parser = argparse.ArgumentParser(prog="citytrace")
    parser.add_argument("job", nargs="?")
    parser.add_argument("data_dir", nargs="?")
    parser.add_argument("--param", action="append", default=[], help="name=value passed to the job")
    parser.add_argument("--show", type=int, default=20, help="rows to print when no output is given")
    parser.add_argument("--output", help="write the result as Parquet to this new folder")
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args(argv)
    table = jobs()
    if args.list or not args.job:
        print("\n".join(sorted(table)))
        return
    params = dict(p.split("=", 1) for p in args.param)
    spark = SparkSession.builder.appName(f"citytrace-{args.job}").getOrCreate()
    result = table[args.job](spark, args.data_dir, **{k: _value(v) for k, v in params.items()})
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
