"""Run one job from the command line and show or save its result.

    python -m panelkit monthly_usage /data/panel
    python -m panelkit full_refresh /data/panel --master local[8]
    python -m panelkit describe_usage /data/panel --output /data/out/describe --format parquet

The job name is any job of ``panelkit.plans`` (reports, publishing, models,
access views, streaming ingest); each takes the session and the data folder.
Jobs that write tables put them under the session's checkpoint folder
(``--conf spark.checkpoint.dir=...``).
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from panelkit.plans import access, models, publish, reports, stream
from panelkit.session import build_session

MODULES = [reports, publish, models, access, stream]


def jobs() -> dict[str, object]:
    """Public functions of the plan modules that take (spark, data_dir)."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "data_dir"]:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    available = jobs()
    parser = argparse.ArgumentParser(prog="python -m panelkit", description=__doc__.split("\n")[0])
    parser.add_argument("job", choices=sorted(available), metavar="job", help="job name, e.g. monthly_usage")
    parser.add_argument("data_dir", help="folder holding raw_usage.parquet, usage_uploads.parquet, ...")
    parser.add_argument("--master", default=None, help="Spark master, e.g. local[8]")
    parser.add_argument("--conf", action="append", default=[], help="extra Spark setting key=value")
    parser.add_argument("--show", type=int, default=20, help="rows to print when no output is given")
    parser.add_argument("--output", default=None, help="write the result here instead of printing it")
    parser.add_argument("--format", default="parquet", help="output format (parquet, csv, json)")
    args = parser.parse_args(argv)

    conf = dict(kv.split("=", 1) for kv in args.conf)
    started_here = SparkSession.getActiveSession() is None
    spark = build_session(args.master, **conf)
    result = available[args.job](spark, args.data_dir)
    if args.output:
        result.write.mode("errorifexists").format(args.format).save(args.output)
    else:
        result.show(args.show, truncate=False)
    if started_here:
        spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
