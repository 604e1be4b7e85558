"""Command line: run one job over a data folder and write its result as Parquet.

    python -m adtrail <job> <data_dir> <output_dir> [--master local[*]]   (output_dir must not exist)
    python -m adtrail --list

``data_dir`` holds the input tables as ``<name>.parquet``; jobs that also
write stores, quarantine or topic folders put them under the session's
``spark.checkpoint.dir``.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from adtrail.plans import (
    attribution_jobs,
    ingest_jobs,
    insight_jobs,
    model_jobs,
    recovery_jobs,
    reports,
    settlement_jobs,
    store_jobs,
    stream_jobs,
    topic_jobs,
)

MODULES = [
    attribution_jobs, store_jobs, reports, ingest_jobs, topic_jobs, stream_jobs, model_jobs, insight_jobs, recovery_jobs, settlement_jobs,
]


def jobs() -> dict:
    """Every public job function ``(spark, data_dir) -> DataFrame`` by name."""
    found = {}
    for module in MODULES:
        for name in dir(module):
            fn = getattr(module, name)
            if (
                inspect.isfunction(fn)
                and not name.startswith("_")
                and fn.__module__ == module.__name__
                and fn.__code__.co_varnames[:2] == ("spark", "data_dir")
            ):
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="adtrail", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("data_dir", nargs="?")
    parser.add_argument("output_dir", nargs="?")
    parser.add_argument("--master", default=None)
    parser.add_argument("--list", action="store_true", help="list the jobs")
    args = parser.parse_args(argv)
    available = jobs()
    if args.list or not args.job:
        print("\n".join(sorted(available)))
        return 0
    if args.job not in available or not args.data_dir or not args.output_dir:
        parser.error("give a job from --list, a data folder and an output folder")
    from adtrail.session import build_session

    spark = build_session(args.master, app_name=f"adtrail-{args.job}")
    available[args.job](spark, args.data_dir).write.mode("errorifexists").parquet(args.output_dir)
    return 0


if __name__ == "__main__":
    sys.exit(main())
