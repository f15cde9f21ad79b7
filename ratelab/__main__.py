"""Run one job from the command line.

    python -m ratelab --list
    python -m ratelab most_desirable_users /data/ratings
    python -m ratelab rater_summary /data/ratings --out /data/reports/rater_summary

Without ``--out`` the first rows are shown; with it the result is stored as
Parquet in that (new) folder.  The session is built with the package's
recommended settings; ``spark.checkpoint.dir`` must name shared storage.
"""

from __future__ import annotations

import argparse
import inspect

from ratelab.plans import batches, feeds, graph, profiles, ratings, recommend, streams

MODULES = (ratings, graph, feeds, profiles, recommend, batches, streams)


def jobs() -> dict:
    """Every public ``job(spark, base_dir)`` of the plan modules."""
    found = {}
    for mod in MODULES:
        for name, fn in inspect.getmembers(mod, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if fn.__module__ == mod.__name__ and not name.startswith("_") and params[:2] == ["spark", "base_dir"]:
                found[name] = fn
    return found


def main(argv=None) -> None:
    table = jobs()
    parser = argparse.ArgumentParser(prog="python -m ratelab", description="Run a rating analytics job.")
    parser.add_argument("job", nargs="?", choices=sorted(table), metavar="job")
    parser.add_argument("base_dir", nargs="?", help="folder holding <table>.parquet files")
    parser.add_argument("--out", help="store the result as Parquet in this new folder")
    parser.add_argument("--rows", type=int, default=20, help="rows to show without --out")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        for name in sorted(table):
            doc = (inspect.getdoc(table[name]) or "").splitlines()
            print(f"{name:34} {doc[0] if doc else ''}")
        return
    if not args.base_dir:
        parser.error("base_dir is required")
    from ratelab.session import build_session
    spark = build_session()
    result = table[args.job](spark, args.base_dir)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.rows, truncate=False)


if __name__ == "__main__":
    main()
