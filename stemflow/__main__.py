"""Run one job from the command line.

    python -m stemflow <job> <folder of raw tables> [--out PATH] [--show N] [--master URL]

Without ``--out`` the first rows are printed; with it the result is written
as Parquet to PATH (replacing an earlier result there).
"""

from __future__ import annotations

import argparse
import inspect

from stemflow import jobs
from stemflow.session import build_session


def available_jobs() -> dict:
    """Every public job of ``stemflow.jobs`` taking (spark, folder)."""
    out = {}
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        if name.startswith("_") or fn.__module__ != jobs.__name__:
            continue
        if list(inspect.signature(fn).parameters) == ["spark", "folder"]:
            out[name] = fn
    return out


def main(argv: list[str] | None = None) -> None:
    runnable = available_jobs()
    parser = argparse.ArgumentParser(prog="stemflow", description="Run a warehouse job.")
    parser.add_argument("job", choices=sorted(runnable))
    parser.add_argument("folder", help="folder holding <table>.parquet raw tables")
    parser.add_argument("--out", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to print without --out")
    parser.add_argument("--master", help="Spark master, e.g. local[8]")
    args = parser.parse_args(argv)
    spark = build_session(f"stemflow-{args.job}", master=args.master)
    result = runnable[args.job](spark, args.folder)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
