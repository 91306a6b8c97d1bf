"""Run one job from the command line.

    python -m bursar JOB PATH [--out FOLDER] [--master local[8]] [--show 20] [--save FOLDER]

PATH holds ``{table}.parquet`` for each input table. ``--out`` is where publishing jobs write
their snapshot versions; ``--save`` writes the job's result as Parquet; otherwise the first
``--show`` rows are printed. ``python -m bursar --list`` lists the jobs.
"""

from __future__ import annotations

import argparse
import inspect

from bursar import entrypoints
from bursar.session import build_session


def available_jobs() -> dict:
    jobs = {}
    for name, fn in vars(entrypoints).items():
        if name.startswith("_") or not callable(fn) or getattr(fn, "__module__", "") != \
                entrypoints.__name__:
            continue
        params = list(inspect.signature(fn).parameters)
        if params[:2] == ["spark", "path"]:
            jobs[name] = fn
    return jobs


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="bursar", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", nargs="?")
    parser.add_argument("path", nargs="?")
    parser.add_argument("--out")
    parser.add_argument("--master")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--save")
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args(argv)
    jobs = available_jobs()
    if args.list or not args.job:
        print("\n".join(sorted(jobs)))
        return
    if args.job not in jobs or not args.path:
        parser.error(f"unknown job {args.job!r} or missing PATH; see --list")
    spark = build_session(args.master)
    fn = jobs[args.job]
    kwargs = {"out": args.out} if args.out and "out" in inspect.signature(fn).parameters else {}
    result = fn(spark, args.path, **kwargs)
    if args.save:
        result.write.mode("errorifexists").parquet(args.save)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
