"""Command line: ``python -m rivulet <job> <tables folder> <output folder>``.

Runs one of the ready-made jobs on the tables in the given folder (for the streaming
jobs, the folder whose table files arrive over time) and writes its result as parquet.
``python -m rivulet --list`` prints the job names.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from rivulet.plans import files, lateness, lines, sensors, streams, words
from rivulet.session import build_session

MODULES = (words, lines, sensors, lateness, streams, files)


def jobs() -> dict:
    found = {}
    for module in MODULES:
        for name in dir(module):
            fn = getattr(module, name)
            if callable(fn) and not name.startswith("_") and getattr(fn, "__module__", "") == module.__name__:
                params = inspect.signature(fn).parameters.values()
                names, needed = [p.name for p in params], [p.name for p in params if p.default is p.empty]
                if names[:2] in (["spark", "folder"], ["spark", "tables"]) and len(needed) == 2:
                    found[name.removesuffix("_job")] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="rivulet", description=__doc__)
    parser.add_argument("job", nargs="?", help="job name")
    parser.add_argument("tables", nargs="?", help="folder holding the input tables")
    parser.add_argument("out", nargs="?", help="folder to write the result to (parquet)")
    parser.add_argument("--list", action="store_true", help="list the jobs")
    parser.add_argument("--job-folder", help="where a streaming job keeps its checkpoint and outputs; the same folder resumes it")
    parser.add_argument("--master", default=None, help="Spark master, when not set by spark-submit")
    args = parser.parse_args(argv)
    available = jobs()
    if args.list or not args.job:
        print("\n".join(sorted(available)))
        return 0
    if args.job not in available or not args.tables or not args.out:
        parser.error("need a known job, a tables folder and an output folder")
    job = available[args.job]
    if args.job_folder and list(inspect.signature(job).parameters)[1] != "tables":
        parser.error("only streaming jobs take a job folder")
    spark = build_session(master=args.master)
    job(spark, args.tables, **({"folder": args.job_folder} if args.job_folder else {})).write.parquet(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
