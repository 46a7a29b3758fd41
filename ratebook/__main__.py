"""Run one pricing job on a book folder: ``python -m ratebook <job> <folder> [--show N] [--master M]``.

Jobs are the functions of ``ratebook.plans.jobs`` (read-only results),
``ratebook.plans.build`` (publishing jobs) and ``ratebook.streaming.jobs``
that take ``(spark, folder)``.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from ratebook.plans import build, jobs
from ratebook.plans.session import pricing_session
from ratebook.streaming import jobs as streaming


def _job(name: str):
    for module in (build, jobs, streaming):
        fn = getattr(module, name, None)
        if inspect.isfunction(fn) and fn.__module__ == module.__name__ and not name.startswith("_"):
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "folder"]:
                return fn
    return None


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m ratebook", description=__doc__.splitlines()[0])
    parser.add_argument("job", help="job name, e.g. full_build or mart_by_age")
    parser.add_argument("folder", help="folder holding policy_records, claim_records and region_lookup")
    parser.add_argument("--show", type=int, default=20, help="rows to print (0 prints none)")
    parser.add_argument("--master", default=None, help="Spark master, e.g. local[8]")
    args = parser.parse_args(argv)
    fn = _job(args.job)
    if fn is None:
        parser.error(f"unknown job {args.job!r}")
    spark = pricing_session(master=args.master)
    result = fn(spark, args.folder)
    if args.show:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
