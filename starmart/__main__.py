"""Command line: ``python -m starmart <job> <source_dir> [--show N]``.

Runs one job over the source tables in ``source_dir`` and prints its result.
``refresh`` runs the full refresh and exits with status 1 when validation
fails (after the report has been written).
"""

from __future__ import annotations

import argparse
import sys

from starmart.plans import checks, mart, refresh, reports, stage
from starmart.session import build_session
from starmart.streaming import jobs as streaming

MODULES = (mart, reports, checks, stage, refresh, streaming)


def find_job(name: str):
    """The job function called ``name``."""
    for mod in MODULES:
        fn = getattr(mod, name, None)
        if callable(fn):
            return fn
    raise SystemExit(f"unknown job {name!r}")


def main(argv: list[str] | None = None) -> int:
    """Parse the command line, run the job and print its result."""
    parser = argparse.ArgumentParser(prog="starmart")
    parser.add_argument("job", help="job name, e.g. revenue_by_year_category, or 'refresh'")
    parser.add_argument("source_dir")
    parser.add_argument("--master", default=None)
    parser.add_argument("--show", type=int, default=50)
    args = parser.parse_args(argv)
    spark = build_session(args.master)
    if args.job == "refresh":
        try:
            refresh.full_refresh(spark, args.source_dir).show(args.show, truncate=False)
        except refresh.MartValidationError as failed:
            failed.report.show(truncate=False)
            print(str(failed), file=sys.stderr)
            return 1
        return 0
    find_job(args.job)(spark, args.source_dir).show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
