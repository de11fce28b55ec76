"""Run one job from the command line.

    python -m fleetline JOB DATA_DIR [--out PATH] [--master local[8]] [--show N]

JOB is a function name in ``fleetline.jobs`` (for example
``mart_fleet_electrification``); DATA_DIR holds the landed register tables.
With ``--out`` the result is written as Parquet, otherwise its first rows
are printed.
"""

from __future__ import annotations

import argparse
import sys

from fleetline import jobs
from fleetline.session import build_session


def job_names() -> list[str]:
    return sorted(
        name for name, fn in vars(jobs).items()
        if callable(fn) and not name.startswith("_") and getattr(fn, "__module__", "") == jobs.__name__
        and name not in {"new_store", "Register"}
    )


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m fleetline", description="Run one fleet analytics job.")
    parser.add_argument("job", choices=job_names())
    parser.add_argument("data_dir")
    parser.add_argument("--out", help="write the result as Parquet to this path")
    parser.add_argument("--master", default="local[*]")
    parser.add_argument("--show", type=int, default=20)
    args = parser.parse_args(argv)
    spark = build_session(args.master, f"fleetline-{args.job}")
    result = getattr(jobs, args.job)(spark, args.data_dir)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
