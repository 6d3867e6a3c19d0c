"""Run one job from the command line.

    python -m tessera <job> <data_dir> [--out PATH] [--shared PATH] [--master URL] [--show N]

Without ``--out`` the result is printed (``--show`` rows); with it, the result is written
as Parquet to PATH. ``--shared`` sets ``spark.checkpoint.dir`` when the session has none.
"""

from __future__ import annotations

import argparse

from tessera.plans import forum_maintenance, forum_migration, forum_queries, panel_reports
from tessera.session import build_session
from tessera.streaming import jobs as streaming_jobs
from tessera.streaming import migration as streaming_migration

MODULES = (panel_reports, forum_migration, forum_maintenance, forum_queries, streaming_jobs, streaming_migration)


def find_job(name: str):
    for module in MODULES:
        job = getattr(module, name, None)
        if callable(job) and not name.startswith("_"):
            return job
    raise SystemExit(f"unknown job {name!r}")


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="python -m tessera")
    parser.add_argument("job")
    parser.add_argument("data_dir")
    parser.add_argument("--out")
    parser.add_argument("--shared")
    parser.add_argument("--master", default="local[*]")
    parser.add_argument("--show", type=int, default=20)
    args = parser.parse_args(argv)
    spark = build_session(args.master, checkpoint_dir=args.shared)
    result = find_job(args.job)(spark, args.data_dir)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
