"""Run one job of the library from the command line.

    python -m corpus_themes --list
    python -m corpus_themes corpus_topic_ranking /data/tables --out /data/out/ranking
    spark-submit --py-files corpus_themes.zip corpus_themes/__main__.py JOB TABLES_DIR --out OUT
"""

from __future__ import annotations

import argparse
import sys

from corpus_themes.jobs import catalogue
from corpus_themes.session import build_session


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="corpus_themes", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("tables_dir", nargs="?", help="folder holding the input Parquet tables")
    parser.add_argument("--out", help="write the result as Parquet here (default: show it)")
    parser.add_argument("--master", default=None, help="Spark master for a local run")
    parser.add_argument("--list", action="store_true", help="list the available jobs")
    args = parser.parse_args(argv)
    jobs = catalogue()
    if args.list or not args.job:
        print("\n".join(sorted(jobs)))
        return 0
    if args.job not in jobs or not args.tables_dir:
        parser.error(f"unknown job {args.job!r} or missing tables folder")
    spark = build_session(args.master)
    result = jobs[args.job](spark, args.tables_dir)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(50, truncate=80)
    return 0


if __name__ == "__main__":
    sys.exit(main())
