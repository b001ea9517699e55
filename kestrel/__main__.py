"""Run one table job from the command line.

    python -m kestrel ratings.popular_items /data/movies --show 10
    python -m kestrel books.word_count_unicode /data/books --out /data/out/word_counts

The job is ``<module>.<function>`` from ``kestrel.plans``; it reads the
tables of ``data_dir`` and its result is shown, or written as Parquet to
``--out``. Jobs that write sinks or checkpoints need ``spark.checkpoint.dir``
(``--checkpoint-dir``) to name a shared folder.
"""

from __future__ import annotations

import argparse
import importlib
import sys

from kestrel.session import build_session


def resolve(name: str):
    """The job function named ``<module>.<function>`` in ``kestrel.plans``."""
    module, _, function = name.rpartition(".")
    if not module:
        raise SystemExit(f"give the job as <module>.<function>, e.g. ratings.popular_items, not {name!r}")
    job = getattr(importlib.import_module(f"kestrel.plans.{module}"), function, None)
    if job is None or function.startswith("_"):
        raise SystemExit(f"no job {function!r} in kestrel.plans.{module}")
    return job


def main(argv: list[str] | None = None) -> int:
    """Parse the command line, run the job and show or write its result."""
    parser = argparse.ArgumentParser(prog="python -m kestrel", description=__doc__.split("\n\n")[0])
    parser.add_argument("job", help="<module>.<function> of kestrel.plans, e.g. ratings.popular_items")
    parser.add_argument("data_dir", help="folder holding one <table>.parquet per input table")
    parser.add_argument("--out", help="write the result as Parquet to this folder instead of showing it")
    parser.add_argument("--show", type=int, default=20, help="rows to show when not writing")
    parser.add_argument("--master", help="Spark master; leave unset when a launcher provides one")
    parser.add_argument("--checkpoint-dir", help="shared folder for checkpoints and sinks")
    args = parser.parse_args(argv)

    job = resolve(args.job)
    extra = {"spark.checkpoint.dir": args.checkpoint_dir} if args.checkpoint_dir else {}
    spark = build_session(master=args.master, app_name=f"kestrel {args.job}", extra_conf=extra)
    result = job(spark, args.data_dir)
    if args.out:
        result.write.parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
