"""Run one scheduled job from the command line.

    python -m caudal <module> <run> <table-folder> [--out PATH] [--master URL] [key=value ...]

``<module>`` is a module of ``caudal.plans`` (reports, dashboard, listings,
alerts, ingest, maintenance, streams, nightly) and ``<run>`` a run in it
without the ``run_`` prefix, e.g. ``reports consumption_report``.  Extra
``key=value`` pairs become keyword arguments (integers and ``true``/``false``
are converted).  The result is written as Parquet to ``--out`` or shown.
"""

from __future__ import annotations

import argparse
import importlib
import sys

from caudal.session import build_session


def _value(text: str):
    if text in ("true", "false"):
        return text == "true"
    if text.lstrip("-").isdigit():
        return int(text)
    return text


def main(argv: list[str] | None = None) -> int:
    """Parse the command line, run the job and write or show its result."""
    parser = argparse.ArgumentParser(prog="python -m caudal", description=__doc__.splitlines()[0])
    parser.add_argument("module")
    parser.add_argument("run")
    parser.add_argument("root")
    parser.add_argument("--out")
    parser.add_argument("--master")
    parser.add_argument("params", nargs="*", help="key=value keyword arguments")
    args = parser.parse_intermixed_args(argv)
    module = importlib.import_module(f"caudal.plans.{args.module}")
    job = getattr(module, f"run_{args.run}", None)
    if job is None:
        parser.error(f"no run named {args.run!r} in caudal.plans.{args.module}")
    kwargs = dict(p.split("=", 1) for p in args.params)
    spark = build_session(app=f"caudal-{args.run}", master=args.master)
    result = job(spark, args.root, **{k: _value(v) for k, v in kwargs.items()})
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
