"""Command line: ``python -m pushyield <command> ...``.

allocate INPUT OUT [--as-of DATE]        the daily run with every output
history INPUT OUT FIRST LAST             backfill the allocation history
job NAME INPUT OUT [--param key=value]   run any named job, write Parquet

On a cluster, submit with spark-submit; the session of the cluster is used.
"""

from __future__ import annotations

import argparse
import datetime as dt
import inspect

from pyspark.sql import SparkSession

from pushyield import jobs
from pushyield.config import RunConfig, to_date


def _session() -> SparkSession:
    active = SparkSession.getActiveSession()
    if active is not None:
        return active
    from pushyield.session import build_session
    return build_session()


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="pushyield")
    sub = parser.add_subparsers(dest="command", required=True)
    a = sub.add_parser("allocate")
    a.add_argument("input")
    a.add_argument("out")
    a.add_argument("--as-of", default=None)
    h = sub.add_parser("history")
    for name in ("input", "out", "first", "last"):
        h.add_argument(name)
    j = sub.add_parser("job")
    j.add_argument("name")
    j.add_argument("input")
    j.add_argument("out")
    j.add_argument("--param", action="append", default=[])
    args = parser.parse_args(argv)
    spark = _session()
    if args.command == "allocate":
        from pushyield.plans.allocation_run import run_allocation
        as_of = to_date(args.as_of) if args.as_of else dt.date.today()
        print(run_allocation(spark, args.input, args.out, as_of=as_of))
    elif args.command == "history":
        from pushyield.plans.history import backfill_history
        from pushyield.sources.tables import load_tables
        first, last = to_date(args.first), to_date(args.last)
        backfill_history(spark, load_tables(spark, args.input), RunConfig(as_of=first), first, last, args.out)
    else:
        fn = getattr(jobs, args.name)
        params = dict(p.split("=", 1) for p in args.param)
        accepted = inspect.signature(fn).parameters
        unknown = set(params) - set(accepted)
        if unknown:
            parser.error(f"{args.name} takes no parameter {sorted(unknown)}")
        typed = {k: _typed(v, accepted[k].default) for k, v in params.items()}
        fn(spark, args.input, **typed).write.mode("overwrite").parquet(args.out)


def _typed(value: str, default):
    """A command-line value in the type of the parameter's default."""
    if isinstance(default, bool):
        return value.lower() in ("1", "true", "yes")
    if isinstance(default, int):
        return int(value)
    if isinstance(default, float):
        return float(value)
    if isinstance(default, tuple):
        kinds = {type(x) for x in default}
        cast = int if kinds == {int} else str
        return tuple(cast(x) for x in value.split(","))
    return value


if __name__ == "__main__":
    main()
