"""Run one job over a folder of input tables from the command line.

    python -m tidemark <job> <tables_folder> [--date DATE] [--root PATH] [--out PATH] [--show N]

``--date`` is the load date (yyyy-MM-dd) and ``--root`` the folder of the warehouse tables, for the
jobs that take them.  ``--out`` writes the result as Parquet (replacing PATH); otherwise ``--show``
prints rows.
``python -m tidemark list`` prints the job names.
"""

from __future__ import annotations

import argparse
import datetime as dt
import inspect

from tidemark.plans import behaviour, dimension, lakehouse, orders, partitioned, replay, restate, warehouse
from tidemark.session import build_session

MODULES = (behaviour, dimension, orders, lakehouse, warehouse, replay, partitioned, restate)


def jobs() -> dict:
    """Every public function of the plan modules that takes ``(spark, tables)``."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            if list(inspect.signature(fn).parameters)[:2] == ["spark", "tables"]:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="tidemark", description=__doc__.splitlines()[0])
    parser.add_argument("job")
    parser.add_argument("tables", nargs="?")
    parser.add_argument("--date", type=dt.date.fromisoformat, dest="load_date")
    parser.add_argument("--root")
    parser.add_argument("--out")
    parser.add_argument("--show", type=int, default=20)
    args = parser.parse_args(argv)
    registry = jobs()
    if args.job == "list":
        print("\n".join(sorted(registry)))
        return
    if args.job not in registry or not args.tables:
        parser.error(f"give a job ({', '.join(sorted(registry))}) and a tables folder")
    given = {name: value for name in ("load_date", "root") if (value := getattr(args, name)) is not None}
    if unknown := given.keys() - inspect.signature(registry[args.job]).parameters:
        parser.error(f"{args.job} takes no {' or '.join(sorted(unknown))}")
    spark = build_session()
    result = registry[args.job](spark, args.tables, **given)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
