"""Run one job from the command line and write its result.

    spark-submit --py-files quarry.zip quarry/cli.py run word_count /data/tables /data/out
    spark-submit --py-files quarry.zip quarry/cli.py run max_temperature_by_year /data/tables /data/out --format tsv
    spark-submit --py-files quarry.zip quarry/cli.py run songs_in_year_range /data/tables /data/out --set first_year=1990
    python -m quarry.cli list

Every job of ``quarry.plans`` and ``quarry.streaming`` that takes ``(spark, tables_dir)`` can be
named. The session comes from ``SparkSession.builder.getOrCreate()``, so cluster settings are the
ones given to ``spark-submit``.
"""

from __future__ import annotations

import argparse
import inspect
import sys
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from quarry import streaming
from quarry.plans import flags, mentions, ngrams, overview, phrases, postings, providers, songs, tweets, value_sets, weather, words
from quarry.sources.sinks import write_tsv

_MODULES = (words, weather, ngrams, flags, value_sets, songs, tweets, mentions, postings, phrases, providers, overview, streaming)


def jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Public functions whose first two parameters are ``spark`` and ``tables_dir``."""
    found = {}
    for module in _MODULES:
        for name, fn in vars(module).items():
            if name.startswith("_") or not inspect.isfunction(fn) or name.startswith("write_"):
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "tables_dir"]:
                found[name] = fn
    return dict(sorted(found.items()))


def settings(job: Callable[..., DataFrame], given: list[str]) -> dict[str, object]:
    """Arguments of ``job`` from texts like ``name=value``, typed like its defaults; commas part a tuple."""
    defaults = {name: p.default for name, p in inspect.signature(job).parameters.items() if p.default is not p.empty}
    found: dict[str, object] = {}
    for text in given:
        name, _, value = text.partition("=")
        if name not in defaults:
            raise ValueError(f"{job.__name__} has no setting {name!r}; it has: {', '.join(defaults) or 'none'}")
        default = defaults[name]
        found[name] = tuple(value.split(",")) if isinstance(default, tuple) else value if default is None else type(default)(value)
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="quarry", description="Run a quarry job and write its result.")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the job names")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("tables_dir", help="folder holding the input tables as <name>.parquet, .txt or .json")
    run.add_argument("out", help="output path")
    run.add_argument("--format", choices=("parquet", "tsv"), default="parquet")
    run.add_argument("--mode", choices=("errorifexists", "overwrite"), default="errorifexists")
    run.add_argument("--set", action="append", default=[], metavar="NAME=VALUE", help="a setting of the job")
    args = parser.parse_args(argv)

    table = jobs()
    if args.command == "list":
        print("\n".join(table))
        return 0
    if args.job not in table:
        parser.error(f"unknown job {args.job!r}; see 'list'")
    try:
        options = settings(table[args.job], args.set)
    except ValueError as error:
        parser.error(str(error))
    spark = SparkSession.builder.appName(f"quarry-{args.job}").getOrCreate()
    result = table[args.job](spark, args.tables_dir, **options)
    if args.format == "tsv":
        write_tsv(result, args.out, mode=args.mode)
    else:
        result.write.mode(args.mode).parquet(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
