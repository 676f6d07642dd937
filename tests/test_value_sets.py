"""Common value sets against the intersections of all flagged records."""

from __future__ import annotations

import random

import pyarrow.parquet as pq
import pytest

from quarry.plans.value_sets import common_value_sets, flag_value_sets

from .conftest import assert_same_rows, data_root
from .helpers import write_tables

RECORDS = "values array<string>, flagged boolean"


def plain_sets(rows: list[tuple[list[str], bool]], first: int, percent: int) -> list[tuple]:
    """Sets that can't grow without losing a record are exactly the intersections of records."""
    records = [(frozenset(enumerate(values, first)), flagged) for values, flagged in rows]
    true = [items for items, flagged in records if flagged]
    often = {i for i in set().union(*true) if 100 * sum(i in items for items in true) >= percent * len(true)}
    met: set[frozenset] = set()
    for items in {items & often for items in true}:
        met |= {items} | {items & other for other in met}
    out = []
    for items in met - {frozenset()}:
        n, flagged = sum(items <= other for other, _ in records), sum(items <= other for other in true)
        if 100 * flagged >= percent * len(true):
            out.append(([f"{p}={v}" for p, v in sorted(items)], flagged, n, flagged / n / (len(true) / len(records))))
    return out


@pytest.mark.parametrize("percent,block", [(10, 512), (25, 3), (1, 50)])
def test_sets_match_all_intersections(spark, percent, block):
    rng = random.Random(percent)
    rows = [([rng.choice(["a", "b", "", "a=b", "é"][: 2 + p % 4]) for p in range(6)], rng.random() < 0.4) for _ in range(70)]
    rows += [(["a"] * 6, True)] * 12 + [(["only", *"bbbbb"], False)]
    found = common_value_sets(spark.createDataFrame(rows, RECORDS), 6, 3, percent, block)
    assert_same_rows(found.collect(), plain_sets(rows, 3, percent))


def test_equal_records_make_one_set_and_none_without_a_flag(spark):
    rows = [([str(i) for i in range(29)], True)] * 5
    assert [(len(r["items"]), r.flagged, r.records, r.lift) for r in common_value_sets(spark.createDataFrame(rows, RECORDS), 29).collect()] == [(29, 5, 5, 1.0)]
    different = [([f"{i}"], True) for i in range(20)]
    assert common_value_sets(spark.createDataFrame(different, RECORDS), 1).collect() == []
    assert common_value_sets(spark.createDataFrame([(["x"], False)], RECORDS), 1).collect() == []
    assert common_value_sets(spark.createDataFrame([], RECORDS), 1).collect() == []


def test_only_whole_records_with_a_flag_count(spark, scratch):
    line = lambda mark, flag: ",".join(["1", "t", "d", "2.5", *[mark] * 29, flag])
    lines = [line("x", "true"), line("x", "true,,"), line("x", "false"), line("x", "True"), "1,2,true", "", line("y", "false")]
    tables = write_tables(spark, scratch, {"flagged_lines": ([(x,) for x in lines], "line string")})
    [only] = flag_value_sets(spark, tables).collect()
    assert only["items"] == [f"{p}=x" for p in range(4, 33)] and (only.flagged, only.records, only.lift) == (2, 3, pytest.approx(4 / 3))


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01"])
def test_sets_of_a_table(spark, folder):
    lines = pq.read_table(f"{data_root()}/{folder}/flagged_lines.parquet").column("line").to_pylist()
    fields = [line.rstrip(",").split(",") for line in lines]
    rows = [(f[4:33], f[-1] == "true") for f in fields if len(f) >= 34 and f[-1] in ("true", "false")]
    assert_same_rows(flag_value_sets(spark, f"{data_root()}/{folder}").collect(), plain_sets(rows, 4, 10))
