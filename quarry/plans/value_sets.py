"""Values that often occur together in flagged records.

A set of values is reported only if no further value stands in all the flagged records that hold it.
Every common combination is then part of a reported set with the same records, and records that agree
in many fields don't multiply into all subsets of these. Each such set is found once, by adding one
value to a smaller one and taking in whatever else the remaining records share.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.aggregates import count_by_key
from quarry.plans.flags import MIN_STREAK_FIELDS
from quarry.session import reliable_checkpoint
from quarry.sources.records import last_field, with_fields
from quarry.sources.tables import read_table

FIRST_FIELD, LAST_FIELD = 4, 32
_SETS = "items array<string>, flagged long, records long, lift double"


def _holding(patterns: DataFrame, width: int, places: np.ndarray, codes: np.ndarray, sets: list[tuple[int, ...]]) -> tuple[np.ndarray, np.ndarray]:
    """For each set, its flagged records by further item, with all of them in the last column, and its records.

    Each task adds up its own patterns, so a set sends at most one row for each item and task.
    """
    wanted = np.zeros((len(places), len(sets)), np.float32)
    for i, items in enumerate(sets):
        wanted[list(items), i] = 1
    sizes = wanted.sum(0)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(sets), len(places) + 2))
        for batch in batches:
            held = batch.column("codes").flatten().to_numpy().reshape(-1, width)[:, places] == codes
            flagged, records = (batch.column(c).to_numpy()[:, None] for c in ("flagged", "records"))
            whole = (held.astype(np.float32) @ wanted == sizes).astype(float)
            total += whole.T @ np.hstack([held * flagged, flagged, records])
        row, column = np.nonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(row), pa.array(column), pa.array(total[row, column].astype(np.int64))], ["set", "item", "n"])

    found = patterns.mapInArrow(count, "set long, item long, n long").groupBy("set", "item").agg(F.sum("n").alias("n")).toArrow()
    total = np.zeros((len(sets), len(places) + 2), np.int64)
    total[found.column("set").to_numpy(), found.column("item").to_numpy()] = found.column("n").to_numpy()
    return total[:, :-1], total[:, -1]


def common_value_sets(records: DataFrame, width: int, first: int = 0, percent: int = 10, block: int = 512) -> DataFrame:
    """(items, flagged, records, lift) of the value sets that ``percent`` of the flagged records hold.

    ``records`` has ``values``, an array of ``width`` texts without nulls, and ``flagged``, a boolean.
    An item is written ``position=text``, with positions from ``first``. ``lift`` compares the share of
    flagged records among those that hold the set with their share among all. Without flagged
    records there are no sets. Needs ``spark.checkpoint.dir``.

    A position has at most ``100 / percent`` common values, so records shrink to short patterns, which
    are counted once and then searched for ``block`` sets at a time. The sets themselves pass through
    Spark's driver; their number depends on how values combine, not on how many records there are.
    """
    spark = records.sparkSession
    flagged, total = records.agg(F.count_if("flagged"), F.count(F.lit(1))).first()
    if not flagged:
        return spark.createDataFrame([], _SETS)
    least = -(-flagged * percent // 100)
    values = records.where("flagged").select(F.posexplode("values").alias("position", "value"))
    common = sorted(tuple(r) for r in count_by_key(values, ["position", "value"]).where(F.col("n") >= least).select("position", "value").collect())
    by_position = [[value for position, value in common if position == p] for p in range(width)]
    code = [F.array_position(F.array(*map(F.lit, own)), F.get("values", F.lit(p))).cast("int") if own else F.lit(0) for p, own in enumerate(by_position)]
    patterns = records.groupBy(F.array(*code).alias("codes")).agg(F.count_if("flagged").alias("flagged"), F.count(F.lit(1)).alias("records"))
    patterns = reliable_checkpoint(patterns)
    places = np.array([position for position, _ in common], np.int64)
    codes = np.array([i + 1 for own in by_position for i in range(len(own))], np.int32)
    rows, waiting = [], [((), -1)]
    while waiting:
        now, waiting = waiting[:block], waiting[block:]
        for (items, last), held, n in zip(now, *_holding(patterns, width, places, codes, [items for items, _ in now])):
            held, support = held[:-1], int(held[-1])
            closed = np.flatnonzero(held == support)
            if (closed < last).sum() > sum(item < last for item in items):
                continue  # found from a set with the earlier item instead
            if len(closed) > len(items):
                waiting.append((tuple(closed.tolist()), last))  # other records may lack the items taken in, so count again
                continue
            if len(closed):
                rows.append(([f"{first + common[i][0]}={common[i][1]}" for i in closed], support, int(n), support / int(n) / (flagged / total)))
            further = np.flatnonzero((held >= least) & (held < support))
            waiting += [((*closed.tolist(), int(item)), int(item)) for item in further if item > last]
    return spark.createDataFrame(rows, _SETS)


def flag_value_sets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sets of values in fields 4 to 32 that a tenth of the records flagged ``true`` have in common.

    Records have all their fields and a flag of ``true`` or ``false``; repeated lines count again.
    """
    fields = with_fields(read_table(spark, tables_dir, "flagged_lines"), "line").where(F.size("_fields") >= MIN_STREAK_FIELDS)
    flag, width = last_field(F.col("_fields")), LAST_FIELD - FIRST_FIELD + 1
    records = fields.where(flag.isin("true", "false")).select(F.slice("_fields", FIRST_FIELD + 1, width).alias("values"), (flag == "true").alias("flagged"))
    return common_value_sets(records, width, FIRST_FIELD)
