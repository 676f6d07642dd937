"""Aggregates over comma-separated flagged measurement records (table ``flagged_lines``).

Lines are split at every comma with no quoting, after trailing empty fields are dropped. The key
``combo`` joins the first character of fields 29-32 (so ``12.0`` gives ``1`` and ``-1.0`` gives
``-``); the flag is the last remaining field, compared exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.text import is_decimal, to_double
from quarry.sources.sinks import write_rows_and_quarantine, write_tsv
from quarry.operators.filters import filter_flag
from quarry.sources.records import (
    MIN_FLAG_FIELDS,
    field,
    flagged_fields,
    last_field,
    parse_flagged,
    parse_flagged_from_fields,
    with_fields,
)
from quarry.sources.tables import read_table

KEEP_FLAG = "false"
MIN_STREAK_FIELDS = 34  # a record with all its measurements, its four keys and the flag


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "flagged_lines")


def parse_flagged_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parseable lines as (value, combo, flag, n_fields)."""
    rows, _ = parse_flagged(_lines(spark, tables_dir))
    return rows


def flagged_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unparseable lines with the reason."""
    _, bad = parse_flagged(_lines(spark, tables_dir))
    return bad


def combo_average(fields: DataFrame, keep: str = KEEP_FLAG) -> tuple[DataFrame, DataFrame]:
    """Mean value per combo over lines whose flag equals ``keep``, and the kept lines that could
    not be parsed. A NaN value makes its group NaN."""
    kept = filter_flag(fields, "flag", keep)
    ok = F.col("keyed") & is_decimal("value_text")
    result = kept.where(ok).groupBy("combo").agg(F.avg(to_double("value_text")).alias("avg_value"))
    bad = kept.where(~ok).select("line", F.lit("kept line cannot be parsed").alias("reason"))
    return result, bad


def flag_combo_avg(spark: SparkSession, tables_dir: str, flag: str = KEEP_FLAG) -> DataFrame:
    """Mean of field 3 per combo over lines whose last field is exactly ``flag``."""
    result, _ = combo_average(flagged_fields(_lines(spark, tables_dir)), flag)
    return result


def flag_rate_by_combo(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per combo: counted lines, those flagged ``false``, and the share flagged."""
    f = flagged_fields(_lines(spark, tables_dir)).where("keyed")
    return (
        f.groupBy("combo")
        .agg(F.count(F.lit(1)).alias("rows"), F.count_if(F.col("flag") == KEEP_FLAG).alias("false_rows"))
        .withColumn("false_share", F.col("false_rows") / F.col("rows"))
    )


_FIELDS_SQL = f"""
SELECT len(f) AS n_fields, f[4] AS value_text, f[-1] AS flag,
       substr(f[30], 1, 1) || substr(f[31], 1, 1) || substr(f[32], 1, 1) || substr(f[33], 1, 1) AS combo,
       len(f) >= {MIN_FLAG_FIELDS} AND length(f[30]) > 0 AND length(f[31]) > 0
         AND length(f[32]) > 0 AND length(f[33]) > 0 AS keyed
FROM (SELECT string_split(regexp_replace(line, ',+$', ''), ',') AS f FROM flagged_lines)
"""

_IS_NUMBER = r"regexp_full_match(value_text, '([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN)')"

PARSE_FLAGGED_RECORDS_SQL = f"""
SELECT CAST(value_text AS DOUBLE) AS value, combo, flag, n_fields::INTEGER AS n_fields
FROM ({_FIELDS_SQL}) WHERE keyed AND {_IS_NUMBER}
"""

FLAG_COMBO_AVG_SQL = f"""
SELECT combo, avg(CAST(value_text AS DOUBLE)) AS avg_value
FROM ({_FIELDS_SQL}) WHERE flag = '{KEEP_FLAG}' AND keyed AND {_IS_NUMBER} GROUP BY combo
"""

FLAG_RATE_BY_COMBO_SQL = f"""
SELECT combo, count(*)::BIGINT AS rows, count(*) FILTER (WHERE flag = '{KEEP_FLAG}')::BIGINT AS false_rows,
       (count(*) FILTER (WHERE flag = '{KEEP_FLAG}'))::DOUBLE / count(*) AS false_share
FROM ({_FIELDS_SQL}) WHERE keyed GROUP BY combo
"""


def write_flagged_records(spark: SparkSession, tables_dir: str, out_path: str, quarantine_path: str) -> None:
    """Write the typed records and the unparseable lines with their reason."""
    write_rows_and_quarantine(
        flagged_fields(_lines(spark, tables_dir)),
        parse_flagged_from_fields,
        lambda rows: rows.write.mode("overwrite").parquet(out_path),
        quarantine_path,
    )


def write_flag_combo_avg(spark: SparkSession, tables_dir: str, out_path: str, quarantine_path: str) -> None:
    """Write ``combo<TAB>mean`` lines and the kept lines that could not be parsed."""
    write_rows_and_quarantine(
        flagged_fields(_lines(spark, tables_dir)),
        combo_average,
        lambda result: write_tsv(result, out_path, mode="overwrite"),
        quarantine_path,
    )


def device_flag_streaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(device, records, longest_run, first_time, last_time): each device's longest run of records
    flagged ``true``, in order of time, record number and flag; the earliest of equally long ones.

    The ``false`` records before a record number its run. They are counted within each device and day
    and then added up over the days, so one device's records are sorted by many tasks.
    """
    fields = with_fields(_lines(spark, tables_dir), "line").where(F.size("_fields") >= MIN_STREAK_FIELDS)
    records = fields.select(
        field(F.col("_fields"), 2).alias("device"),
        field(F.col("_fields"), 1).alias("time"),
        field(F.col("_fields"), 0).alias("record"),
        last_field(F.col("_fields")).alias("flag"),
    ).where(F.col("flag").isin("true", "false"))
    records = records.withColumn("day", F.substring("time", 1, 10))
    cleared = F.count_if(F.col("flag") == "false")
    inside = Window.partitionBy("device", "day").orderBy("time", "record", "flag").rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy("device").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = records.groupBy("device", "day").agg(cleared.alias("_cleared"))
    days = days.select("device", "day", F.coalesce(F.sum("_cleared").over(earlier), F.lit(0)).alias("_before"))
    numbered = records.withColumn("_inside", cleared.over(inside)).join(days, ["device", "day"])
    flagged_time = F.when(F.col("flag") == "true", F.col("time"))
    runs = numbered.groupBy("device", (F.col("_before") + F.col("_inside")).alias("run")).agg(
        F.count(F.lit(1)).alias("records"), F.count(flagged_time).alias("n"), F.min(flagged_time).alias("first"), F.max(flagged_time).alias("last")
    )
    best = runs.groupBy("device").agg(F.sum("records").alias("records"), F.max(F.struct("n", -F.col("run"), "first", "last")).alias("best"))
    return best.select(
        "device", "records", F.col("best.n").alias("longest_run"), F.col("best.first").alias("first_time"), F.col("best.last").alias("last_time")
    )


DEVICE_FLAG_STREAKS_SQL = r"""
WITH f AS (SELECT string_split(regexp_replace(line, ',+$', ''), ',') AS f FROM flagged_lines),
r AS (SELECT f[3] AS device, f[2] AS time, f[1] AS record, f[-1] AS flag FROM f WHERE len(f) >= 34 AND f[-1] IN ('true', 'false')),
i AS (SELECT *, sum((flag = 'false')::INTEGER) OVER (PARTITION BY device ORDER BY time, record, flag ROWS UNBOUNDED PRECEDING) AS run FROM r),
g AS (SELECT device, run, count(*) AS n, min(time) AS first_time, max(time) AS last_time FROM i WHERE flag = 'true' GROUP BY 1, 2),
b AS (SELECT * FROM g QUALIFY row_number() OVER (PARTITION BY device ORDER BY n DESC, run) = 1)
SELECT d.device, d.records::BIGINT AS records, coalesce(b.n, 0)::BIGINT AS longest_run, b.first_time, b.last_time
FROM (SELECT device, count(*) AS records FROM r GROUP BY device) d LEFT JOIN b USING (device)
"""
