"""Temperature statistics from fixed-width weather records (table ``weather_lines``).

A line is usable when it has at least 93 characters (after one trailing CR is removed) and digits
at the year [15,19) and the magnitude [88,92). The reading is the sign at 87 with the magnitude,
in tenths of a degree; it is valid when the magnitude is not 9999 and the quality code at 92 is
one of 0 1 4 5 9. Invalid readings keep their line, so the year of such a line still appears.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.operators.aggregates import max_with_floor
from quarry.sources.records import (
    parse_weather,
    parse_weather_from_fields,
    weather_fields,
    weather_readings,
    weather_readings_from_fields,
)
from quarry.sources.sinks import write_rows_and_quarantine, write_tsv
from quarry.sources.tables import read_table

TEMPERATURE_FLOOR = -9000
MEDIAN_ACCURACY = 10_000  # rank error at most 1/10000 of the group size


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "weather_lines")


def yearly_max(readings: DataFrame, floor: int = TEMPERATURE_FLOOR) -> DataFrame:
    """(year, max_temp): highest valid reading per year, never below ``floor``."""
    return readings.groupBy("year").agg(max_with_floor("temp", floor).cast("int").alias("max_temp"))


def max_temperature_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Highest valid reading per year, in tenths, -9000 for a year with no valid reading."""
    rows, _ = weather_readings(_lines(spark, tables_dir))
    return yearly_max(rows)


def write_max_temperature_by_year(spark: SparkSession, tables_dir: str, out_path: str, quarantine_path: str) -> None:
    """Write ``year<TAB>max`` lines and the unusable lines with their reason."""
    write_rows_and_quarantine(
        weather_fields(_lines(spark, tables_dir)),
        weather_readings_from_fields,
        lambda rows: write_tsv(yearly_max(rows), out_path, mode="overwrite"),
        quarantine_path,
    )


def min_temperature_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lowest valid reading per year; null for a year with none."""
    rows, _ = weather_readings(_lines(spark, tables_dir))
    return rows.groupBy("year").agg(F.min("temp").cast("int").alias("min_temp"))


def max_temperature_by_station_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per station and year: highest valid reading, usable lines and valid readings."""
    rows, _ = weather_readings(_lines(spark, tables_dir))
    return rows.groupBy("station", "year").agg(
        F.max("temp").cast("int").alias("max_temp"),
        F.count(F.lit(1)).alias("readings"),
        F.count_if("valid").alias("valid_readings"),
    )


def reading_quality_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per year and quality code: usable lines and how many have the missing magnitude 9999."""
    rows, _ = weather_readings(_lines(spark, tables_dir))
    return rows.groupBy("year", "quality").agg(
        F.count(F.lit(1)).alias("readings"), F.count_if("missing").alias("missing")
    )


def mean_temperature_by_station_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean valid temperature in degrees per station, year and month."""
    rows, _ = weather_readings(_lines(spark, tables_dir))
    return (
        rows.where("valid")
        .groupBy("station", F.col("year").cast("int").alias("year"), F.col("month").try_cast("int").alias("month"))
        .agg((F.avg("temp") / 10.0).alias("mean_temp"), F.count(F.lit(1)).alias("readings"))
    )


def approx_median_temperature_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """An approximate median of valid readings per year (rank error below 0.01% of the year)."""
    rows, _ = weather_readings(_lines(spark, tables_dir))
    return (
        rows.where("valid")
        .groupBy("year")
        .agg(F.percentile_approx("temp", 0.5, MEDIAN_ACCURACY).cast("int").alias("median_temp"))
    )


def parse_weather_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed observations of usable lines: station, observed_at, year, air_temp, quality, valid."""
    rows, _ = parse_weather(_lines(spark, tables_dir))
    return rows


def write_weather_records(spark: SparkSession, tables_dir: str, out_path: str, quarantine_path: str) -> None:
    """Write the typed observations and the quarantined lines with their reason."""
    write_rows_and_quarantine(
        weather_fields(_lines(spark, tables_dir)),
        parse_weather_from_fields,
        lambda rows: rows.write.mode("overwrite").parquet(out_path),
        quarantine_path,
    )


def minutes_of(time: str) -> Column:
    """Minutes since 1970 of a time without zone, whatever the session's time zone is."""
    return F.unix_date(F.col(time).cast("date")).cast("long") * 1440 + F.hour(time) * 60 + F.minute(time)


def fill_gaps(rows: DataFrame) -> DataFrame:
    """(station, observed_at, estimate, gap_hours) for the times of a station without a valid reading.

    The estimate lies on the line between the last valid reading before and the first one after it. A
    station's readings are sorted year by year, and what lies beyond a year comes from one row for each
    year, so a busy station is shared among tasks.
    """
    valid = F.when(F.col("valid"), F.col("air_temp"))
    times = rows.where("observed_at is not null").groupBy("station", "observed_at").agg(F.avg(valid).alias("temp"))
    times = times.withColumns({"year": F.year("observed_at"), "minute": minutes_of("observed_at")})
    reading = F.when(F.col("temp").isNotNull(), F.struct("minute", "temp"))
    own = Window.partitionBy("station", "year").orderBy("minute")
    beside = times.select(
        "*",
        F.last(reading, True).over(own.rowsBetween(Window.unboundedPreceding, -1)).alias("_before"),
        F.first(reading, True).over(own.rowsBetween(1, Window.unboundedFollowing)).alias("_after"),
    ).where("temp is null")
    years = times.groupBy("station", "year").agg(F.min(reading).alias("_first"), F.max(reading).alias("_last"))
    station = Window.partitionBy("station").orderBy("year")
    years = years.select(
        "station",
        "year",
        F.last("_last", True).over(station.rowsBetween(Window.unboundedPreceding, -1)).alias("_earlier"),
        F.first("_first", True).over(station.rowsBetween(1, Window.unboundedFollowing)).alias("_later"),
    )
    found = beside.join(years, ["station", "year"]).select("station", "observed_at", "minute", F.coalesce("_before", "_earlier").alias("a"), F.coalesce("_after", "_later").alias("b"))
    gap = F.col("b.minute") - F.col("a.minute")
    line = F.col("a.temp") + (F.col("b.temp") - F.col("a.temp")) * ((F.col("minute") - F.col("a.minute")) / gap)
    return found.select("station", "observed_at", F.round(F.coalesce(line, "a.temp", "b.temp"), 6).alias("estimate"), (gap / 60).alias("gap_hours"))


def fill_missing_temperatures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """An estimate for each missing or suspect temperature from the station's valid readings around it."""
    rows, _ = parse_weather(_lines(spark, tables_dir))
    return fill_gaps(rows)


FILL_MISSING_TEMPERATURES_SQL = r"""
WITH lines AS (
  SELECT line, regexp_replace(line, '\r$', '') AS text FROM weather_lines
), rows AS (
  SELECT line[5:10] || '-' || line[11:15] AS station, try_strptime(line[16:27], '%Y%m%d%H%M') AS observed_at,
    CASE WHEN line[89:92] <> '9999' AND line[93:93] IN ('0', '1', '4', '5', '9') THEN try_cast(line[88:92] AS INTEGER) END AS temp
  FROM lines
  WHERE length(text) >= 93 AND regexp_full_match(line[5:15] || line[16:27] || line[89:92], '[0-9]{27}')
), times AS (
  SELECT station, observed_at, avg(temp) AS temp FROM rows WHERE observed_at IS NOT NULL GROUP BY ALL
), valid AS (SELECT * FROM times WHERE temp IS NOT NULL)
SELECT t.station, t.observed_at,
  round(CASE WHEN a.temp IS NULL THEN b.temp WHEN b.temp IS NULL THEN a.temp
    ELSE a.temp + (b.temp - a.temp) * (epoch(t.observed_at) - epoch(a.observed_at)) / (epoch(b.observed_at) - epoch(a.observed_at)) END, 6) AS estimate,
  (epoch(b.observed_at) - epoch(a.observed_at)) / 3600 AS gap_hours
FROM (SELECT * FROM times WHERE temp IS NULL) t
ASOF LEFT JOIN valid a ON t.station = a.station AND t.observed_at > a.observed_at
ASOF LEFT JOIN valid b ON t.station = b.station AND t.observed_at < b.observed_at
"""

STATION_SILENCES_SQL = r"""
SELECT * FROM (
  SELECT station, observed_at AS silent_from, lead(observed_at) OVER (PARTITION BY station ORDER BY observed_at) AS silent_until,
    (epoch(lead(observed_at) OVER (PARTITION BY station ORDER BY observed_at)) - epoch(observed_at)) / 3600 AS hours
  FROM (
    SELECT DISTINCT line[5:10] || '-' || line[11:15] AS station, try_strptime(line[16:27], '%Y%m%d%H%M') AS observed_at
    FROM weather_lines
    WHERE length(regexp_replace(line, '\r$', '')) >= 93 AND regexp_full_match(line[5:15] || line[16:27] || line[89:92], '[0-9]{27}')
  ) WHERE observed_at IS NOT NULL
) WHERE hours > 720
"""


# Usable lines in DuckDB, with the same layout (1-based substrings).
_USABLE_SQL = r"""
SELECT year, sign || mag AS signed, mag, quality, station, month,
       (mag <> '9999' AND quality IN ('0','1','4','5','9')) AS valid
FROM (
  SELECT substr(t, 16, 4) AS year, substr(t, 88, 1) AS sign, substr(t, 89, 4) AS mag,
         substr(t, 93, 1) AS quality, substr(t, 5, 6) || '-' || substr(t, 11, 5) AS station,
         substr(t, 20, 2) AS month, t
  FROM (SELECT regexp_replace(line, '\r$', '') AS t FROM weather_lines)
)
WHERE length(t) >= 93 AND regexp_full_match(year, '[0-9]{4}') AND regexp_full_match(mag, '[0-9]{4}')
"""

_READINGS_SQL = f"""
SELECT year, station, month, quality, mag = '9999' AS missing,
       valid AND TRY_CAST(signed AS INTEGER) IS NOT NULL AS valid,
       CASE WHEN valid THEN TRY_CAST(signed AS INTEGER) END AS temp
FROM ({_USABLE_SQL})
"""

MAX_TEMPERATURE_BY_YEAR_SQL = f"""
SELECT year, greatest(coalesce(max(temp), {TEMPERATURE_FLOOR}), {TEMPERATURE_FLOOR})::INTEGER AS max_temp
FROM ({_READINGS_SQL}) GROUP BY year
"""

MIN_TEMPERATURE_BY_YEAR_SQL = f"SELECT year, min(temp)::INTEGER AS min_temp FROM ({_READINGS_SQL}) GROUP BY year"

MAX_TEMPERATURE_BY_STATION_YEAR_SQL = f"""
SELECT station, year, max(temp)::INTEGER AS max_temp, count(*)::BIGINT AS readings,
       count(*) FILTER (WHERE valid)::BIGINT AS valid_readings
FROM ({_READINGS_SQL}) GROUP BY station, year
"""

READING_QUALITY_COUNTS_SQL = f"""
SELECT year, quality, count(*)::BIGINT AS readings, count(*) FILTER (WHERE missing)::BIGINT AS missing
FROM ({_READINGS_SQL}) GROUP BY year, quality
"""

MEAN_TEMPERATURE_BY_STATION_MONTH_SQL = f"""
SELECT station, year::INTEGER AS year, TRY_CAST(month AS INTEGER) AS month,
       avg(temp) / 10.0 AS mean_temp, count(*)::BIGINT AS readings
FROM ({_READINGS_SQL}) WHERE valid GROUP BY 1, 2, 3
"""


def temperature_anomaly_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(year, anomaly, readings, stations): how far each year's valid readings lie, on average, from the
    mean of their station and calendar month over all years, in degrees.

    Readings are first summed per station, month and year, so only one row for each reaches the window.
    """
    rows, _ = weather_readings(_lines(spark, tables_dir))
    cells = rows.where("valid").groupBy("station", "month", "year").agg(F.sum("temp").alias("total"), F.count(F.lit(1)).alias("n"))
    years = Window.partitionBy("station", "month")
    normal = F.sum("total").over(years) / F.sum("n").over(years)
    excess = cells.select("station", "year", "n", (F.col("total") - F.col("n") * normal).alias("excess"))
    per_station = excess.groupBy("year", "station").agg(F.sum("excess").alias("excess"), F.sum("n").alias("n"))
    return per_station.groupBy(F.col("year").cast("int").alias("year")).agg(
        (F.round(F.sum("excess") / F.sum("n") / 10, 6) + F.lit(0.0)).alias("anomaly"),
        F.sum("n").alias("readings"),
        F.count(F.lit(1)).alias("stations"),
    )


TEMPERATURE_ANOMALY_BY_YEAR_SQL = r"""
WITH r AS (
  SELECT substr(line, 5, 11) AS station, substr(line, 16, 4)::INTEGER AS year, substr(line, 20, 2) AS month,
         try_cast(substr(line, 88, 5) AS INTEGER) AS temp
  FROM weather_lines
  WHERE length(regexp_replace(line, '\r$', '')) >= 93 AND regexp_full_match(substr(line, 16, 4), '[0-9]{4}')
    AND regexp_full_match(substr(line, 89, 4), '[0-9]{4}') AND substr(line, 89, 4) <> '9999'
    AND substr(line, 93, 1) IN ('0', '1', '4', '5', '9')
), d AS (SELECT *, temp - avg(temp) OVER (PARTITION BY station, month) AS excess FROM r WHERE temp IS NOT NULL)
SELECT year, round(avg(excess) / 10, 6) + 0.0 AS anomaly, count(*)::BIGINT AS readings, count(DISTINCT station)::BIGINT AS stations
FROM d GROUP BY year
"""
