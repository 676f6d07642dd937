"""Song statistics from comma-separated song records (table ``song_lines``).

Lines are split at every comma with no quoting (a quoted title holding a comma still splits, which
shifts later fields), after trailing empty fields are dropped. Fields: 0 song, 1 album, 2 artist,
3 duration, 165 year. Artists compare case-sensitively; the alphabet bucket comes from the
lowercased first character: a-e 0, f-j 1, k-o 2, p-t 3, u-z 4, anything else 0.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.text import alpha_bucket, to_double
from quarry.operators.aggregates import max_with_floor, non_nan, top_k_per_group
from quarry.operators.neighbours import nearest_neighbours
from quarry.session import reliable_checkpoint
from quarry.sources.records import MIN_SONG_FIELDS, field, four_digit_year, parse_songs, parse_songs_from_fields, song_fields, with_fields
from quarry.sources.sinks import write_alpha_buckets, write_rows_and_quarantine, write_tsv
from quarry.sources.tables import read_table

YEAR_LO, YEAR_HI = 2000, 2010
DURATION_FLOOR = 0.0
TOP_SONGS = 10
QUANTILES = (0.5, 0.9, 0.99)
QUANTILE_ACCURACY = 10_000
SOUND_FIELDS = range(4, 165)
CODE_FIELD = 166
SIMILAR_SONGS = 5


def _fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    return song_fields(read_table(spark, tables_dir, "song_lines"))


def parse_song_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parseable lines as (song, album, artist, duration, year); year null unless four digits."""
    rows, _ = parse_songs(read_table(spark, tables_dir, "song_lines"))
    return rows


def songs_in_range(fields: DataFrame, lo: int = YEAR_LO, hi: int = YEAR_HI) -> tuple[DataFrame, DataFrame]:
    """Songs whose four-character integer year lies in [lo, hi], and the quarantined lines."""
    y = F.col("year_text")
    four = F.length(y) == 4
    integer = y.rlike(r"^[+-]?[0-9]+\z")
    long_enough = F.col("n_fields") >= MIN_SONG_FIELDS
    in_range = long_enough & four & integer & y.try_cast("int").between(lo, hi)
    rows = fields.where(in_range & F.col("duration").isNotNull()).select("song", "artist", "duration")
    reason = (
        F.when(~long_enough, F.lit("fewer than 166 fields"))
        .when(four & ~integer, F.lit("four-character year is not an integer"))
        .when(in_range & F.col("duration").isNull(), F.lit("duration is not a number"))
    )
    bad = fields.select("line", reason.alias("reason")).where(F.col("reason").isNotNull())
    return rows, bad


def songs_in_year_range(spark: SparkSession, tables_dir: str, first_year: int = YEAR_LO, last_year: int = YEAR_HI) -> DataFrame:
    """Song, artist and duration of the songs of some years, sorted by song then artist."""
    rows, _ = songs_in_range(_fields(spark, tables_dir), first_year, last_year)
    return rows.orderBy("song", "artist")


def write_songs_in_year_range(spark: SparkSession, tables_dir: str, out_path: str, quarantine_path: str) -> None:
    """Write the sorted rows as tab-separated text and the quarantined lines as Parquet."""
    write_rows_and_quarantine(
        _fields(spark, tables_dir),
        songs_in_range,
        lambda rows: write_tsv(rows.orderBy("song", "artist"), out_path, mode="overwrite"),
        quarantine_path,
    )


def _durations(fields: DataFrame) -> tuple[DataFrame, DataFrame]:
    ok = (F.col("n_fields") >= 4) & F.col("duration").isNotNull()
    bad = fields.where(~ok).select("line", F.lit("fewer than 4 fields or duration not a number").alias("reason"))
    return fields.where(ok), bad


def artist_maxima(fields: DataFrame) -> DataFrame:
    """(bucket, artist, max_duration): longest duration per artist, floored at 0, NaN never wins."""
    ok, _ = _durations(fields)
    per_artist = ok.groupBy("artist").agg(max_with_floor("duration", DURATION_FLOOR).alias("max_duration"))
    return per_artist.select(alpha_bucket("artist").alias("bucket"), "artist", "max_duration")


def artist_max_duration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Longest duration per case-sensitive artist, floored at zero, with the alphabet bucket."""
    return artist_maxima(_fields(spark, tables_dir))


def write_artist_max_duration(spark: SparkSession, tables_dir: str, out_path: str, quarantine_path: str) -> None:
    """One output folder per non-empty bucket, rows sorted by artist in byte order."""
    write_rows_and_quarantine(
        _fields(spark, tables_dir),
        lambda f: (artist_maxima(f), _durations(f)[1]),
        lambda rows: write_alpha_buckets(rows, "bucket", "artist", out_path, mode="overwrite"),
        quarantine_path,
    )


def artist_song_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per artist: lines, mean and longest non-NaN duration (null when none)."""
    ok, _ = _durations(_fields(spark, tables_dir))
    return ok.groupBy("artist").agg(
        F.count(F.lit(1)).alias("songs"),
        F.avg(non_nan("duration")).alias("mean_duration"),
        F.max(non_nan("duration")).alias("max_duration"),
    )


def song_sounds(lines: DataFrame) -> DataFrame:
    """``(song, features)``: each song's code and its sound measures, scaled to mean 0 and deviation 1.

    Only lines with a duration and a code count; the first line in byte order stands for a code. A measure
    that is no finite number, or is the same for all songs, becomes 0.
    """
    split, fields = with_fields(lines, "line"), F.col("_fields")
    code = field(fields, CODE_FIELD)
    usable = (F.size(fields) >= MIN_SONG_FIELDS) & to_double(field(fields, 3)).isNotNull() & (code != "")
    first = split.where(usable).groupBy(code.alias("song")).agg(F.min("line").alias("line"))
    measures = F.transform(F.slice(F.split("line", ",", -1), SOUND_FIELDS.start + 1, len(SOUND_FIELDS)), to_double)
    finite = F.transform(measures, lambda x: F.when(F.abs(x) < float("inf"), x))
    songs = reliable_checkpoint(first.select("song", finite.alias("measures")))
    values = songs.select(F.posexplode("measures").alias("i", "x")).groupBy("i")
    found = {r.i: r for r in values.agg(F.avg("x").alias("mean"), F.stddev_pop("x").alias("deviation"), (F.min("x") < F.max("x")).alias("varies")).collect()}
    scales = [(r.mean, r.deviation) if r is not None and r.varies else (0.0, None) for r in map(found.get, range(len(SOUND_FIELDS)))]
    means, deviations = (F.array(*[F.lit(x).cast("double") for x in part]) for part in zip(*scales))
    centred = F.zip_with("measures", means, lambda x, mean: x - mean)
    return songs.select("song", F.zip_with(centred, deviations, lambda x, deviation: F.coalesce(x / deviation, F.lit(0.0))).alias("features"))


def most_similar(songs: DataFrame, k: int = SIMILAR_SONGS) -> DataFrame:
    """The ``k`` songs nearest to each of ``songs (song, features)``, nearest first.

    Songs with the same features are searched as one point, of which ``k + 1`` names are enough for all.
    """
    songs = reliable_checkpoint(songs.withColumn("sound", F.struct(F.xxhash64("features").alias("a"), F.xxhash64(F.lit(1), "features").alias("b"))))
    named = top_k_per_group(songs, ["sound"], [F.col("song")], k + 1)
    points = named.groupBy("sound").agg(F.min("song").alias("node"), F.sort_array(F.collect_list("song")).alias("names"), F.min_by("features", "song").alias("features"))
    points = reliable_checkpoint(points)
    near = nearest_neighbours(points, k).select("node", F.inline("found"))
    others = near.join(points.select(F.col("node").alias("other"), "names"), "other").select("node", "distance", F.explode("names").alias("similar"))
    others = top_k_per_group(others, ["node"], [F.col("distance"), F.col("similar")], k)
    others = others.groupBy("node").agg(F.sort_array(F.collect_list(F.struct("distance", "similar"))).alias("others"))
    lists = points.select("sound", "node", "names").join(others, "node", "left")
    copies = F.transform(F.array_remove("names", F.col("song")), lambda name: F.struct(F.lit(0.0).alias("distance"), name.alias("similar")))
    best = F.slice(F.concat(copies, F.coalesce("others", F.array().cast("array<struct<distance: double, similar: string>>"))), 1, k)
    ranked = songs.select("song", "sound").join(lists, "sound").select("song", F.posexplode(best).alias("at", "near"))
    return ranked.select("song", (F.col("at") + 1).alias("rank"), "near.similar", "near.distance")


def similar_songs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every song, the five others that sound most like it, to recommend them."""
    return most_similar(song_sounds(read_table(spark, tables_dir, "song_lines")))


def _bucketed_songs(spark: SparkSession, tables_dir: str) -> DataFrame:
    ok, _ = _durations(_fields(spark, tables_dir))
    return ok.where(~F.isnan("duration")).select(alpha_bucket("artist").alias("bucket"), "song", "artist", "duration")


def longest_songs_per_bucket(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten longest song lines per alphabet bucket; ties by song, then artist."""
    songs = _bucketed_songs(spark, tables_dir)
    top = top_k_per_group(songs, ["bucket"], [F.col("duration").desc(), F.col("song"), F.col("artist")], TOP_SONGS)
    return top.select("bucket", F.col("rank").cast("int"), "song", "artist", "duration")


def approx_duration_quantiles_by_bucket(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate 50th, 90th and 99th percentile of duration per bucket."""
    songs = _bucketed_songs(spark, tables_dir)
    q = F.percentile_approx("duration", list(QUANTILES), QUANTILE_ACCURACY)
    return songs.groupBy("bucket").agg(q.alias("q")).select(
        "bucket", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99")
    )


def songs_per_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines per four-digit release year (0000 excluded)."""
    f = _fields(spark, tables_dir).where(F.col("n_fields") >= MIN_SONG_FIELDS)
    year = four_digit_year("year_text")
    return f.where(year.isNotNull()).groupBy(year.alias("year")).agg(F.count(F.lit(1)).alias("songs"))


_IS_NUMBER = r"regexp_full_match(f[4], '([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN)')"

_FIELDS_SQL = f"""
SELECT len(f) AS n_fields, f[1] AS song, f[2] AS album, f[3] AS artist,
       CASE WHEN {_IS_NUMBER} THEN CAST(f[4] AS DOUBLE) END AS duration, f[166] AS year_text,
       CASE WHEN lower(substr(f[3], 1, 1)) BETWEEN 'a' AND 'e' THEN 0
            WHEN lower(substr(f[3], 1, 1)) BETWEEN 'f' AND 'j' THEN 1
            WHEN lower(substr(f[3], 1, 1)) BETWEEN 'k' AND 'o' THEN 2
            WHEN lower(substr(f[3], 1, 1)) BETWEEN 'p' AND 't' THEN 3
            WHEN lower(substr(f[3], 1, 1)) BETWEEN 'u' AND 'z' THEN 4 ELSE 0 END AS bucket
FROM (SELECT string_split(regexp_replace(line, ',+$', ''), ',') AS f FROM song_lines)
"""

PARSE_SONG_RECORDS_SQL = f"""
SELECT song, album, artist, duration,
       CASE WHEN regexp_full_match(year_text, '[0-9]{{4}}') AND year_text <> '0000' THEN year_text::INTEGER END AS year
FROM ({_FIELDS_SQL}) WHERE n_fields >= {MIN_SONG_FIELDS} AND duration IS NOT NULL
"""

SONGS_IN_YEAR_RANGE_SQL = f"""
SELECT song, artist, duration FROM ({_FIELDS_SQL})
WHERE n_fields >= {MIN_SONG_FIELDS} AND length(year_text) = 4 AND regexp_full_match(year_text, '[+-]?[0-9]+')
  AND TRY_CAST(year_text AS INTEGER) BETWEEN {YEAR_LO} AND {YEAR_HI} AND duration IS NOT NULL
ORDER BY song, artist
"""

ARTIST_MAX_DURATION_SQL = f"""
SELECT any_value(bucket)::INTEGER AS bucket, artist,
       greatest(coalesce(max(CASE WHEN NOT isnan(duration) THEN duration END), {DURATION_FLOOR}), {DURATION_FLOOR}) AS max_duration
FROM ({_FIELDS_SQL}) WHERE n_fields >= 4 AND duration IS NOT NULL GROUP BY artist
"""

ARTIST_SONG_STATS_SQL = f"""
SELECT artist, count(*)::BIGINT AS songs,
       avg(CASE WHEN NOT isnan(duration) THEN duration END) AS mean_duration,
       max(CASE WHEN NOT isnan(duration) THEN duration END) AS max_duration
FROM ({_FIELDS_SQL}) WHERE n_fields >= 4 AND duration IS NOT NULL GROUP BY artist
"""

LONGEST_SONGS_PER_BUCKET_SQL = f"""
SELECT bucket::INTEGER AS bucket, rank::INTEGER AS rank, song, artist, duration FROM (
  SELECT bucket, song, artist, duration,
         row_number() OVER (PARTITION BY bucket ORDER BY duration DESC, song, artist) AS rank
  FROM ({_FIELDS_SQL}) WHERE n_fields >= 4 AND duration IS NOT NULL AND NOT isnan(duration)
) WHERE rank <= {TOP_SONGS}
"""

SONGS_PER_YEAR_SQL = f"""
SELECT year_text::INTEGER AS year, count(*)::BIGINT AS songs FROM ({_FIELDS_SQL})
WHERE n_fields >= {MIN_SONG_FIELDS} AND regexp_full_match(year_text, '[0-9]{{4}}') AND year_text <> '0000'
GROUP BY 1
"""


def write_song_records(spark: SparkSession, tables_dir: str, out_path: str, quarantine_path: str) -> None:
    """Write the typed song records and the unparseable lines with their reason."""
    write_rows_and_quarantine(
        _fields(spark, tables_dir),
        parse_songs_from_fields,
        lambda rows: rows.write.mode("overwrite").parquet(out_path),
        quarantine_path,
    )
