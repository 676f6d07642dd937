"""Streaming and incremental jobs.

Streams read a folder of Parquet files with Structured Streaming. Running totals live in Spark's state
store under ``state_dir/checkpoint``, one row for each key. A batch writes only the keys it changed, and a
restart with the same folder neither loses nor repeats input. ``stored_totals`` reads the totals
of the last finished batch as a table. The ``(spark, tables_dir)`` forms read the named table of
``tables_dir`` as a stream, run until all available input is processed, and return the final result.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from quarry.functions.text import whitespace_tokens, word_tokens
from quarry.operators.aggregates import max_with_floor
from quarry.operators.joins import bounded_broadcast
from quarry.plans.tweets import count_by_sign, hashtags, keyed_messages, lexicon
from quarry.plans.weather import TEMPERATURE_FLOOR, minutes_of
from quarry.session import finished_steps, is_single_file, mark_finished, new_work_dir
from quarry.sources.records import parse_weather, weather_readings
from quarry.sources.tables import read_table

MAX_FILES_PER_BATCH = 1000
SILENT_DAYS = 30


def stream_table(spark: SparkSession, folder: str, name: str | None = None, max_files_per_trigger: int = MAX_FILES_PER_BATCH) -> DataFrame:
    """Stream the Parquet files of a table: ``folder/<name>.parquet`` when a name is given (a folder
    of part files, or a single file picked out of ``folder``), else every file under ``folder``."""
    path = f"{folder.rstrip('/')}/{name}.parquet" if name else folder
    reader = spark.readStream.schema(spark.read.parquet(path).schema).option("maxFilesPerTrigger", max_files_per_trigger)
    if name and is_single_file(spark, path):
        return reader.option("pathGlobFilter", f"{name}.parquet").parquet(folder)
    return reader.parquet(path)


def _run(writer: DataStreamWriter, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    query = (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")).start()
    if available_now:
        query.awaitTermination()
    return query


def keep_totals(totals: DataFrame, state_dir: str, available_now: bool = True) -> StreamingQuery:
    """Keep the groups of a streaming aggregation up to date in the state store of ``state_dir``."""
    return _run(totals.writeStream.outputMode("update").format("noop"), f"{state_dir}/checkpoint", available_now)


def stored_totals(spark: SparkSession, state_dir: str, *values: str) -> DataFrame:
    """The keys of ``keep_totals`` and their aggregates, named ``values``, after the last finished batch."""
    state = spark.read.format("statestore").load(f"{state_dir}/checkpoint")
    aggregates = state.schema["value"].dataType.names
    return state.select("key.*", *(F.col("value")[old].alias(new) for old, new in zip(aggregates, values)))


def streamed_words(lines: DataFrame) -> DataFrame:
    """Occurrences of each word in a stream of text lines."""
    return lines.select(F.explode(whitespace_tokens("value")).alias("word")).groupBy("word").agg(F.count(F.lit(1)))


def stream_word_count(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """Whitespace token frequencies over ``text_lines`` read as a stream."""
    state_dir = state_dir or new_work_dir(spark, "stream-word-count")
    keep_totals(streamed_words(stream_table(spark, tables_dir, "text_lines")), state_dir)
    return stored_totals(spark, state_dir, "n")


def run_stream_max_temperature(lines: DataFrame, state_dir: str, available_now: bool = True) -> tuple[StreamingQuery, StreamingQuery]:
    """Keep each year's highest valid reading, and write unusable lines to ``state_dir/quarantine``.

    No watermark: a line for an old year may arrive at any time and still counts, and there is one
    row of state for each year. The two outputs are streams of their own, so neither waits for the other.
    """
    rows, bad = weather_readings(lines)
    maxima = keep_totals(rows.groupBy("year").agg(F.max("temp")), state_dir, available_now)
    files = bad.writeStream.format("parquet").option("path", f"{state_dir}/quarantine")
    return maxima, _run(files, f"{state_dir}/quarantine-checkpoint", available_now)


def year_maxima(spark: SparkSession, state_dir: str) -> DataFrame:
    """Each year seen and its highest valid reading, at least the floor."""
    readings = stored_totals(spark, state_dir, "highest")
    return readings.groupBy("year").agg(max_with_floor("highest", TEMPERATURE_FLOOR).cast("int").alias("max_temp"))


def stream_max_temperature_by_year(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """Yearly maximum valid temperature, floor -9000, over ``weather_lines`` read as a stream."""
    state_dir = state_dir or new_work_dir(spark, "stream-max-temperature")
    run_stream_max_temperature(stream_table(spark, tables_dir, "weather_lines"), state_dir)
    return year_maxima(spark, state_dir)


def streamed_observation_times(lines: DataFrame) -> DataFrame:
    """First and last observation of each station in each stretch of 30 days, from a stream of lines."""
    rows, _ = parse_weather(lines)
    stretch = F.floor(F.unix_date(F.col("observed_at").cast("date")) / SILENT_DAYS)
    return rows.where("observed_at is not null").withColumn("stretch", stretch).groupBy("station", "stretch").agg(F.min("observed_at"), F.max("observed_at"))


def station_silences(spark: SparkSession, state_dir: str) -> DataFrame:
    """(station, silent_from, silent_until, hours): more than 30 days between two observations.

    No silence fits into a stretch of 30 days, so the first and last times of the stretches show them
    all. A late line changes these times, and with them the silences it shortens, splits or ends.
    """
    times = stored_totals(spark, state_dir, "first", "last")
    following = F.lead("first").over(Window.partitionBy("station").orderBy("stretch"))
    gaps = times.select("station", F.col("last").alias("silent_from"), following.alias("silent_until"))
    hours = (minutes_of("silent_until") - minutes_of("silent_from")) / 60
    return gaps.withColumn("hours", hours.cast("double")).where(F.col("hours") > SILENT_DAYS * 24)


def stream_station_silences(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """Stretches of more than 30 days without any observation of a station, over streamed ``weather_lines``."""
    state_dir = state_dir or new_work_dir(spark, "stream-station-silences")
    keep_totals(streamed_observation_times(stream_table(spark, tables_dir, "weather_lines")), state_dir)
    return station_silences(spark, state_dir)


def streamed_scores(messages: DataFrame, word_lists: DataFrame) -> DataFrame:
    """Sum of the lexicon scores of each message key in a stream; a key seen again adds its matches."""
    tokens = keyed_messages(messages).select("msg_key", F.explode(word_tokens("text")).alias("word"))
    return tokens.join(bounded_broadcast(lexicon(word_lists)), "word").groupBy("msg_key").agg(F.sum("score"))


def stream_tweet_scores_upsert(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """Sentiment score of each message key, one row per key, as ``tweets`` streams in."""
    state_dir = state_dir or new_work_dir(spark, "stream-tweet-scores")
    keep_totals(streamed_scores(stream_table(spark, tables_dir, "tweets"), read_table(spark, tables_dir, "word_lists")), state_dir)
    return stored_totals(spark, state_dir, "score")


def stream_sentiment_counts(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """Positive and negative key counts over ``tweets`` read as a stream; keys pool across batches."""
    return count_by_sign(stream_tweet_scores_upsert(spark, tables_dir, state_dir or new_work_dir(spark, "stream-sentiment")))


def streamed_hashtags(messages: DataFrame) -> DataFrame:
    """Occurrences of each hashtag in each message id of a stream."""
    return hashtags(messages).groupBy("tag", "id").agg(F.count(F.lit(1)))


def stream_hashtag_counts(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """Hashtag occurrences and distinct messages over ``tweets`` read as a stream."""
    state_dir = state_dir or new_work_dir(spark, "stream-hashtags")
    keep_totals(streamed_hashtags(stream_table(spark, tables_dir, "tweets")), state_dir)
    return stored_totals(spark, state_dir, "n").groupBy("tag").agg(F.sum("n").alias("n"), F.count("id").alias("messages"))


class IncrementalWordCount:
    """Word totals kept as per-file counts, so reprocessing a file replaces its words, never adds.

    Each call of ``process`` writes the counts of its files to a new folder under ``state_dir/runs`` and
    then records it as finished. Nothing is overwritten: a run that stops leaves a folder without a
    record, which is ignored, and all earlier counts. ``totals`` takes each file from the newest finished run that has it.
    """

    def __init__(self, spark: SparkSession, lines: DataFrame, state_dir: str):
        self.spark = spark
        self.lines = lines
        self.state_dir = state_dir

    def process(self, files: DataFrame) -> None:
        """(Re)count the files named in ``files`` (column ``file_name``); nulls name no file."""
        names = files.select("file_name").where(F.col("file_name").isNotNull()).distinct()
        run = 1 + len(finished_steps(self.spark, self.state_dir))
        lines = self.lines.join(bounded_broadcast(names), "file_name", "left_semi")
        words = lines.select("file_name", F.explode(whitespace_tokens("value")).alias("word"))
        counts = words.groupBy("file_name", "word").agg(F.count(F.lit(1)).alias("n"))
        # A row without a word for each file says that this run has it, even if it holds no words.
        seen = names.select("file_name", F.lit(None).cast("string").alias("word"), F.lit(0).cast("bigint").alias("n"))
        folder = f"{run:09d}-{uuid.uuid4().hex[:12]}"
        counts.unionByName(seen).withColumn("run", F.lit(run)).write.parquet(f"{self.state_dir}/runs/{folder}")
        mark_finished(self.spark, self.state_dir, folder)

    def totals(self) -> DataFrame:
        """Occurrences of each word over all files processed so far."""
        finished = [f"{self.state_dir}/runs/{folder}" for folder in finished_steps(self.spark, self.state_dir)]
        if not finished:
            return self.spark.createDataFrame([], "word string, n bigint")
        counts = self.spark.read.parquet(*finished)
        newest = counts.where("word is null").groupBy("file_name").agg(F.max("run").alias("run"))
        current = counts.where("word is not null").join(newest, ["file_name", "run"])
        return current.groupBy("word").agg(F.sum("n").alias("n"))


def incremental_word_count(spark: SparkSession, tables_dir: str, state_dir: str | None = None, batches: int = 2) -> DataFrame:
    """Word totals built from per-file counts in batches of files."""
    state_dir = state_dir or new_work_dir(spark, "incremental-word-count")
    lines = read_table(spark, tables_dir, "text_lines")
    job = IncrementalWordCount(spark, lines, state_dir)
    files = lines.select("file_name").distinct()
    group = F.pmod(F.xxhash64("file_name"), F.lit(batches))
    for b in range(batches):
        job.process(files.where(group == b))
    return job.totals()
