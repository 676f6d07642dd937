"""Streams over folders that grow between runs: restarts neither lose nor repeat input."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from quarry.streaming.jobs import (
    IncrementalWordCount,
    keep_totals,
    run_stream_max_temperature,
    stored_totals,
    stream_table,
    streamed_hashtags,
    streamed_scores,
    streamed_words,
    year_maxima,
)

from .conftest import assert_same_rows
from .helpers import weather_line

LINES = "file_name string, line_no bigint, value string"


def _drop(spark, folder, part, rows, schema):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(f"{folder}/part={part}")


def test_word_count_survives_restart(spark, scratch):
    src, state = f"{scratch}/in", f"{scratch}/state"
    first = [("a", 1, "x y x"), ("a", 2, "Y")]
    second = [("b", 1, "x z"), ("b", 2, "")]
    _drop(spark, src, 0, first, LINES)
    keep_totals(streamed_words(stream_table(spark, src, max_files_per_trigger=1)), state)
    _drop(spark, src, 1, second, LINES)
    _drop(spark, src, 2, first, LINES)
    expected = Counter(w for _, _, v in first + second + first for w in v.split())
    for _ in range(2):
        keep_totals(streamed_words(stream_table(spark, src, max_files_per_trigger=1)), state)
        assert_same_rows(stored_totals(spark, state, "n").collect(), list(expected.items()))


def test_a_batch_that_fails_midway_counts_once(spark, scratch):
    src, state = f"{scratch}/in", f"{scratch}/state"
    _drop(spark, src, 0, [("a", 1, "x y")], LINES)
    keep_totals(streamed_words(stream_table(spark, src)), state)
    _drop(spark, src, 1, [("b", i, "x stop") for i in range(50)], LINES)
    lines = stream_table(spark, src)
    failing = F.when(F.col("line_no") == 49, F.raise_error(F.lit("stopped"))).otherwise(F.col("value"))
    with pytest.raises(StreamingQueryException):
        keep_totals(streamed_words(lines.withColumn("value", failing)), state)
    assert_same_rows(stored_totals(spark, state, "n").collect(), [("x", 1), ("y", 1)])
    keep_totals(streamed_words(lines), state)
    assert_same_rows(stored_totals(spark, state, "n").collect(), [("x", 51), ("y", 1), ("stop", 50)])


def test_scores_pool_keys_across_batches(spark, scratch):
    src, state = f"{scratch}/in", f"{scratch}/state"
    schema = "date string, id string, handle string, text string"
    d = "Thu Jan 01 00:00:00 +0000 2015"
    lists = spark.createDataFrame([("good", "good"), ("bad", "bad"), ("good", "good")], "list string, word string")
    _drop(spark, src, 0, [(d, "1", "h", "good day"), (d, "2", "h", "bad")], schema)
    _drop(spark, src, 1, [(d, "1", "h", "bad bad"), (d, None, "h", "good")], schema)
    keep_totals(streamed_scores(stream_table(spark, src, max_files_per_trigger=1), lists), state)
    _drop(spark, src, 2, [(d, "2", "h", "good good")], schema)
    keep_totals(streamed_scores(stream_table(spark, src, max_files_per_trigger=1), lists), state)
    assert_same_rows(stored_totals(spark, state, "score").collect(), [("1" + d, 0), ("2" + d, 3)])


def test_hashtags_and_temperatures_stream(spark, scratch):
    src, state = f"{scratch}/in", f"{scratch}/state"
    schema = "date string, id string, handle string, text string"
    _drop(spark, src, 0, [("d", "1", "h", "#A #a #"), ("d", None, "h", "#a")], schema)
    keep_totals(streamed_hashtags(stream_table(spark, src)), state)
    assert_same_rows(stored_totals(spark, state, "n").collect(), [("#a", "1", 2), ("#a", None, 1)])

    wsrc, wstate = f"{scratch}/w", f"{scratch}/wstate"
    _drop(spark, wsrc, 0, [(weather_line("1950", "+", "0010", "1"),), ("short",)], "line string")
    run_stream_max_temperature(stream_table(spark, wsrc), wstate)
    _drop(spark, wsrc, 1, [(weather_line("1950", "+", "0020", "1"),), (weather_line("1949", "+", "9999", "1"),)], "line string")
    for _ in range(2):
        run_stream_max_temperature(stream_table(spark, wsrc), wstate)
        assert_same_rows(year_maxima(spark, wstate).collect(), [("1950", 20), ("1949", -9000)])
        assert spark.read.parquet(f"{wstate}/quarantine").count() == 1


def test_incremental_word_count_reprocessing_replaces(spark, scratch):
    rows = [(f"f{i}", j, f"w{i % 3} w{j}") for i in range(10) for j in range(3)]
    lines = spark.createDataFrame(rows, LINES)
    job = IncrementalWordCount(spark, lines, scratch)

    def names(*fs):
        return spark.createDataFrame([(f,) for f in fs], "file_name string")

    job.process(names(*[f"f{i}" for i in range(5)]))
    job.process(names(*[f"f{i}" for i in range(5, 10)]))
    job.process(names("f3", "f7"))
    expected = Counter(w for _, _, v in rows for w in v.split())
    assert_same_rows(job.totals().collect(), list(expected.items()))
    # A file whose text changed replaces its old contribution when processed again.
    changed = [r for r in rows if r[0] != "f3"] + [("f3", 0, "new words")]
    job.lines = spark.createDataFrame(changed, LINES)
    job.process(names("f3"))
    expected = Counter(w for _, _, v in changed for w in v.split())
    assert_same_rows(job.totals().collect(), list(expected.items()))


def test_incremental_word_count_ignores_a_run_that_stopped(spark, scratch, monkeypatch):
    lines = spark.createDataFrame([("a", 1, "x y"), ("b", 1, "y")], LINES)
    job = IncrementalWordCount(spark, lines, scratch)
    job.process(lines.where("file_name = 'a'"))
    with monkeypatch.context() as stopped:
        stopped.setattr("quarry.streaming.jobs.mark_finished", lambda *_: None)
        job.process(lines.where("file_name = 'b'"))
    assert_same_rows(job.totals().collect(), [("x", 1), ("y", 1)])
    job.process(lines.where("file_name = 'b'"))
    assert_same_rows(job.totals().collect(), [("x", 1), ("y", 2)])


def test_stream_table_reads_folder_and_single_file_tables(spark, scratch):
    import glob
    import os
    import shutil

    rows = [("a", 1, "x y"), ("b", 1, "y")]
    spark.createDataFrame(rows, LINES).repartition(2).write.parquet(f"{scratch}/dir/text_lines.parquet")
    spark.createDataFrame(rows, LINES).coalesce(1).write.parquet(f"{scratch}/tmp")
    os.makedirs(f"{scratch}/single")
    shutil.copy(glob.glob(f"{scratch}/tmp/part-*.parquet")[0], f"{scratch}/single/text_lines.parquet")
    for i, folder in enumerate((f"{scratch}/dir", f"{scratch}/single")):
        keep_totals(streamed_words(stream_table(spark, folder, "text_lines")), f"{scratch}/state{i}")
        assert_same_rows(stored_totals(spark, f"{scratch}/state{i}", "n").collect(), [("x", 1), ("y", 2)])
