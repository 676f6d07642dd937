"""Every job writer, run end to end on real tables and read back."""

from __future__ import annotations

import glob
import os

from quarry.plans import flags, ngrams, postings, providers, songs, tweets, weather, words

from .conftest import data_root


def _lines(folder):
    out = []
    for p in sorted(glob.glob(f"{folder}/**/part-*", recursive=True)):
        with open(p, encoding="utf-8") as f:
            out += f.read().splitlines()
    return out


def test_text_writers(spark, scratch):
    d = f"{data_root()}/sf0.001"
    words.write_word_count(spark, d, f"{scratch}/wc")
    words.write_word_count(spark, d, f"{scratch}/wc")
    wc = _lines(f"{scratch}/wc")
    assert len(wc) == words.word_count(spark, d).count() and all(len(x.split("\t")) == 2 for x in wc)

    weather.write_max_temperature_by_year(spark, d, f"{scratch}/mt", f"{scratch}/mtq")
    assert len(_lines(f"{scratch}/mt")) == weather.max_temperature_by_year(spark, d).count()
    assert spark.read.parquet(f"{scratch}/mtq").columns == ["line", "reason"]

    providers.write_minmax_normalize(spark, d, f"{scratch}/mm")
    mm = _lines(f"{scratch}/mm")
    assert all(len(x.split("\t")) == 10 for x in mm) and any("\t\t" in x or x.endswith("\t") for x in mm)

    tweets.write_sentiment_counts(spark, d, f"{scratch}/pos", f"{scratch}/neg")
    counts = tweets.sentiment_counts(spark, d).first()
    assert _lines(f"{scratch}/pos") == [str(counts.positive)] and _lines(f"{scratch}/neg") == [str(counts.negative)]

    songs.write_songs_in_year_range(spark, d, f"{scratch}/sy", f"{scratch}/syq")
    rows = [tuple(x.split("\t")[:2]) for x in _lines(f"{scratch}/sy")]
    assert rows == sorted(rows, key=lambda r: (r[0].encode(), r[1].encode()))

    songs.write_artist_max_duration(spark, d, f"{scratch}/am", f"{scratch}/amq")
    for b in glob.glob(f"{scratch}/am/bucket=*"):
        artists = [x.split("\t")[0] for x in _lines(b)]
        assert [a.encode() for a in artists] == sorted(a.encode() for a in artists)

    postings.write_clean_descriptions(spark, d, f"{scratch}/cd")
    assert all(x.split("\t")[1].startswith("{(") for x in _lines(f"{scratch}/cd"))


def test_table_writers(spark, scratch):
    d = f"{data_root()}/odd"
    dropped = providers.write_provider_services(spark, d, f"{scratch}/ps")
    total = spark.read.parquet(f"{d}/provider_services.parquet").count()
    assert dropped > 0 and spark.read.parquet(f"{scratch}/ps").count() == total - dropped
    assert len(spark.read.parquet(f"{scratch}/ps").columns) == 27
    for writer, name in (
        (weather.write_weather_records, "weather_lines"),
        (flags.write_flagged_records, "flagged_lines"),
        (songs.write_song_records, "song_lines"),
    ):
        out, bad = f"{scratch}/{name}", f"{scratch}/{name}-bad"
        writer(spark, d, out, bad)
        n = spark.read.parquet(f"{d}/{name}.parquet").count()
        assert spark.read.parquet(out).count() + spark.read.parquet(bad).count() == n
    ngrams.write_ngrams(spark, d, f"{scratch}/ng", f"{scratch}/ngq")
    assert spark.read.parquet(f"{scratch}/ngq").count() > 0
    flags.write_flag_combo_avg(spark, d, f"{scratch}/fc", f"{scratch}/fcq")
    assert os.path.exists(f"{scratch}/fc/_SUCCESS")


def test_command_line_runs_a_job(spark, scratch):
    from quarry import cli

    assert {"word_count", "kmeans_fit", "stream_word_count", "clean_descriptions"} <= set(cli.jobs())
    d = f"{data_root()}/sf0.001"
    assert cli.main(["run", "word_count", d, f"{scratch}/wc"]) == 0
    assert spark.read.parquet(f"{scratch}/wc").count() == words.word_count(spark, d).count()
    assert cli.main(["run", "top_words", d, f"{scratch}/tw", "--format", "tsv"]) == 0
    assert len(_lines(f"{scratch}/tw")) == 100
