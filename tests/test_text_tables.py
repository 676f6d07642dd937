"""Jobs on tables stored as text, job settings, and clustering without starting centres."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from quarry import cli
from quarry.operators.clustering import assign_clusters
from quarry.plans import overview, providers, songs, weather, words
from quarry.sources.tables import COLUMNS, read_table

from .conftest import assert_same_rows, data_root
from .helpers import song_line, weather_line, write_tables


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_tables_as_json_lines_give_the_same_results(spark, scratch, folder):
    tables = f"{data_root()}/{folder}"
    for name in COLUMNS:
        read_table(spark, tables, name).write.json(f"{scratch}/{name}.json")
    assert_same_rows(overview.job_overview(spark, scratch).collect(), overview.job_overview(spark, tables).collect())


def test_raw_lines(spark, scratch):
    def write(name, text):
        with open(os.path.join(scratch, name), "w", encoding="utf-8", newline="") as file:
            file.write(text)

    write("text_lines.txt", "x y\r\n\n x\tz|\n")
    write("weather_lines.txt", weather_line("1950", "+", "0010", "1") + "\r\nshort\n")
    assert_same_rows(words.word_count(spark, scratch).collect(), [("x", 2), ("y", 1), ("z|", 1)])
    assert_same_rows(weather.max_temperature_by_year(spark, scratch).collect(), [("1950", 10)])


def test_settings_reach_the_job(spark, scratch):
    lines = [(song_line("a", "b", "1.0", year),) for year in ("1999", "2000", "2011")]
    write_tables(spark, scratch, {"song_lines": (lines, "line string")})
    options = cli.settings(songs.songs_in_year_range, ["first_year=1999", "last_year=2011"])
    assert options == {"first_year": 1999, "last_year": 2011}
    assert songs.songs_in_year_range(spark, scratch, **options).count() == 3
    assert cli.settings(overview.job_overview, ["patterns=a,b"]) == {"patterns": ("a", "b")}
    with pytest.raises(ValueError, match="no setting"):
        cli.settings(songs.songs_per_year, ["first_year=1999"])


def test_segments_beat_the_given_starting_centres(spark):
    tables = f"{data_root()}/sf0.001"
    found = providers.provider_segments(spark, tables).persist()
    fit = providers.KMeansRun(spark, tables)
    cost = lambda centers: assign_clusters(fit.points(), centers).agg(F.sum("distance")).first()[0]
    rows = found.collect()
    assert len(rows) == 6 and sum(r.points for r in rows) == fit.points().count()
    assert all(0 <= x <= 1 for r in rows for x in r.center)
    given = fit.history().where("iteration = 5").select("cluster", "center")
    assert cost(found.select("cluster", "center")) <= cost(given)


def test_segments_of_fewer_points_than_groups(spark, scratch):
    # Rows made up for the test: two distinct points, one of them repeated.
    names = {c: "x" for c in providers.TEXT_COLUMNS}
    rows = [names | {m: float(x) for m in providers.MEASURES} for x in (0, 5, 5)]
    spark.createDataFrame(rows).write.parquet(f"{scratch}/provider_services.parquet")
    assert sorted(r.points for r in providers.provider_segments(spark, scratch).collect()) == [1, 2]
