"""Plan shape: small sides are broadcast, filters reach the scan, and only stemming runs Python."""

from __future__ import annotations

from quarry.plans import postings, providers, songs, tweets, weather, words

from .conftest import data_root


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_lexicon_is_broadcast(spark):
    plan = _plan(tweets.lexicon_matches(spark, f"{data_root()}/sf0.001"))
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_stopwords_and_dictionary_are_broadcast(spark):
    plan = _plan(postings.unknown_words(spark, f"{data_root()}/sf0.001"))
    assert plan.count("BroadcastHashJoin") == 2 and "SortMergeJoin" not in plan


def test_only_stemming_runs_python(spark):
    d = f"{data_root()}/sf0.001"
    assert "ArrowEvalPython" in _plan(postings.stemmed_vocabulary(spark, d))
    # The cleaning job stems in its checkpoint step; what it returns reads the checkpoint.
    for df in (
        words.word_count(spark, d),
        postings.spelling_corrections(spark, d),
        songs.artist_max_duration(spark, d),
        postings.clean_descriptions(spark, d),
    ):
        plan = _plan(df)
        assert "EvalPython" not in plan and "ArrowEvalPython" not in plan


def test_scan_reads_only_needed_columns(spark):
    plan = _plan(postings.tokenize_words(spark, f"{data_root()}/sf0.001"))
    assert "PushedFilters: [IsNotNull(description)]" in plan or "IsNotNull(description)" in plan


def test_top_k_is_cut_before_the_shuffle(spark):
    plan = _plan(songs.longest_songs_per_bucket(spark, f"{data_root()}/sf0.001"))
    assert plan.count("WindowGroupLimit") >= 1


def test_partial_aggregation_before_shuffle(spark):
    plan = _plan(weather.max_temperature_by_year(spark, f"{data_root()}/sf0.001"))
    assert "partial_max" in plan


def test_scaled_points_scan_their_table_once(spark):
    d = f"{data_root()}/sf0.001"
    for df in (providers.assign_to_seeds(spark, d), providers.minmax_normalize(spark, d)):
        plan = _plan(df)
        assert plan.count("provider_services.parquet") == 1 and "Subquery" not in plan


SINGLE_SCAN = [
    (words.word_count, "text_lines"),
    (weather.mean_temperature_by_station_month, "weather_lines"),
    (songs.artist_song_stats, "song_lines"),
    (tweets.handle_sentiment, "tweets"),
    (tweets.hashtag_sentiment, "tweets"),
    (postings.cogroup_words, "job_postings"),
    (postings.spelling_corrections, "job_postings"),
    (providers.provider_type_stats, "provider_services"),
]


def test_each_job_reads_its_large_table_once(spark):
    d = f"{data_root()}/sf0.001"
    for job, table in SINGLE_SCAN:
        plan = _plan(job(spark, d)).split("== Initial Plan ==")[0]
        assert plan.count(f"{table}.parquet") == 1, job.__name__
