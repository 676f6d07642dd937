"""Properties: results do not depend on how the input is split or shuffled, and the tokenisers
agree with Python's regular expressions on arbitrary text."""

from __future__ import annotations

import re

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from quarry.functions.text import whitespace_tokens, word_tokens
from quarry.plans import flags, ngrams, postings, providers, songs, tweets, weather, words

from .conftest import assert_same_rows, data_root

JOBS = [
    words.word_count,
    words.word_document_frequency,
    weather.max_temperature_by_station_year,
    ngrams.ngram_top_grams_by_year,
    flags.flag_combo_avg,
    songs.longest_songs_per_bucket,
    tweets.handle_sentiment,
    postings.cogroup_words,
    postings.duplicate_postings,
    postings.spelling_corrections,
    providers.provider_type_stats,
]

TABLES = ["text_lines", "weather_lines", "ngram_unigrams", "ngram_bigrams", "flagged_lines", "song_lines",
          "tweets", "job_postings", "word_lists", "provider_services", "kmeans_seeds"]


@pytest.fixture(scope="module")
def split_tables(spark, tmp_path_factory):
    """The sf0.001 tables rewritten as folders of seven files each, as large tables arrive."""
    folder = str(tmp_path_factory.mktemp("split"))
    for t in TABLES:
        spark.read.parquet(f"{data_root()}/sf0.001/{t}.parquet").repartition(7).write.parquet(f"{folder}/{t}.parquet")
    return folder


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_same_result_for_split_input_and_other_partition_counts(spark, split_tables, job):
    expected = job(spark, f"{data_root()}/sf0.001").collect()
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        for n in ("1", "13"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            assert_same_rows(job(spark, split_tables).collect(), expected)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


# Made-up text mixing delimiters, vertical tabs, quotes, punctuation and non-ASCII letters.
TEXT = st.text(alphabet=st.sampled_from(list(' \t\n\r\f\x0baAbBé#.,"()*\'xÉ日ß')), max_size=40)


@settings(max_examples=60, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(TEXT, min_size=1, max_size=8))
def test_tokenisers_match_python(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = df.select(whitespace_tokens("t").alias("w"), word_tokens("t").alias("k")).collect()
    for t, row in zip(texts, got):
        assert list(row.w) == re.findall(r"[^ \t\n\r\f]+", t)
        assert list(row.k) == re.findall(r'[^ ",()*\n\r]+', t.lower())


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_cleaned_words_are_dictionary_words(spark, folder):
    d = f"{data_root()}/{folder}"
    words_out = {w for r in postings.clean_descriptions(spark, d).collect() for w in r.words}
    lists = spark.read.parquet(f"{d}/word_lists.parquet").where("list = 'dictionary' and word <> ''")
    assert words_out <= {r.word for r in lists.collect()}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_scaled_values_lie_in_unit_interval(spark, folder):
    rows = providers.minmax_normalize(spark, f"{data_root()}/{folder}").collect()
    values = [v for r in rows for v in r[1:] if v is not None]
    assert values and all(0.0 <= v <= 1.0 for v in values)
