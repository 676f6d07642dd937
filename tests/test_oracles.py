"""Every job that SQL can state is compared with its DuckDB SQL over the same tables."""

from __future__ import annotations

import os

import pytest

from quarry.plans import flags, mentions, ngrams, postings, providers, songs, tweets, weather, words
from quarry import streaming

from .conftest import assert_same_rows, data_root, duck_for

CASES = [
    (mentions.mention_circles, mentions.MENTION_CIRCLES_SQL),
    (providers.charge_outliers, providers.CHARGE_OUTLIERS_SQL),
    (weather.fill_missing_temperatures, weather.FILL_MISSING_TEMPERATURES_SQL),
    (streaming.stream_station_silences, weather.STATION_SILENCES_SQL),
    (ngrams.word_family_volume, ngrams.WORD_FAMILY_VOLUME_SQL),
    (ngrams.bigram_association, ngrams.BIGRAM_ASSOCIATION_SQL),
    (weather.temperature_anomaly_by_year, weather.TEMPERATURE_ANOMALY_BY_YEAR_SQL),
    (providers.provider_price_index, providers.PROVIDER_PRICE_INDEX_SQL),
    (flags.device_flag_streaks, flags.DEVICE_FLAG_STREAKS_SQL),
    (postings.description_word_weights, postings.DESCRIPTION_WORD_WEIGHTS_SQL),
    (words.word_count, words.WORD_COUNT_SQL),
    (words.tokenize_whitespace, words.TOKENIZE_WHITESPACE_SQL),
    (words.top_words, words.TOP_WORDS_SQL),
    (words.text_bigram_counts, words.TEXT_BIGRAM_COUNTS_SQL),
    (words.word_document_frequency, words.WORD_DOCUMENT_FREQUENCY_SQL),
    (words.approx_heavy_words, words.APPROX_HEAVY_WORDS_SQL),
    (streaming.incremental_word_count, words.WORD_COUNT_SQL),
    (streaming.stream_word_count, words.WORD_COUNT_SQL),
    (weather.max_temperature_by_year, weather.MAX_TEMPERATURE_BY_YEAR_SQL),
    (weather.min_temperature_by_year, weather.MIN_TEMPERATURE_BY_YEAR_SQL),
    (weather.max_temperature_by_station_year, weather.MAX_TEMPERATURE_BY_STATION_YEAR_SQL),
    (weather.reading_quality_counts, weather.READING_QUALITY_COUNTS_SQL),
    (weather.mean_temperature_by_station_month, weather.MEAN_TEMPERATURE_BY_STATION_MONTH_SQL),
    (streaming.stream_max_temperature_by_year, weather.MAX_TEMPERATURE_BY_YEAR_SQL),
    (ngrams.load_ngrams, ngrams.LOAD_NGRAMS_SQL),
    (ngrams.tag_substrings, ngrams.TAG_SUBSTRINGS_SQL),
    (ngrams.ngram_pattern_avg, ngrams.NGRAM_PATTERN_AVG_SQL),
    (ngrams.ngram_volume_stddev, ngrams.NGRAM_VOLUME_STDDEV_SQL),
    (ngrams.ngram_volume_by_year, ngrams.NGRAM_VOLUME_BY_YEAR_SQL),
    (ngrams.ngram_top_grams_by_year, ngrams.NGRAM_TOP_GRAMS_BY_YEAR_SQL),
    (flags.parse_flagged_records, flags.PARSE_FLAGGED_RECORDS_SQL),
    (flags.flag_combo_avg, flags.FLAG_COMBO_AVG_SQL),
    (flags.flag_rate_by_combo, flags.FLAG_RATE_BY_COMBO_SQL),
    (songs.parse_song_records, songs.PARSE_SONG_RECORDS_SQL),
    (songs.songs_in_year_range, songs.SONGS_IN_YEAR_RANGE_SQL),
    (songs.artist_max_duration, songs.ARTIST_MAX_DURATION_SQL),
    (songs.artist_song_stats, songs.ARTIST_SONG_STATS_SQL),
    (songs.longest_songs_per_bucket, songs.LONGEST_SONGS_PER_BUCKET_SQL),
    (songs.songs_per_year, songs.SONGS_PER_YEAR_SQL),
    (tweets.lexicon_matches, tweets.LEXICON_MATCHES_SQL),
    (tweets.tweet_scores, tweets.TWEET_SCORES_SQL),
    (tweets.sentiment_counts, tweets.SENTIMENT_COUNTS_SQL),
    (tweets.tweet_sentiment_labels, tweets.TWEET_SENTIMENT_LABELS_SQL),
    (tweets.daily_sentiment, tweets.DAILY_SENTIMENT_SQL),
    (tweets.handle_sentiment, tweets.HANDLE_SENTIMENT_SQL),
    (tweets.hashtag_counts, tweets.HASHTAG_COUNTS_SQL),
    (tweets.tweet_word_count, tweets.TWEET_WORD_COUNT_SQL),
    (tweets.hashtag_sentiment, tweets.HASHTAG_SENTIMENT_SQL),
    (streaming.stream_sentiment_counts, tweets.SENTIMENT_COUNTS_SQL),
    (streaming.stream_tweet_scores_upsert, tweets.TWEET_SCORES_SQL),
    (streaming.stream_hashtag_counts, tweets.HASHTAG_COUNTS_SQL),
    (postings.load_word_lists, postings.LOAD_WORD_LISTS_SQL),
    (postings.tokenize_words, postings.TOKENIZE_WORDS_SQL),
    (postings.remove_stopwords, postings.REMOVE_STOPWORDS_SQL),
    (postings.known_words, postings.KNOWN_WORDS_SQL),
    (postings.unknown_words, postings.UNKNOWN_WORDS_SQL),
    (postings.cogroup_words, postings.COGROUP_WORDS_SQL),
    (postings.distinct_unknown_pairs, postings.DISTINCT_UNKNOWN_PAIRS_SQL),
    (postings.description_inverted_index, postings.DESCRIPTION_INVERTED_INDEX_SQL),
    (postings.description_term_frequency, postings.DESCRIPTION_TERM_FREQUENCY_SQL),
    (postings.duplicate_postings, postings.DUPLICATE_POSTINGS_SQL),
    (postings.stemmed_vocabulary, postings.STEMMED_VOCABULARY_SQL),
    (providers.load_provider_services, providers.LOAD_PROVIDER_SERVICES_SQL),
    (providers.global_min_max, providers.GLOBAL_MIN_MAX_SQL),
    (providers.minmax_normalize, providers.MINMAX_NORMALIZE_SQL),
    (providers.assign_to_seeds, providers.ASSIGN_CLUSTERS_SQL),
    (providers.one_round, providers.UPDATE_CENTROIDS_SQL),
    (providers.provider_type_stats, providers.PROVIDER_TYPE_STATS_SQL),
    (providers.state_payment_stats, providers.STATE_PAYMENT_STATS_SQL),
]

FOLDERS = ["sf0.01", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("job,sql", CASES, ids=[f"{j.__module__.split('.')[-1]}.{j.__name__}" for j, _ in CASES])
def test_matches_sql(spark, folder, job, sql):
    tables_dir = f"{data_root()}/{folder}"
    if not os.path.isdir(tables_dir):
        pytest.skip(f"no {folder} tables")
    expected = duck_for(tables_dir).execute(sql).fetchall()
    assert_same_rows(job(spark, tables_dir).collect(), expected)
