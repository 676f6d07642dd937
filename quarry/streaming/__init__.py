"""Incremental and streaming versions of the jobs."""

from quarry.streaming.jobs import (
    incremental_word_count,
    stream_hashtag_counts,
    stream_max_temperature_by_year,
    stream_sentiment_counts,
    stream_station_silences,
    stream_tweet_scores_upsert,
    stream_word_count,
)

__all__ = [
    "incremental_word_count",
    "stream_hashtag_counts",
    "stream_max_temperature_by_year",
    "stream_sentiment_counts",
    "stream_station_silences",
    "stream_tweet_scores_upsert",
    "stream_word_count",
]
