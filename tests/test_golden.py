"""Small hand-worked cases for each job family, with odd rows included."""

from __future__ import annotations


from quarry.plans import flags, ngrams, postings, providers, songs, tweets, weather, words

from .conftest import assert_same_rows, data_root
from .helpers import flagged_line, song_line, weather_line, write_tables


def test_word_count_keeps_case_and_punctuation(spark, scratch):
    lines = [("f1", 1, "a  b a"), ("f1", 2, "A b."), ("f1", 3, ""), ("f2", 1, " \t\f\r ")]
    d = write_tables(spark, scratch, {"text_lines": (lines, "file_name string, line_no bigint, value string")})
    assert_same_rows(words.word_count(spark, d).collect(), [("a", 2), ("b", 1), ("A", 1), ("b.", 1)])
    assert_same_rows(
        words.tokenize_whitespace(spark, d).collect(),
        [("f1", 1, 0, "a"), ("f1", 1, 1, "b"), ("f1", 1, 2, "a"), ("f1", 2, 0, "A"), ("f1", 2, 1, "b.")],
    )
    assert_same_rows(words.text_bigram_counts(spark, d).collect(), [("a", "b", 1), ("b", "a", 1), ("A", "b.", 1)])
    top = words.top_words(spark, d).collect()
    assert [r.word for r in top] == ["a", "A", "b", "b."]
    assert [r.rank for r in top] == [1, 2, 3, 4]


def test_vertical_tab_is_not_a_delimiter(spark, scratch):
    d = write_tables(spark, scratch, {"text_lines": ([("f", 1, "x\x0by z")], "file_name string, line_no bigint, value string")})
    assert sorted(r.word for r in words.word_count(spark, d).collect()) == ["x\x0by", "z"]


def test_max_temperature_by_year(spark, scratch):
    lines = [
        weather_line("1950", "+", "0022", "1"),
        weather_line("1950", "-", "0011", "1"),
        weather_line("1950", "+", "9999", "9"),
        weather_line("1950", "+", "0300", "2"),
        weather_line("1951", "-", "0050", "0"),
        weather_line("1951", "-", "0011", "5") + "\r",
        weather_line("1952", "+", "9999", "1"),
        weather_line("1952", "-", "9999", "1"),
        weather_line("1953", "-", "0000", "1"),
        weather_line("1954", "+", "0022", "1")[:80],
    ]
    d = write_tables(spark, scratch, {"weather_lines": ([(x,) for x in lines], "line string")})
    assert_same_rows(
        weather.max_temperature_by_year(spark, d).collect(),
        [("1950", 22), ("1951", -11), ("1952", -9000), ("1953", 0)],
    )
    assert_same_rows(
        weather.min_temperature_by_year(spark, d).collect(),
        [("1950", -11), ("1951", -50), ("1952", None), ("1953", 0)],
    )
    rows = weather.parse_weather_records(spark, d).collect()
    assert len(rows) == 9
    assert {r.valid for r in rows if r.year == 1952} == {False}


def test_weather_line_with_impossible_date_keeps_its_row(spark, scratch):
    lines = [weather_line("1950", "+", "0022", "1", date_rest="02301200"), weather_line("1950", "+", "0010", "1")]
    d = write_tables(spark, scratch, {"weather_lines": ([(x,) for x in lines], "line string")})
    rows = sorted(weather.parse_weather_records(spark, d).collect(), key=lambda r: r.air_temp)
    assert [(r.air_temp, r.observed_at is None) for r in rows] == [(10, False), (22, True)]


def test_ngram_pattern_avg_and_stddev(spark, scratch):
    uni = [("Nudie", 1900, 1, 2), ("nunu", 1900, 1, 4), ("cat", 1900, 1, 4), ("Oklahoma", 1901, 1, 4), ("nux", 1900, 1, None)]
    bi = [("in", "use", 1900, 1, 5), ("the", "diet", 1900, 1, 5), ("red", "hat", 1901, 1, 7), ("a", "menu", 1900, 1, 9)]
    d = write_tables(spark, scratch, {
        "ngram_unigrams": (uni, "gram string, year int, match_count bigint, volume_count bigint"),
        "ngram_bigrams": (bi, "word1 string, word2 string, year int, match_count bigint, volume_count bigint"),
    })
    assert_same_rows(
        ngrams.ngram_pattern_avg(spark, d).collect(), [(1900, "nu", 5.0), (1900, "die", 3.5), (1901, "kla", 4.0)]
    )
    assert_same_rows(ngrams.ngram_volume_stddev(spark, d).collect(), [(2.0,)])


def test_stddev_keeps_rows_without_year(spark, scratch):
    uni = [("a", 1900, 1, 2), ("b", None, 1, 4), ("c", 1900, 1, None)]
    d = write_tables(spark, scratch, {
        "ngram_unigrams": (uni, "gram string, year int, match_count bigint, volume_count bigint"),
        "ngram_bigrams": ([], "word1 string, word2 string, year int, match_count bigint, volume_count bigint"),
    })
    assert_same_rows(ngrams.ngram_volume_stddev(spark, d).collect(), [(1.0,)])
    assert_same_rows(ngrams.approx_distinct_grams_by_year(spark, d).collect(), [(1900, 2)])


def test_stddev_does_not_cancel_on_large_values(spark, scratch):
    uni = [("a", 1, 1, 10**9 + 1), ("b", 1, 1, 10**9 + 2), ("c", 1, 1, 10**9 + 3)]
    d = write_tables(spark, scratch, {
        "ngram_unigrams": (uni, "gram string, year int, match_count bigint, volume_count bigint"),
        "ngram_bigrams": ([], "word1 string, word2 string, year int, match_count bigint, volume_count bigint"),
    })
    (value,) = ngrams.ngram_volume_stddev(spark, d).first()
    assert abs(value - 0.816496580927726) < 1e-9


def test_flag_combo_avg_is_a_true_mean(spark, scratch):
    lines = [
        flagged_line("10", ("1.0", "0.0", "0.0", "1.0"), "false"),
        flagged_line("99", ("1.0", "0.0", "0.0", "1.0"), "true"),
        flagged_line("20", ("12.0", "0.0", "0.0", "1.0"), "false", extra=2),
        flagged_line("7", ("0.0", "0.0", "0.0", "0.0"), "FALSE"),
        flagged_line("n/a", ("0.0", "0.0", "0.0", "0.0"), "false"),
        flagged_line("5", ("-1.0", "0.0", "0.0", "1.0"), "false") + ",,",
    ]
    d = write_tables(spark, scratch, {"flagged_lines": ([(x,) for x in lines], "line string")})
    assert_same_rows(flags.flag_combo_avg(spark, d).collect(), [("1001", 15.0), ("-001", 5.0)])
    rates = {r.combo: (r.rows, r.false_rows) for r in flags.flag_rate_by_combo(spark, d).collect()}
    assert rates["1001"] == (3, 2) and rates["0000"] == (2, 1)


def test_songs_range_and_buckets(spark, scratch):
    lines = [
        song_line("s1", "abba", "200.5", "2000"),
        song_line("s2", "abba", "310.0", "1999"),
        song_line("s3", "Blur", "180.0", "2010"),
        song_line("s4", "2Pac", "240.0", "0"),
        song_line("s5", "Zed", "-1.0", "2011"),
        song_line("s6", "", "NaN", "20O1"),
    ]
    d = write_tables(spark, scratch, {"song_lines": ([(x,) for x in lines], "line string")})
    assert [tuple(r) for r in songs.songs_in_year_range(spark, d).collect()] == [("s1", "abba", 200.5), ("s3", "Blur", 180.0)]
    assert_same_rows(
        songs.artist_max_duration(spark, d).collect(),
        [(0, "2Pac", 240.0), (0, "Blur", 180.0), (0, "abba", 310.0), (4, "Zed", 0.0), (0, "", 0.0)],
    )


def test_sentiment_counts(spark, scratch):
    date = "Thu Jan 01 00:00:00 +0000 2015"
    rows = [
        (date, "1", "h1", "Good good, bad"),
        (date, "2", "h2", "(bad) day"),
        (date, "3", "h1", "sick"),
        (date, "4", "h2", "good!"),
        (date, None, "h3", "good"),
    ]
    schema = "date string, id string, handle string, text string"
    lists = [("good", "good"), ("good", "sick"), ("bad", "bad"), ("bad", "sick"), ("good", "Good")]
    d = write_tables(spark, scratch, {"tweets": (rows, schema), "word_lists": (lists, "list string, word string")})
    assert [tuple(r) for r in tweets.sentiment_counts(spark, d).collect()] == [(1, 1)]
    labels = {r.msg_key[:1]: r.label for r in tweets.tweet_sentiment_labels(spark, d).collect()}
    assert labels == {"1": "positive", "2": "negative", "3": "neutral", "4": "neutral"}


def test_clean_descriptions(spark, scratch):
    posts = [("1", "Running and running"), ("2", "management, management"), ("3", "hat mat"), ("4", "The and"), ("5", "--"), ("6", None)]
    lists = [("stopwords", "the"), ("stopwords", "and")] + [("dictionary", w) for w in ("bat", "cat", "manage", "run", "run", "")]
    d = write_tables(spark, scratch, {"job_postings": (posts, "id string, description string"), "word_lists": (lists, "list string, word string")})
    got = {r.id: list(r.words) for r in postings.clean_descriptions(spark, d).collect()}
    assert got == {"1": ["run", "run"], "2": ["manage"], "3": ["bat", "bat"], "5": ["bat"]}
    assert "5" not in {r.id for r in postings.clean_descriptions(spark, d, drop_empty=True).collect()}


def test_clean_descriptions_empty_dictionary_gives_nothing(spark, scratch):
    posts = [("1", "Running and running")]
    d = write_tables(spark, scratch, {"job_postings": (posts, "id string, description string"), "word_lists": ([("stopwords", "and")], "list string, word string")})
    assert postings.clean_descriptions(spark, d).count() == 0


def test_minmax_normalize(spark, scratch):
    names = providers.TEXT_COLUMNS
    measures = providers.MEASURES

    def row(npi, x):
        return tuple([npi] + ["t"] * (len(names) - 1) + [x] + [5.0] * (len(measures) - 1))

    rows = [row("1", 10.0), row("2", 20.0), row("3", 50.0), row("4", None), row("npi", None), row(None, 99.0)]
    schema = ", ".join([f"{c} string" for c in names] + [f"{m} double" for m in measures])
    d = write_tables(spark, scratch, {"provider_services": (rows, schema)})
    got = {r.npi: (r.norm_line_srvc_cnt, r.norm_bene_unique_cnt) for r in providers.minmax_normalize(spark, d).collect()}
    assert got == {"1": (0.0, None), "2": (0.25, None), "3": (1.0, None), "4": (None, None)}


def test_large_lexicon_path_gives_same_scores(spark, monkeypatch):
    d = f"{data_root()}/sf0.001"
    expected = {f.__name__: f(spark, d).collect() for f in (tweets.tweet_scores, tweets.tweet_sentiment_labels, tweets.handle_sentiment)}
    monkeypatch.setattr(tweets, "bounded_broadcast", lambda df, *a, **k: df)
    for f in (tweets.tweet_scores, tweets.tweet_sentiment_labels, tweets.handle_sentiment):
        assert_same_rows(f(spark, d).collect(), expected[f.__name__])
