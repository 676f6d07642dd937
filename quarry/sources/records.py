"""Parsers that turn raw record lines into typed columns, separating lines that cannot be used.

Each parser returns a pair ``(rows, quarantine)``; ``quarantine`` keeps the line text with a
reason, so bad input is reported instead of silently dropped or failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.functions.text import is_decimal, prefix_key, to_double


def split_fields(line: Column | str, sep: str = ",") -> Column:
    """Split at every separator, no quoting; trailing empty fields are dropped first."""
    c = F.col(line) if isinstance(line, str) else line
    esc = "\\" + sep if sep in "|.^$*+?()[]{}\\" else sep
    return F.split(F.regexp_replace(c, rf"(?:{esc})+\z", ""), esc, -1)


def with_fields(df: DataFrame, line: str) -> DataFrame:
    """``df`` with ``_fields``, the line's fields. Filters cannot move below ``explode``, so each line is
    split once however many conditions and columns use its fields."""
    return df.select(F.col(line), F.explode(F.array(split_fields(line))).alias("_fields"))


def field(fields: Column, index: int) -> Column:
    """Field ``index`` (0-based), or null past the end."""
    return F.get(fields, index)


def last_field(fields: Column) -> Column:
    return F.try_element_at(fields, F.lit(-1))


def _quarantine(df: DataFrame, line: str, reason: Column) -> DataFrame:
    return df.select(F.col(line).alias("line"), reason.alias("reason")).where(F.col("reason").isNotNull())


# ---------------------------------------------------------------------------------------------
# Fixed-width weather records
# ---------------------------------------------------------------------------------------------

# Weather record layout as 0-based [start, end) character ranges.
WEATHER_LAYOUT = {
    "station_a": (4, 10),
    "station_b": (10, 15),
    "date": (15, 23),
    "year": (15, 19),
    "month": (19, 21),
    "time": (23, 27),
    "sign": (87, 88),
    "magnitude": (88, 92),
    "quality": (92, 93),
}
MIN_WEATHER_LENGTH = 93
MISSING_MAGNITUDE = "9999"
VALID_QUALITY = ("0", "1", "4", "5", "9")


def scan_fixed_width(df: DataFrame, line: str, layout: dict[str, tuple[int, int]]) -> DataFrame:
    """Add one text column per ``name: (start, end)`` range of the line."""
    c = F.col(line)
    return df.select("*", *[F.substring(c, s + 1, e - s).alias(n) for n, (s, e) in layout.items()])


def weather_fields(df: DataFrame, line: str = "line") -> DataFrame:
    """Slice weather lines and derive usability and validity.

    Adds: ``text`` (the line), the layout columns, ``usable`` (length at least 93, not counting
    one trailing CR, and digits at the year and magnitude), ``reading`` (signed tenths),
    ``missing`` (magnitude 9999) and ``valid`` (not missing and an accepted quality code). A
    trailing CR can only change the length test, since every field lies before position 93, so the
    line is not copied to remove it.
    """
    text = F.col(line)
    length = F.length(text) - F.when(text.endswith("\r"), 1).otherwise(0)
    sliced = scan_fixed_width(df.withColumn("text", text), "text", WEATHER_LAYOUT)
    usable = (
        (length >= MIN_WEATHER_LENGTH)
        & F.col("year").rlike("^[0-9]{4}$")
        & F.col("magnitude").rlike("^[0-9]{4}$")
    )
    reading = F.concat(F.col("sign"), F.col("magnitude")).try_cast("int")
    missing = F.col("magnitude") == MISSING_MAGNITUDE
    valid = usable & ~missing & F.col("quality").isin(*VALID_QUALITY) & reading.isNotNull()
    return sliced.select(
        "*",
        usable.alias("usable"),
        reading.alias("reading"),
        missing.alias("missing"),
        F.coalesce(valid, F.lit(False)).alias("valid"),
    )


def weather_readings(df: DataFrame, line: str = "line") -> tuple[DataFrame, DataFrame]:
    """Usable weather lines with (year text, valid reading or null), and unusable lines."""
    return weather_readings_from_fields(weather_fields(df, line), line)


def weather_readings_from_fields(w: DataFrame, line: str = "line") -> tuple[DataFrame, DataFrame]:
    """``weather_readings`` of lines already sliced by ``weather_fields``."""
    rows = w.where("usable").select(
        "year",
        F.when(F.col("valid"), F.col("reading")).alias("temp"),
        "quality",
        "missing",
        "valid",
        F.concat(F.col("station_a"), F.lit("-"), F.col("station_b")).alias("station"),
        "month",
    )
    bad = _quarantine(w, line, F.when(~F.col("usable"), F.lit("unusable: short line or non-digit year or magnitude")))
    return rows, bad


def parse_weather(df: DataFrame, line: str = "line") -> tuple[DataFrame, DataFrame]:
    """Typed observations: station, observed_at, year, air_temp, quality, valid.

    A line needs the usable test plus digits in the station and date-time ranges. When those
    digits do not form a real calendar date and time, ``observed_at`` is null and the row stays.
    """
    return parse_weather_from_fields(weather_fields(df, line), line)


def parse_weather_from_fields(w: DataFrame, line: str = "line") -> tuple[DataFrame, DataFrame]:
    """``parse_weather`` of lines already sliced by ``weather_fields``."""
    digits = (
        F.substring("text", 5, 11).rlike("^[0-9]{11}$") & F.substring("text", 16, 12).rlike("^[0-9]{12}$")
    )
    # Built from its digit fields; null when they are not a real date and time.
    observed = F.try_make_timestamp_ntz(
        F.col("year").try_cast("int"),
        F.col("month").try_cast("int"),
        F.substring("text", 22, 2).try_cast("int"),
        F.substring("text", 24, 2).try_cast("int"),
        F.substring("text", 26, 2).try_cast("int"),
        F.lit(0),
    )
    w = w.withColumn("_digits", F.coalesce(F.col("usable") & digits, F.lit(False)))
    reason = F.when(~F.col("usable"), F.lit("unusable: short line or non-digit year or magnitude")).when(
        ~F.col("_digits"), F.lit("non-digit station, date or time")
    )
    rows = w.where("_digits").select(
        F.concat(F.col("station_a"), F.lit("-"), F.col("station_b")).alias("station"),
        observed.alias("observed_at"),
        F.col("year").cast("int").alias("year"),
        F.when(F.col("valid"), F.col("reading")).alias("air_temp"),
        F.col("quality"),
        F.col("valid"),
    )
    return rows, _quarantine(w, line, reason)


# ---------------------------------------------------------------------------------------------
# Comma-separated flagged measurement records
# ---------------------------------------------------------------------------------------------

FLAG_KEY_FIELDS = (29, 30, 31, 32)
FLAG_VALUE_FIELD = 3
MIN_FLAG_FIELDS = 33


def flagged_fields(df: DataFrame, line: str = "line") -> DataFrame:
    """Split flagged lines: n_fields, value text, the four key fields, combo, flag, keyed."""
    df, fields = with_fields(df, line), F.col("_fields")
    keys = [field(fields, i) for i in FLAG_KEY_FIELDS]
    keyed = (F.size(fields) >= MIN_FLAG_FIELDS) & F.coalesce(
        F.greatest(*[F.length(k) for k in keys]).isNotNull() & (F.least(*[F.length(k) for k in keys]) > 0),
        F.lit(False),
    )
    return df.select(
        F.col(line),
        F.size(fields).alias("n_fields"),
        field(fields, FLAG_VALUE_FIELD).alias("value_text"),
        prefix_key(*keys).alias("combo"),
        last_field(fields).alias("flag"),
        keyed.alias("keyed"),
    )


def parse_flagged(df: DataFrame, line: str = "line") -> tuple[DataFrame, DataFrame]:
    """Typed flagged records (value, combo, flag, n_fields) and unparseable lines."""
    return parse_flagged_from_fields(flagged_fields(df, line), line)


def parse_flagged_from_fields(f: DataFrame, line: str = "line") -> tuple[DataFrame, DataFrame]:
    """``parse_flagged`` of lines already split by ``flagged_fields``."""
    ok = F.col("keyed") & is_decimal("value_text")
    reason = (
        F.when(F.col("n_fields") < MIN_FLAG_FIELDS, F.lit("fewer than 33 fields"))
        .when(~F.col("keyed"), F.lit("empty key field"))
        .when(~is_decimal("value_text"), F.lit("value is not a number"))
    )
    rows = f.where(ok).select(
        to_double("value_text").alias("value"),
        "combo",
        "flag",
        F.col("n_fields").cast("int").alias("n_fields"),
    )
    return rows, _quarantine(f, line, reason)


# ---------------------------------------------------------------------------------------------
# Comma-separated song records
# ---------------------------------------------------------------------------------------------

SONG_FIELDS = {"song": 0, "album": 1, "artist": 2, "duration": 3, "year": 165}
MIN_SONG_FIELDS = 166


def song_fields(df: DataFrame, line: str = "line") -> DataFrame:
    """Split song lines: n_fields, song, album, artist, duration text and value, year text."""
    df, fields = with_fields(df, line), F.col("_fields")
    return df.select(
        F.col(line),
        F.size(fields).alias("n_fields"),
        field(fields, SONG_FIELDS["song"]).alias("song"),
        field(fields, SONG_FIELDS["album"]).alias("album"),
        field(fields, SONG_FIELDS["artist"]).alias("artist"),
        field(fields, SONG_FIELDS["duration"]).alias("duration_text"),
        to_double(field(fields, SONG_FIELDS["duration"])).alias("duration"),
        field(fields, SONG_FIELDS["year"]).alias("year_text"),
    )


def four_digit_year(year_text: Column | str) -> Column:
    """The year as an integer when the text is exactly four digits and not 0000, else null."""
    c = F.col(year_text) if isinstance(year_text, str) else year_text
    y = F.when(c.rlike(r"^[0-9]{4}\z"), c.cast("int"))
    return F.when(y != 0, y)


def parse_songs(df: DataFrame, line: str = "line") -> tuple[DataFrame, DataFrame]:
    """Typed song records (song, album, artist, duration, year) and unparseable lines."""
    return parse_songs_from_fields(song_fields(df, line), line)


def parse_songs_from_fields(s: DataFrame, line: str = "line") -> tuple[DataFrame, DataFrame]:
    """``parse_songs`` of lines already split by ``song_fields``."""
    ok = (F.col("n_fields") >= MIN_SONG_FIELDS) & F.col("duration").isNotNull()
    reason = F.when(F.col("n_fields") < MIN_SONG_FIELDS, F.lit("fewer than 166 fields")).when(
        F.col("duration").isNull(), F.lit("duration is not a number")
    )
    rows = s.where(ok).select("song", "album", "artist", "duration", four_digit_year("year_text").alias("year"))
    return rows, _quarantine(s, line, reason)


# ---------------------------------------------------------------------------------------------
# N-gram tables
# ---------------------------------------------------------------------------------------------


def unify_ngrams(unigrams: DataFrame, bigrams: DataFrame) -> DataFrame:
    """Unigram and bigram rows in one schema (gram, n, year, volume_count), repeats kept."""
    uni = unigrams.select(
        F.col("gram"), F.lit(1).alias("n"), F.col("year"), F.col("volume_count")
    )
    bi = bigrams.select(
        F.concat(F.col("word1"), F.lit(" "), F.col("word2")).alias("gram"),
        F.lit(2).alias("n"),
        F.col("year"),
        F.col("volume_count"),
    )
    return uni.unionByName(bi)


def load_ngrams(unigrams: DataFrame, bigrams: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Unified n-gram rows with year and volume present, and the rows set aside for lacking one."""
    return split_ngrams(unify_ngrams(unigrams, bigrams))


def split_ngrams(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Unified rows with year and volume present, and those set aside for lacking one."""
    ok = F.col("year").isNotNull() & F.col("volume_count").isNotNull()
    bad = rows.where(~ok).withColumn(
        "reason", F.when(F.col("year").isNull(), F.lit("null year")).otherwise(F.lit("null volume_count"))
    )
    return rows.where(ok), bad
