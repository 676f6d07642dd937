"""Line-first cleaning of documents, in column expressions only.

Lines of navigation, boilerplate, shouting or symbols are removed, and lines that end without
punctuation, unless the next lines carry on to the end of a sentence. A document that loses too much of its text that way is
rejected; the rest keep their good lines. Measures of the whole text (length, repetition) reject
documents as well.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.sources.tables import read_table

SPACES = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"

#: Sentence marks of many scripts, and the quotes and brackets that may follow. Thai and Lao write no final mark.
ENDED = r"[.!?…。！？:;．｡：；।॥؟۔؛։።፧။།។\p{IsThai}\p{IsLao}]"
CLOSING = "\"'”’»›)]」』）】"

#: Openings and phrases of lines that sites and archives add to texts.
BOILERPLATE = (
    r"(?i)^\s*(licensed under|copyright|©|\(c\) \d|all rights reserved|cookie|privacy policy|terms of (use|service)|"
    r"sign (in|up)\b|log ?in\b|subscribe\b|share this|read more|click here|powered by|back to top|skip to (main )?content)"
    r"|all rights reserved|accept (all )?cookies|use of cookies"
)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often the body names it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _count_of(text: Column, characters: str) -> Column:
    return F.char_length(text) - F.char_length(F.translate(text, characters, ""))


def _words(text: Column) -> Column:
    return F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")


def _has_word(line: Column) -> Column:
    return line.rlike(r"[^\x20\x09-\x0D]")


def _repeated_words(words: Column, window: int) -> Column:
    """How many words lie in windows that occur twice or more; 64-bit hashes stand for windows."""
    count = F.size(words) - (window - 1)
    hashes = F.transform(F.slice(words, 1, F.greatest(count, F.lit(0))), lambda _, i: F.xxhash64(*(F.get(words, i + j) for j in range(window))))

    def covered(hashed: Column) -> Column:
        places = F.sort_array(F.transform(hashed, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def repeats(s: Column) -> Column:
            same = lambda x, j: F.coalesce(x["h"] == F.get(s, j)["h"], F.lit(False))
            found = F.filter(s, lambda x, j: same(x, j - 1) | same(x, j + 1))
            return F.sort_array(F.transform(found, lambda x: x["i"]))

        step = lambda p: F.transform(p, lambda x, j: F.least(F.coalesce(F.get(p, j + 1) - x, F.lit(window)), F.lit(window)))
        return F.aggregate(_let(_let(places, repeats), step), F.lit(0), lambda a, x: a + x)

    return _let(hashes, lambda h: F.when(F.size(F.array_distinct(h)) < F.size(h), covered(h)).otherwise(F.lit(0)))


def _continued(line: Column, before: Column, after: Column) -> Column:
    """Whether a sentence runs on into the line ``after``.

    That line starts in lower case, or its first word had no room in lines of 40 to 100 characters.
    """
    length = lambda x: F.coalesce(F.char_length(x), F.lit(0))
    width = F.greatest(length(before), length(line), length(after))
    full = width.between(40, 100) & (F.char_length(line) + 1 + F.char_length(F.regexp_extract(after, r"^\s*\S+", 0)) > width)
    return F.coalesce(_has_word(line) & _has_word(after) & (after.rlike(r"^\s*[\"'“‘«(]?\p{Ll}") | full), F.lit(False))


def _ended(line: Column) -> Column:
    """Whether a line ends with a sentence mark, before closing quotes, brackets and white space."""
    return F.substring(F.rtrim(F.rtrim(line, F.lit(SPACES)), F.lit(CLOSING)), -1, 1).rlike(ENDED)


def _good_lines(lines: Column) -> Column:
    """The good ones of all lines of a text, empty ones included.

    Each line has a letter: E if it ends a sentence, C if the sentence runs on into the next line, else
    X. A row of C before an E has its end there.
    """
    letter = lambda x, i: F.when(_ended(x), "E").when(_continued(x, F.get(lines, i - 1), F.get(lines, i + 1)), "C").otherwise("X")
    sentences = F.split(F.array_join(F.transform(lines, letter), ""), "(?<=[EX])")
    letters = F.array_join(F.transform(sentences, lambda x: F.when(x.endswith("E"), F.translate(x, "C", "E")).otherwise(x)), "")
    return _let(F.split(letters, ""), lambda end: F.filter(lines, lambda x, i: _has_word(x) & good_line(x, F.get(end, i) == "E")))


def good_line(line: Column, ended: Column) -> Column:
    """Whether a line with words reads like prose.

    Its sentence must have an end (``ended``). It must have less than one symbol of ``#*$%&|<>`` per 20 characters, not be
    written in capitals throughout (from 20 characters on) and hold no boilerplate phrase.
    """
    symbols = line.rlike(r"[#*$%&|<>]") & (_count_of(line, SYMBOLS) * 20 >= F.char_length(line))
    shouted = ~line.rlike(r"\p{Ll}") & line.rlike(r"\p{Lu}") & (F.char_length(line) >= 20)
    return ended & ~symbols & ~shouted & ~line.rlike(BOILERPLATE)


def clean_lines(docs: DataFrame, carried: tuple[str, ...] = (), most_lost: float = 0.5, least_words: int = 10, most_repeated: int = 20, window: int = 5) -> DataFrame:
    """Per document: measures, ``kept`` and ``clean_text``, after ``doc_id`` and ``carried`` columns.

    ``base_failed`` marks fewer than ``least_words`` words, or more than ``most_repeated`` percent of
    words in ``window``-word runs that the text repeats. ``kept`` is false for these and for texts that
    lose more than ``most_lost`` of the characters of their lines. ``clean_text`` holds the good lines
    in order. Null texts have no words, so they are not kept; repeated rows are each judged alike.
    """
    text = F.coalesce("text", F.lit(""))
    measures = F.struct(
        F.char_length(F.translate(text, SPACES, "")).alias("word_chars"),
        _count_of(text, SYMBOLS).alias("n_symbols"),
        _let(_words(text), lambda w: F.struct(F.size(w).cast("long").alias("n"), _repeated_words(w, window).cast("long").alias("repeated"))).alias("words"),
        _let(F.split(text, "\n"), _judged).alias("lines"),
    )
    # Filters cannot move below explode, so the measures are computed once per text.
    measured = docs.select("doc_id", *carried, F.explode(F.array(measures)).alias("_m"))
    n_words, repeated, lost = F.col("_m.words.n"), F.col("_m.words.repeated"), F.col("_m.lines.chars") - F.col("_m.lines.good_chars")
    failed = (n_words < least_words) | (repeated * 100 > n_words * most_repeated)
    return measured.select(
        "doc_id",
        *carried,
        n_words.alias("n_words"),
        F.col("_m.word_chars").cast("long").alias("word_chars"),
        F.col("_m.n_symbols").cast("long").alias("n_symbols"),
        F.col("_m.lines.repeated").cast("long").alias("n_dup_lines"),
        repeated.alias("n_repeat_words"),
        failed.alias("base_failed"),
        (~failed & (lost <= F.col("_m.lines.chars") * most_lost)).alias("kept"),
        F.col("_m.lines.clean_text").alias("clean_text"),
    )


def _judged(every: Column) -> Column:
    """Measures of the lines with words, and the good ones as one text."""
    chars = lambda x: F.aggregate(x, F.lit(0).cast("long"), lambda a, line: a + F.char_length(line))
    return _let(
        F.struct(F.filter(every, _has_word).alias("lines"), _good_lines(every).alias("good")),
        lambda x: F.struct(
            (F.size(x["lines"]) - F.size(F.array_distinct(x["lines"]))).alias("repeated"),
            chars(x["lines"]).alias("chars"),
            chars(x["good"]).alias("good_chars"),
            F.array_join(x["good"], "\n").alias("clean_text"),
        ),
    )


def line_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Line rules and text measures for every document."""
    return clean_lines(read_table(spark, tables, "documents")).withColumn("clean_chars", F.char_length("clean_text")).drop("clean_text")
