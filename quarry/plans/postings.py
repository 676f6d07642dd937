"""Cleaning and indexing of job-posting descriptions (tables ``job_postings``, ``word_lists``).

Description text is split at space, double quote, comma, parentheses, asterisk, LF and CR and
lowercased; other punctuation, tabs and ``#`` stay in tokens. Stop words are the ``stopwords``
list matched exactly (so entries with capitals or spaces never match); the dictionary is the set
of non-empty ``dictionary`` entries. Rows with a null description give no tokens; repeated rows
give repeated tokens.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.stemming import PREFIXES, STEP2_RULES, STEP3_RULES, STEP4_SUFFIXES, stem_column
from quarry.functions.text import word_tokens
from quarry.operators import joins
from quarry.operators.joins import bounded_broadcast, word_set
from quarry.operators.spelling import edit_distance_pairs as _edit_distance_pairs
from quarry.operators.spelling import near_pairs, nearest_word
from quarry.session import reliable_checkpoint
from quarry.sources.sinks import write_bags
from quarry.sources.tables import read_table

STOPWORDS_LIST, DICTIONARY_LIST = "stopwords", "dictionary"


def tokens_of(postings: DataFrame) -> DataFrame:
    """(id, word): one row per lowercased token of every non-null description."""
    return postings.where(F.col("description").isNotNull()).select("id", F.explode(word_tokens("description")).alias("word"))


def list_words(word_lists: DataFrame, name: str) -> DataFrame:
    """Rows of one word list as a ``word`` column, duplicates kept."""
    return word_lists.where(F.col("list") == name).select("word")


class Inputs:
    """The tables one cleaning run reads, with the derived token tables it shares."""

    def __init__(self, postings: DataFrame, word_lists: DataFrame):
        self.postings = postings
        self.word_lists = word_lists
        self.stopwords = list_words(self.word_lists, STOPWORDS_LIST)
        self.dictionary_rows = list_words(self.word_lists, DICTIONARY_LIST)
        self.dictionary = word_set(self.dictionary_rows)
        self._stop_side: DataFrame | None = None
        self._dictionary_side: DataFrame | None = None

    @classmethod
    def read(cls, spark: SparkSession, tables_dir: str) -> Inputs:
        return cls(read_table(spark, tables_dir, "job_postings"), read_table(spark, tables_dir, "word_lists"))

    def stop_side(self) -> DataFrame:
        """The stop-word set, size-checked once per run and broadcast when it fits."""
        if self._stop_side is None:
            self._stop_side = bounded_broadcast(word_set(self.stopwords))
        return self._stop_side

    def dictionary_side(self) -> DataFrame:
        """The dictionary set, size-checked once per run and broadcast when it fits."""
        if self._dictionary_side is None:
            self._dictionary_side = bounded_broadcast(self.dictionary)
        return self._dictionary_side

    def tokens(self) -> DataFrame:
        return tokens_of(self.postings)

    def remaining(self) -> DataFrame:
        return self.tokens().join(self.stop_side(), "word", "left_anti").select("id", "word")

    def known(self) -> DataFrame:
        return self.remaining().join(self.dictionary_side(), "word", "left_semi").select("id", "word")

    def unknown(self) -> DataFrame:
        return self.remaining().join(self.dictionary_side(), "word", "left_anti").select("id", "word")


def stem_tokens(tokens: DataFrame, word: str = "word") -> DataFrame:
    """Tokens with a ``stem`` column.

    Each distinct word is stemmed once (the stemmer runs on the vocabulary, spread over the
    cluster) and the word -> stem map is joined back; adaptive execution broadcasts the map when
    its measured size is small and shuffles both sides otherwise, so no size check has to compute
    the vocabulary twice.
    """
    vocab = tokens.select(F.col(word).alias("_w")).where(F.col("_w").isNotNull()).distinct()
    stem_map = vocab.select("_w", stem_column("_w").alias("stem"))
    return tokens.join(stem_map, tokens[word] == stem_map["_w"], "left").drop("_w")


def load_word_lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct (list, word) pairs with a non-empty word, and how many rows hold each."""
    wl = read_table(spark, tables_dir, "word_lists")
    return wl.where(F.col("word").isNotNull() & (F.col("word") != "")).groupBy("list", "word").agg(
        F.count(F.lit(1)).alias("copies")
    )


def tokenize_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(id, word) for every lowercased token of every non-null description."""
    return Inputs.read(spark, tables_dir).tokens()


def remove_stopwords(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Description tokens that match no stop-word entry."""
    return Inputs.read(spark, tables_dir).remaining()


def known_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token occurrences, stop words removed, that are dictionary words."""
    return Inputs.read(spark, tables_dir).known()


def unknown_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token occurrences, stop words removed, that are not dictionary words."""
    return Inputs.read(spark, tables_dir).unknown()


def cogroup_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per word: the ids of every occurrence (sorted, repeats kept) and its dictionary copies."""
    i = Inputs.read(spark, tables_dir)
    return joins.cogroup_words(i.remaining(), i.dictionary_rows)


def edit_distance_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Edit distance between every distinct unknown word and every dictionary word."""
    i = Inputs.read(spark, tables_dir)
    return _edit_distance_pairs(i.unknown(), i.dictionary)


def spelling_corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nearest dictionary word for each distinct unknown word; ties to the smallest word."""
    i = Inputs.read(spark, tables_dir)
    return nearest_word(i.unknown(), i.dictionary)


def distinct_unknown_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct (id, unknown word) pairs."""
    return Inputs.read(spark, tables_dir).unknown().select("id", "word").distinct()


def description_inverted_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each word left after stop-word removal, the distinct posting ids holding it, sorted."""
    pairs = Inputs.read(spark, tables_dir).remaining().select("word", "id").distinct()
    return pairs.groupBy("word").agg(F.array_sort(F.collect_list("id")).alias("ids"))


def description_term_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences and distinct postings of each word left after stop-word removal."""
    per_id = Inputs.read(spark, tables_dir).remaining().groupBy("word", "id").agg(F.count(F.lit(1)).alias("n"))
    return per_id.groupBy("word").agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("postings"))


def description_word_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(word, id, n, weight): a flat index of the words left after stop-word removal.

    ``weight`` is n * ln(postings / postings with the word), so a word that every posting uses has
    none. Each row holds one posting, so common words make many rows, not one large one.
    """
    pairs = Inputs.read(spark, tables_dir).remaining().groupBy("word", "id").agg(F.count(F.lit(1)).alias("n"))
    users = pairs.groupBy("word").agg(F.count(F.lit(1)).alias("_users"))
    postings = pairs.select("id").distinct().select(F.count(F.lit(1))).scalar()
    return pairs.join(users, "word").select("word", "id", "n", (F.col("n") * F.ln(postings / F.col("_users"))).alias("weight"))


def spelling_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of description words, of letters only, that are one or two edits apart; the more frequent
    word (or the smaller, if they are equally frequent) comes first."""
    words = Inputs.read(spark, tables_dir).remaining().where(F.col("word").rlike(r"^\p{L}+\z"))
    return near_pairs(words.groupBy("word").agg(F.count(F.lit(1)).alias("n")))


def duplicate_postings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of rows with byte-identical, non-empty descriptions: sorted distinct ids, rows, length.

    Rows are first grouped by a 64-bit hash of the description, which moves only hashes through
    the shuffle; only rows whose hash repeats are then grouped by their full text, which keeps the
    result exact when hashes collide.
    """
    p = read_table(spark, tables_dir, "job_postings").where(
        F.col("description").isNotNull() & (F.col("description") != "")
    ).withColumn("_h", F.xxhash64("description"))
    repeated = p.groupBy("_h").agg(F.count(F.lit(1)).alias("_c")).where(F.col("_c") >= 2).select("_h")
    # Adaptive execution broadcasts the repeated hashes when their measured size is small.
    candidates = p.join(repeated, "_h", "left_semi")
    groups = candidates.groupBy("_h", "description").agg(
        F.array_sort(F.collect_set("id")).alias("ids"), F.count(F.lit(1)).alias("rows")
    )
    return groups.where(F.col("rows") >= 2).select("ids", "rows", F.length("description").alias("length"))


def clean_words(i: Inputs, drop_empty: bool = False) -> DataFrame:
    """(id, word, n): how often each cleaned word stands in a posting; a word may have several rows.

    Tokens are counted per (id, word), and everything after works on those pairs: the stem map is
    built from their words, stems are counted per (id, stem) and checkpointed once, and a broadcast
    dictionary marker splits known stems from the distinct unknown ones that go to the nearest-word
    search. Needs ``spark.checkpoint.dir``.
    """
    pairs = i.remaining().groupBy("id", "word").agg(F.count(F.lit(1)).alias("n"))
    stems = stem_tokens(pairs).where(F.col("stem").isNotNull())
    if drop_empty:
        stems = stems.where(F.col("stem") != "")
    # Three branches read these counts (known stems, the distinct unknown stems searched, and the
    # unknown stems joined back); a reliable checkpoint in the shared checkpoint folder computes
    # the tokenising and stemming once and cuts the lineage.
    per_stem = reliable_checkpoint(stems.groupBy("id", F.col("stem").alias("word")).agg(F.sum("n").alias("n")))
    marker = i.dictionary_side().select("word", F.lit(True).alias("known"))
    tagged = per_stem.join(marker, "word", "left")
    known = tagged.where(F.col("known")).select("id", "word", "n")
    unknown = tagged.where(F.col("known").isNull()).select("id", "word")
    corrections = nearest_word(unknown.select("word"), i.dictionary)
    # One correction per distinct word. Adaptive execution broadcasts it when its measured size is
    # small and otherwise splits skewed partitions, so a word used by many postings never gathers
    # them in one task; a size check up front would run the costly search twice.
    fixed = unknown.join(corrections, "word").select("id", F.col("correction").alias("word"), F.lit(1).cast("bigint").alias("n"))
    return known.unionByName(fixed)


def clean_descriptions(spark: SparkSession, tables_dir: str, drop_empty: bool = False) -> DataFrame:
    """(id, words): each description tokenised, stop words removed, stemmed, and unknown stems
    replaced by their nearest dictionary word; words sorted.

    A stem found in the dictionary is kept once per occurrence; an unknown stem is kept once per
    distinct (id, stem), replaced by its correction. Stems are matched against the unstemmed
    dictionary. A punctuation-only token stems to the empty string, which is corrected to a
    shortest dictionary word unless ``drop_empty`` is set. An id with no word left has no row, and
    an empty dictionary gives no rows at all.
    """
    words = clean_words(Inputs.read(spark, tables_dir), drop_empty).select("id", F.array_repeat("word", F.col("n").cast("int")).alias("ws"))
    return words.groupBy("id").agg(F.array_sort(F.flatten(F.collect_list("ws"))).alias("words"))


def stemmed_vocabulary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct word left after stop-word removal with its stem, occurrences and postings.

    Words are made distinct first, so the stemmer runs once per word of the vocabulary.
    """
    per_id = Inputs.read(spark, tables_dir).remaining().groupBy("word", "id").agg(F.count(F.lit(1)).alias("n"))
    vocab = per_id.groupBy("word").agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("postings"))
    return vocab.select("word", stem_column("word").alias("stem"), "n", "postings")


def clean_word_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences and postings of each word of the cleaned descriptions."""
    per_id = clean_words(Inputs.read(spark, tables_dir)).groupBy("word", "id").agg(F.sum("n").alias("n"))
    return per_id.groupBy("word").agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("postings"))


def write_clean_descriptions(spark: SparkSession, tables_dir: str, out_path: str) -> None:
    """Write ``id<TAB>{(w1),(w2),...}`` lines."""
    write_bags(clean_descriptions(spark, tables_dir), "id", "words", out_path, mode="overwrite")


_TOKENS_SQL = r"""
SELECT id, unnest(regexp_extract_all(lower(description), '[^ ",()*\n\r]+')) AS word
FROM job_postings WHERE description IS NOT NULL
"""

_REMAINING_SQL = f"""
SELECT id, word FROM ({_TOKENS_SQL}) t
WHERE NOT EXISTS (SELECT 1 FROM word_lists s WHERE s.list = '{STOPWORDS_LIST}' AND s.word = t.word)
"""

_DICTIONARY_SQL = f"SELECT DISTINCT word FROM word_lists WHERE list = '{DICTIONARY_LIST}' AND word <> ''"

LOAD_WORD_LISTS_SQL = """
SELECT list, word, count(*)::BIGINT AS copies FROM word_lists WHERE word IS NOT NULL AND word <> '' GROUP BY 1, 2
"""

TOKENIZE_WORDS_SQL = _TOKENS_SQL

REMOVE_STOPWORDS_SQL = _REMAINING_SQL

KNOWN_WORDS_SQL = f"SELECT id, word FROM ({_REMAINING_SQL}) WHERE word IN ({_DICTIONARY_SQL})"

UNKNOWN_WORDS_SQL = f"SELECT id, word FROM ({_REMAINING_SQL}) WHERE word NOT IN ({_DICTIONARY_SQL})"

DISTINCT_UNKNOWN_PAIRS_SQL = f"SELECT DISTINCT id, word FROM ({UNKNOWN_WORDS_SQL})"

COGROUP_WORDS_SQL = f"""
SELECT word, coalesce(t.ids, []::VARCHAR[]) AS ids, coalesce(d.copies, 0)::BIGINT AS dictionary_copies
FROM (SELECT word, list_sort(list(id)) AS ids FROM ({_REMAINING_SQL}) GROUP BY word) t
FULL OUTER JOIN (SELECT word, count(*) AS copies FROM word_lists WHERE list = '{DICTIONARY_LIST}' AND word <> '' GROUP BY word) d
USING (word)
"""

DESCRIPTION_INVERTED_INDEX_SQL = f"""
SELECT word, list_sort(list(DISTINCT id)) AS ids FROM ({_REMAINING_SQL}) GROUP BY word
"""

DESCRIPTION_TERM_FREQUENCY_SQL = f"""
SELECT word, count(*)::BIGINT AS n, count(DISTINCT id)::BIGINT AS postings FROM ({_REMAINING_SQL}) GROUP BY word
"""

DESCRIPTION_WORD_WEIGHTS_SQL = f"""
WITH p AS (SELECT word, id, count(*) AS n FROM ({_REMAINING_SQL}) GROUP BY word, id)
SELECT word, id, n::BIGINT AS n, n * ln((SELECT count(DISTINCT id) FROM p) / count(*) OVER (PARTITION BY word)) AS weight FROM p
"""

DUPLICATE_POSTINGS_SQL = """
SELECT list_sort(list(DISTINCT id)) AS ids, count(*)::BIGINT AS rows, length(description)::INTEGER AS length
FROM job_postings WHERE description IS NOT NULL AND description <> ''
GROUP BY description HAVING count(*) >= 2
"""


# ---------------------------------------------------------------------------------------------
# The stemmer in SQL, one common table expression per step, used to check the stemming jobs.
# A character is a vowel when it is a, e, i, o or u, or a y that is not first and whose previous
# character is none of those five; m(s) counts vowel-consonant transitions of that pattern.
# ---------------------------------------------------------------------------------------------

_VOWELS_SQL = "('a','e','i','o','u')"


def _char(s: str, i: str) -> str:
    return f"substr({s}, ({i})::INTEGER + 1, 1)"


def _pattern(s: str) -> str:
    return (
        f"array_to_string(list_transform(range(length({s})), lambda i: CASE WHEN {_char(s, 'i')} IN {_VOWELS_SQL} "
        f"OR ({_char(s, 'i')} = 'y' AND i > 0 AND {_char(s, 'i - 1')} NOT IN {_VOWELS_SQL}) THEN 'V' ELSE 'C' END), '')"
    )


def _measure(s: str) -> str:
    return f"len(regexp_extract_all({_pattern(s)}, 'VC'))"


def _has_vowel(s: str) -> str:
    return f"contains({_pattern(s)}, 'V')"


def _ends(s: str, suffix: str) -> str:
    return f"(length({s}) > {len(suffix)} AND ends_with({s}, '{suffix}'))"


def _drop(s: str, n: int) -> str:
    return f"left({s}, length({s}) - {n})"


def _cvc(s: str) -> str:
    return f"(length({s}) >= 3 AND ends_with({_pattern(s)}, 'CVC') AND right({s}, 1) NOT IN ('w','x','y') AND (length({s}) > 3 OR left({s}, 1) <> 'y'))"


def _rules(s: str, rules, min_measure: int) -> str:
    whens = " ".join(
        f"WHEN {_ends(s, suf)} AND {_measure(_drop(s, len(suf)))} > {min_measure} THEN {_drop(s, len(suf))} || '{rep}'"
        for suf, rep in rules
    )
    return f"CASE {whens} ELSE {s} END"


def stem_sql(source: str, word: str = "word") -> str:
    """Common table expressions stemming column ``word`` of relation ``source`` into ``stems``
    (``word``, ``stem``), written step by step in SQL."""
    prefix = " ".join(f"WHEN starts_with(c, '{p}') THEN substr(c, {len(p) + 1})" for p in PREFIXES)
    repair = (
        f"CASE WHEN length(r) = 1 THEN r WHEN {_ends('r', 'at')} OR {_ends('r', 'bl')} OR {_ends('r', 'iz')} THEN r || 'e' "
        f"WHEN right(r, 1) = substr(r, length(r) - 1, 1) AND right(r, 1) NOT IN ('l','s','z') THEN {_drop('r', 1)} "
        f"WHEN {_measure('r')} = 1 AND {_cvc('r')} THEN r || 'e' ELSE r END"
    )
    return f"""
s_clean AS (SELECT {word} AS word, regexp_replace(lower({word}), '[^\\p{{L}}\\p{{Nd}}]', '', 'g') AS c FROM {source}),
s_prefix AS (SELECT word, c, CASE WHEN length(c) <= 2 THEN c ELSE CASE {prefix} ELSE c END END AS p FROM s_clean),
s_1a AS (SELECT word, c, p, CASE WHEN ends_with(p, 's') THEN
           CASE WHEN {_ends('p', 'sses')} OR {_ends('p', 'ies')} THEN {_drop('p', 2)} WHEN length(p) = 1 THEN ''
                WHEN substr(p, length(p) - 1, 1) <> 's' THEN {_drop('p', 1)} ELSE p END ELSE p END AS a FROM s_prefix),
s_1b AS (SELECT *, CASE WHEN {_ends('a', 'eed')} THEN NULL
                        WHEN {_ends('a', 'ed')} AND {_has_vowel(_drop('a', 2))} THEN {_drop('a', 2)}
                        WHEN {_ends('a', 'ing')} AND {_has_vowel(_drop('a', 3))} THEN {_drop('a', 3)} END AS r FROM s_1a),
s_1r AS (SELECT *, CASE WHEN {_ends('a', 'eed')} THEN CASE WHEN {_measure(_drop('a', 3))} > 0 THEN {_drop('a', 1)} ELSE a END
                        WHEN r IS NOT NULL THEN {repair} ELSE a END AS b,
                   coalesce(length(r) = 1, false) AS early FROM s_1b),
s_1c AS (SELECT *, CASE WHEN NOT early AND {_ends('b', 'y')} AND {_has_vowel(_drop('b', 1))} THEN {_drop('b', 1)} || 'i' ELSE b END AS s1 FROM s_1r),
s_2 AS (SELECT *, {_rules('s1', STEP2_RULES, 0)} AS s2 FROM s_1c),
s_3 AS (SELECT *, {_rules('s2', STEP3_RULES, 0)} AS s3 FROM s_2),
s_4 AS (SELECT *, {_rules('s3', [(x, '') for x in STEP4_SUFFIXES], 1)} AS s4 FROM s_3),
s_5a AS (SELECT *, CASE WHEN right(s4, 1) = 'e' THEN
           CASE WHEN {_measure('s4')} > 1 THEN {_drop('s4', 1)} WHEN {_measure('s4')} = 1 AND NOT {_cvc(_drop('s4', 1))} THEN {_drop('s4', 1)} ELSE s4 END
           ELSE s4 END AS e5 FROM s_4),
stems AS (SELECT word, CASE WHEN word = '' OR word IS NULL THEN NULL
                            WHEN length(c) <= 2 OR p = '' THEN p
                            WHEN a = '' THEN a
                            WHEN length(e5) = 1 THEN e5
                            WHEN ends_with(e5, 'll') AND {_measure('e5')} > 1 THEN {_drop('e5', 1)} ELSE e5 END AS stem FROM s_5a)
"""


STEMMED_VOCABULARY_SQL = f"""
WITH vocab AS (SELECT word, count(*)::BIGINT AS n, count(DISTINCT id)::BIGINT AS postings FROM ({_REMAINING_SQL}) GROUP BY word),
{stem_sql("vocab")}
SELECT v.word, s.stem, v.n, v.postings FROM vocab v JOIN stems s USING (word)
"""
