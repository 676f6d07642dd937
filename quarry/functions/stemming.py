"""Suffix-stripping stemmer used to clean job descriptions, and its vectorised Spark form.

A variant of Porter's 1980 suffix-stripping algorithm:

- A vowel is a, e, i, o or u, or a ``y`` that is not first and whose previous character is not
  one of those five. Digits and accented letters are consonants.
- m(s) counts vowel-to-consonant transitions.
- A suffix matches only a strictly longer word; the base is what precedes it.
- cvc(s): consonant, vowel, consonant at the end, the last not w, x or y. In a three-letter
  string an initial ``y`` counts as a vowel for this test.
- Steps 2-4 apply the first listed rule whose suffix and measure both pass; a rule whose measure
  fails lets later rules try.
- Before the suffix steps at most one prefix is removed, and an empty word is final.

Cleaning lowercases and keeps letters and digits only; a cleaned word of two characters or fewer
is final. An empty or null input gives null. Characters are Unicode code points.
"""

from __future__ import annotations

import re
import sys
import unicodedata
from collections.abc import Iterable

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Prefixes removed before suffix stripping, tried in this order; at most one is removed.
PREFIXES = ("kilo", "micro", "milli", "intra", "ultra", "mega", "nano", "pico", "pseudo")

# Step 2 rules (suffix, replacement), tried in this order.
STEP2_RULES = (
    ("ational", "ate"), ("tional", "tion"), ("enci", "ence"), ("anci", "ance"),
    ("izer", "ize"), ("iser", "ize"), ("abli", "able"), ("alli", "al"), ("entli", "ent"),
    ("eli", "e"), ("ousli", "ous"), ("ization", "ize"), ("isation", "ize"), ("ation", "ate"),
    ("ator", "ate"), ("alism", "al"), ("iveness", "ive"), ("fulness", "ful"),
    ("ousness", "ous"), ("aliti", "al"), ("iviti", "ive"), ("biliti", "ble"),
)

# Step 3 rules (suffix, replacement), tried in this order.
STEP3_RULES = (
    ("icate", "ic"), ("ative", ""), ("alize", "al"), ("alise", "al"), ("iciti", "ic"),
    ("ical", "ic"), ("ful", ""), ("ness", ""),
)

# Step 4 suffixes, removed when m(base) > 1, tried in this order.
STEP4_SUFFIXES = (
    "al", "ance", "ence", "er", "ic", "able", "ible", "ant", "ement", "ment", "ent", "sion",
    "tion", "ou", "ism", "ate", "iti", "ous", "ive", "ize", "ise",
)

_PREFIX = re.compile("^(" + "|".join(PREFIXES) + ")")
_KEEP_CATEGORIES = {"Lu", "Ll", "Lt", "Lm", "Lo", "Nd"}


_VOWEL_Y = re.compile("(?<=[^aeiou])y")
_CONSONANT = re.compile("[^aeiou]")
_PLURAL = re.compile("(?<=.ss)es$|(?<=.i)es$|(?<!s)s$")
_PAST_OR_ING = re.compile("(.+?)(eed|ed|ing)$")
_NEEDS_E = re.compile(".(at|bl|iz)$")
_DOUBLED = re.compile(r"([^lsz])\1$")


def shape(word: str) -> str:
    """The word with ``v`` for each vowel and ``c`` for each consonant."""
    return re.sub("[aeiou]", "v", _CONSONANT.sub("c", _VOWEL_Y.sub("i", word)))


def measure(word: str) -> int:
    """How often a consonant follows a vowel."""
    return shape(word).count("vc")


def _is_short(word: str) -> bool:
    """Whether the word ends in consonant, vowel, consonant as in ``hop``."""
    return shape(word).endswith("cvc") and not re.search("[wxy]$|^y..$", word)


def _inflection(word: str) -> str:
    """Removes plurals, ``-ed`` and ``-ing``, mends the base, and turns a final ``y`` into ``i``."""
    word = _PLURAL.sub("", word)
    if found := _PAST_OR_ING.match(word):
        base, ending = found.groups()
        if ending == "eed":
            word = base + "ee" if measure(base) else word
        elif "v" in shape(base):
            if _NEEDS_E.search(base) or measure(base) == 1 and _is_short(base):
                base += "e"
            word = _DOUBLED.sub(r"\1", base)
    return word[:-1] + "i" if word.endswith("y") and "v" in shape(word[:-1]) else word


class _Endings:
    """Replacements by ending; of several that apply, the one listed first wins."""

    def __init__(self, rules: Iterable[tuple[str, str]], above: int):
        self.rules = {ending: (place, new) for place, (ending, new) in enumerate(rules)}
        self.sizes = sorted({len(ending) for ending in self.rules})
        self.above = above

    def replace(self, word: str) -> str:
        """The word with its ending replaced if what precedes it measures more than ``above``."""
        form = shape(word)
        cuts = (len(word) - size for size in self.sizes if size < len(word))
        fitting = [(*self.rules[word[cut:]], cut) for cut in cuts if word[cut:] in self.rules and form[:cut].count("vc") > self.above]
        if not fitting:
            return word
        _, new, cut = min(fitting)
        return word[:cut] + new


_SUFFIX_STEPS = (_Endings(STEP2_RULES, 0), _Endings(STEP3_RULES, 0), _Endings([(ending, "") for ending in STEP4_SUFFIXES], 1))


def _final_letters(word: str) -> str:
    """Removes a silent ``e`` and one of two final ``l`` from words that stay long enough."""
    if word.endswith("e") and measure(word) > (1 if _is_short(word[:-1]) else 0):
        word = word[:-1]
    return word[:-1] if word.endswith("ll") and measure(word) > 1 else word


def clean_word(word: str) -> str:
    return "".join(ch for ch in word.lower() if unicodedata.category(ch) in _KEEP_CATEGORIES)


def stem(word: str | None) -> str | None:
    """Stem one word; null or empty input gives None."""
    if word is None or word == "":
        return None
    cleaned = clean_word(word)
    if len(cleaned) <= 2:
        return cleaned
    base = _inflection(_PREFIX.sub("", cleaned))
    for step in _SUFFIX_STEPS:
        base = step.replace(base)
    return _final_letters(base)


def _stem_series(words: pd.Series) -> pd.Series:
    # Each distinct word of the Arrow batch is stemmed once.
    mapping = {w: stem(w) for w in pd.unique(words.dropna())}
    return words.map(mapping)


# Ship this module's code with the function, so executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_stem_udf = F.pandas_udf(_stem_series, T.StringType())


def stem_column(word: Column | str) -> Column:
    """Spark column of stems; the only step of the jobs that runs Python code."""
    return _stem_udf(F.col(word) if isinstance(word, str) else word)
