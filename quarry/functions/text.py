"""Tokenisers, bucket and key builders, and number tests, as Spark column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A whitespace token is a run of anything but space, tab, LF, CR and form feed. A vertical tab
# is not a delimiter, which is why this is not written as \S+.
WHITESPACE_TOKEN = r"[^ \t\n\r\f]+"

# A word token is a run of anything but space, double quote, comma, parentheses, asterisk, LF and
# CR; other punctuation, tabs and '#' stay inside tokens.
WORD_TOKEN = r'[^ ",()*\n\r]+'

# A decimal number: optional sign, digits with an optional fraction (or a bare fraction), an
# optional exponent; or the text NaN.
DECIMAL_NUMBER = r"^([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN)\z"

# The substrings tagged in n-gram text.
NGRAM_PATTERNS = ("nu", "die", "kla")

# Alphabet buckets by lowercased initial: a-e, f-j, k-o, p-t, u-z; anything else goes to bucket 0.
ALPHA_BUCKETS = (("a", "e", 0), ("f", "j", 1), ("k", "o", 2), ("p", "t", 3), ("u", "z", 4))


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def whitespace_tokens(text: Column | str) -> Column:
    """Array of whitespace tokens, case and punctuation kept; empty for blank or null text."""
    return F.regexp_extract_all(F.coalesce(_col(text), F.lit("")), F.lit(WHITESPACE_TOKEN), 0)


def word_tokens(text: Column | str) -> Column:
    """Array of lowercased word tokens (Unicode lowercasing); empty for null text.

    Lowercasing the whole text first is the same as lowercasing each token, since no delimiter
    has a case form, and keeps the expression inside generated code.
    """
    return F.regexp_extract_all(F.lower(F.coalesce(_col(text), F.lit(""))), F.lit(WORD_TOKEN), 0)


def adjacent_pairs(tokens: Column | str) -> Column:
    """Array of (first, second) structs for consecutive elements; empty below two elements."""
    t = _col(tokens)
    n = F.size(t)
    return F.when(
        n >= 2,
        F.arrays_zip(F.slice(t, 1, n - 1).alias("first"), F.slice(t, 2, n - 1).alias("second")),
    ).otherwise(F.array().cast("array<struct<first:string,second:string>>"))


def is_decimal(text: Column | str) -> Column:
    """True when the text is a decimal number or NaN, false otherwise (also for null)."""
    return F.coalesce(_col(text).rlike(DECIMAL_NUMBER), F.lit(False))


def to_double(text: Column | str) -> Column:
    """The decimal value of a text that passes ``is_decimal``, else null."""
    c = _col(text)
    return F.when(is_decimal(c), c.try_cast("double"))


def alpha_bucket(key: Column | str) -> Column:
    """Bucket 0-4 from the lowercased first character of ``key``; anything else is 0."""
    initial = F.substring(F.lower(F.substring(_col(key), 1, 1)), 1, 1)
    expr = F.lit(0)
    for lo, hi, bucket in reversed(ALPHA_BUCKETS):
        expr = F.when(initial.between(lo, hi), F.lit(bucket)).otherwise(expr)
    return expr


def prefix_key(*cols: Column | str) -> Column:
    """Concatenation of the first character of each column: '12.0' gives '1', '-1.0' gives '-'."""
    return F.concat(*[F.substring(_col(c), 1, 1) for c in cols])


def matching_patterns(text: Column | str, patterns=NGRAM_PATTERNS) -> Column:
    """The patterns found in the lowercased text, each at most once, in the given order.

    The patterns are known when the plan is built, so each is one ``contains`` test in generated
    code rather than a lambda over an array.
    """
    lowered = F.lower(_col(text))
    return F.array_compact(F.array(*[F.when(F.contains(lowered, F.lit(p)), F.lit(p)) for p in patterns]))
