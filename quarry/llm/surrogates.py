"""Replacement of personal data by keyed surrogates, in column expressions only.

The same value always gets the same surrogate under one key, so texts still tell who is who, and
different values get different ones. Numbers are permuted digit group by digit group: a keyed
Feistel network maps all numbers of one format onto themselves without collisions. E-mail
addresses, secrets and names get surrogates from a keyed digest; all distinct values are checked
for collisions first, and the digest is drawn anew until there is none.
"""

from __future__ import annotations

import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.sources.tables import read_table

EMAIL = r"(?<![\w.%+-])[\w.%+-]++@(?:[A-Za-z0-9-]+\.)+[A-Za-z]{2,}"
#: With a country code: ten digits as 3-3-4, or 8 to 15 digits in all.
ABROAD = r"\+(?:\d{1,3}[ .-]?\(?\d{3}\)?[ .-]?\d{3}[ .-]?\d{4}|[1-9](?:[ ().-]{0,2}\d){7,14})(?!\d)"
#: Without one: (212) 555-0143, 212-555-0143, 01 42 68 53 00, 020 7946 0958 and 030/1234567.
AT_HOME = (
    r"(?:\(\d{3}\) ?\d{3}[ .-]\d{4}|\d{3}(?:-\d{3}-|\.\d{3}\.)\d{4}|0\d(?: \d\d){4}|0\d(?:\.\d\d){4}"
    r"|0\d{2,4} \d{3,4} \d{3,4}|\(?0\d{2,4}\)?[ /-]\d{5,8})(?![\d-]|[.,]\d)"
)
PHONE = rf"(?:(?<![\d+]){ABROAD}|(?<![\d.,/+-]){AT_HOME})"
#: Social security numbers.
INSURED = r"(?<![\d.-])(?!000|666|9)\d{3}-\d{2}-\d{4}(?![\d-])"
ADDRESS = r"(?<![\d.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?!\d|\.\d)"
SECRET = r"(?<![A-Za-z0-9])[0-9A-Fa-f]{32,64}(?![A-Za-z0-9])"
#: A whole run of digit groups, as other numbers may stand right before or after a card number.
CARD = rf"(?<![\d.-])(?=[2-6]\d{{3}})(?!{SECRET}|{EMAIL})\d{{4}}(?:(?:[ -](?!{ADDRESS}|{SECRET}|{EMAIL}))?\d){{9,}}+"
MEN, WOMEN = r"Mr|Herr|Monsieur|Señor|господин|г-н", r"Mrs|Ms|Miss|Frau|Madame|Mme|Señora|госпожа|г-жа"
#: Words within names that tell nothing about a person and stay.
KEPT = r"(?:Dr|Prof)\.?|van|von|vom|zu|zur|de|del|della|der|den|di|da|dos|du|la|le|ter|ten|bin|ibn|al|el"
#: Letters of any case with hyphens and apostrophes, but without a possessive ending; or initials.
WORD = r"(?:(?:\p{Lu}\.)++(?= \p{L})|\p{Lu}[\p{L}\p{M}]*+(?:['’-](?!s(?!\p{L}))[\p{L}\p{M}]++)*+)"
NAME = rf"(?<![\p{{L}}-])(?:{MEN}|{WOMEN})\.?(?: (?:(?:{KEPT}) )*{WORD}){{1,4}}"
#: The first alternative only looks at digits, plus signs and brackets, so most characters are passed at once.
ENTITY = rf"(?=[+(\d])(?:{PHONE}|{INSURED}|{ADDRESS}|{CARD})|(?<![\p{{L}}\d_])(?:{SECRET}|{NAME}|{EMAIL})"

#: Given names by script and gender; the rest of a name is built from syllables of the same script.
GIVEN = {
    ("latin", "m"): "Adam Bruno Carl David Emil Felix Georg Hugo Ivan Jonas Karl Leo Martin Noah Oscar Paul",
    ("latin", "f"): "Anna Berta Clara Diana Emma Flora Greta Helena Ida Julia Klara Lena Maria Nora Olga Paula",
    ("cyrillic", "m"): "Адам Борис Виктор Глеб Денис Егор Захар Иван Кирилл Лев Максим Никита Олег Павел Роман Семён",
    ("cyrillic", "f"): "Анна Белла Вера Галина Дарья Ева Жанна Зоя Ирина Клара Лидия Мария Нина Ольга Полина Рита",
}
#: Consonants and vowels for the 16 hexadecimal digits.
LETTERS = {"latin": ("bdfghklmnprstvwz", "aeiouaeiouaeioua"), "cyrillic": ("бвгджзклмнпрстфх", "аеиоуаеиоуаеиоуа")}


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, r"\D", "")


def _keyed(key: str, *parts: Column | str) -> Column:
    """Hexadecimal digest of the key and parts."""
    return F.sha2(F.concat_ws("\x1f", F.lit(key), *(F.lit(p) if isinstance(p, str) else p for p in parts)).cast("binary"), 256)


def _number(key: str, *parts: Column | str) -> Column:
    """A keyed number below 2 ** 56."""
    return F.conv(F.substring(_keyed(key, *parts), 1, 14), 16, 10).cast("long")


def _feistel(key: str, left: Column, right: Column, left_size: Column, right_size: Column) -> tuple[Column, Column]:
    """Permutes all pairs with ``left < left_size`` and ``right < right_size`` by four keyed steps."""
    for step in ("1", "2"):
        left = (left + _number(key, step, "left", right.cast("string"))) % left_size
        right = (right + _number(key, step, "right", left.cast("string"))) % right_size
    return left, right


def _permuted(key: str, digits: Column) -> Column:
    """Another string of as many digits (2 to 36); no two strings become the same."""
    half = F.floor(F.char_length(digits) / 2).cast("int")
    rest = F.char_length(digits) - half
    a, b = F.substring(digits, F.lit(1), half).cast("long"), F.substring(digits, half + 1, rest).cast("long")
    a, b = _feistel(f"{key}/digits", a, b, F.pow(F.lit(10), half).cast("long"), F.pow(F.lit(10), rest).cast("long"))
    return F.concat(F.lpad(a.cast("string"), half, "0"), F.lpad(b.cast("string"), rest, "0"))


def _refilled(shape: Column, digits: Column) -> Column:
    """``shape`` with its digits replaced, in order, by ``digits``."""
    letters = F.transform(F.split(shape, ""), lambda c, i: F.when(c.rlike(r"\d"), F.substring(digits, F.char_length(_digits(F.substring(shape, F.lit(1), i + 1))), F.lit(1))).otherwise(c))
    return F.array_join(letters, "")


def _phone(key: str, value: Column) -> Column:
    """Keeps the format and the country code.

    Of numbers written 3-3-4 it keeps the exchange and permutes area code and line number together, alike
    with and without a country code. Of others it permutes the last seven digits.
    """
    digits = _digits(value)
    n = F.char_length(digits)
    last = F.concat(F.substring(digits, F.lit(1), n - 7), _permuted(f"{key}/line", F.substring(digits, n - 6, F.lit(7))))
    moved = _permuted(key, F.concat(F.substring(digits, n - 9, F.lit(3)), F.substring(digits, n - 3, F.lit(4))))
    whole = F.concat(F.substring(digits, F.lit(1), n - 10), F.substring(moved, 1, 3), F.substring(digits, n - 6, F.lit(3)), F.substring(moved, 4, 4))
    return _refilled(value, F.when(value.rlike(r"^(?:\+\d{1,3}[ .-]?)?\(?\d{3}\)?[ .-]?\d{3}[ .-]?\d{4}$"), whole).otherwise(last))


def _address(key: str, value: Column) -> Column:
    octet = lambda i: F.get(F.split(value, r"\."), F.lit(i)).cast("long")
    a, b = _feistel(f"{key}/address", octet(0) * 256 + octet(1), octet(2) * 256 + octet(3), F.lit(65536), F.lit(65536))
    parts = (F.floor(a / 256), a % 256, F.floor(b / 256), b % 256)
    return F.concat_ws(".", *(p.cast("long").cast("string") for p in parts))


def _is_card(value: Column) -> Column:
    return value.rlike(r"^[ -]?[2-6]\d{3}(?:[ -]?\d){9,15}$") & F.call_function("luhn_check", _digits(value))


def _values(found: Column) -> Column:
    """``found`` as an array; a run of digit groups is cut into its card numbers and the groups between.

    From left to right, the longest row of whole groups with a right checksum is a card number.
    """
    groups = lambda x: F.split(x, "(?=[ -])")

    def cut(parts: Column) -> Column:
        def step(done: Column, i: Column) -> Column:
            rows = F.transform(F.sequence(F.lit(1), F.lit(16)), lambda n: F.array_join(F.slice(parts, i + 1, n), ""))
            # Each row starts with the shorter ones, so the greatest is the longest.
            value = F.coalesce(F.array_max(F.filter(rows, _is_card)), F.get(parts, i))
            added = F.transform(F.array(value), lambda v: F.struct(F.concat(done["values"], F.array(v)).alias("values"), (i + F.size(groups(v))).alias("next")))
            return F.when(i < done["next"], done).otherwise(F.get(added, F.lit(0)))

        start = F.struct(F.array().cast("array<string>").alias("values"), F.lit(0).alias("next"))
        return F.aggregate(F.sequence(F.lit(0), F.size(parts) - 1), start, step, lambda done: done["values"])

    several = found.rlike(r"^\d+[ -][\d -]+$") & ~found.rlike(rf"^(?:{AT_HOME}|{INSURED})$") & ~_is_card(found)
    return F.when(several, F.get(F.transform(F.array(groups(found)), cut), F.lit(0))).otherwise(F.array(found))


def _card(key: str, value: Column) -> Column:
    """Keeps the first digit and the format; the last digit makes the checksum right."""
    digits = _digits(value)
    body = F.concat(F.substring(digits, 1, 1), _permuted(key, F.substring(digits, F.lit(2), F.char_length(digits) - 2)))
    numbers = F.transform(F.sequence(F.lit(0), F.lit(9)), lambda d: F.concat(body, d.cast("string")))
    number = F.get(F.filter(numbers, lambda x: F.call_function("luhn_check", x)), F.lit(0))
    return F.when(_is_card(value), F.when(digits == value, number).otherwise(_refilled(value, number))).otherwise(value)


def _cased(surrogate: Column, value: Column) -> Column:
    return F.when(F.upper(value) == value, F.upper(surrogate)).otherwise(surrogate)


def _email(key: str, value: Column) -> Column:
    digest = _keyed(key, "email", F.lower(value))
    letters = F.translate(F.substring(digest, 1, 18), "0123456789abcdef", "bcdfghjklmnprstv")
    return _cased(F.concat(letters, F.lit("."), F.lpad((_number(key, "tag", F.lower(value)) % 100).cast("string"), 2, "0"), F.lit("@mail.example.org")), value)


def _secret(key: str, value: Column) -> Column:
    return _cased(F.substring(_keyed(key, "secret", F.lower(value)), F.lit(1), F.char_length(value)), value)


def _chosen(words: str, number: Column) -> Column:
    return F.get(F.array(*(F.lit(w) for w in words.split())), (number % len(words.split())).cast("int"))


def _syllables(key: str, role: str | Column, word: Column) -> Column:
    """Ten keyed syllables in the script of ``word``; they have room for hundreds of millions of names."""
    digest = _keyed(key, role, F.lower(word))

    def spelled(script: str) -> Column:
        letters = (F.split(F.translate(F.substring(digest, at, 10), "0123456789abcdef", x), "") for at, x in zip((1, 11), LETTERS[script]))
        return F.array_join(F.zip_with(*letters, lambda a, b: F.concat(a, b)), "")

    return F.when(word.rlike(r"\p{IsCyrillic}"), spelled("cyrillic")).otherwise(spelled("latin"))


def _name_words(value: Column) -> Column:
    return F.split(F.regexp_replace(value, rf"^(?:{MEN}|{WOMEN})\.? ", ""), " ")


def _cased_name(surrogate: Column, word: Column) -> Column:
    return F.when(word.rlike(r"^\P{Ll}*\p{Lu}\p{Lu}\P{Ll}*$"), F.upper(surrogate)).otherwise(surrogate)


def _name(key: str, value: Column) -> Column:
    """Keeps the title; each name has one surrogate whatever title or other names stand beside it."""
    title = F.regexp_extract(value, rf"^(?:{MEN}|{WOMEN})\.?(?= )", 0)
    words = _name_words(value)

    def given(word: Column) -> Column:
        first = lambda script: F.when(title.rlike(rf"^(?:{MEN})\.?$"), _chosen(GIVEN[script, "m"], _number(key, "first", F.lower(word)))).otherwise(_chosen(GIVEN[script, "f"], _number(key, "first", F.lower(word))))
        return F.concat(F.when(word.rlike(r"\p{IsCyrillic}"), first("cyrillic")).otherwise(first("latin")), _syllables(key, "given", word))

    new = F.transform(words, lambda w, i: F.when(w.rlike(rf"^(?:{KEPT})$"), w).otherwise(_cased_name(F.when(i == F.size(words) - 1, F.initcap(_syllables(key, "family", w))).otherwise(given(w)), w)))
    return F.concat_ws(" ", title, new)


def surrogate(key: str, value: Column, draw: int = 0) -> Column:
    """The replacement of one detected value; numbers that only look like cards stay as they are."""
    drawn = f"{key}/{draw}"
    return (
        F.when(value.contains("@"), _email(drawn, value))
        .when(value.startswith("+") | value.rlike(rf"^{AT_HOME}$"), _phone(key, value))
        .when(value.rlike(rf"^{INSURED}$"), _refilled(value, _permuted(f"{key}/insured", _digits(value))))
        .when(value.rlike(rf"^{ADDRESS}$"), _address(key, value))
        .when(value.rlike(r"^[0-9A-Fa-f]{32,64}$"), _secret(drawn, value))
        .when(value.rlike(r"^[ -]?\d"), _card(key, value))
        .otherwise(_name(drawn, value))
    )


def _free_draw(docs: DataFrame, key: str, most: int = 8) -> int:
    """The first draw under which no two e-mail addresses, secrets, given or family names share a surrogate."""
    found = docs.select(F.explode(F.regexp_extract_all("text", F.lit("|".join((EMAIL, SECRET, NAME))), F.lit(0))).alias("value"))
    part = lambda role, value: F.struct(role.alias("role"), F.lower(value).alias("value"))
    words = _name_words(F.col("value"))
    names = F.transform(words, lambda w, i: part(F.when(i == F.size(words) - 1, "family").otherwise("given"), w))
    values = found.select(F.inline(F.when(F.col("value").contains(" "), names).otherwise(F.array(part(F.lit("whole"), F.col("value")))))).distinct()
    role, value = F.col("role"), F.col("value")
    for draw in range(most):
        drawn = f"{key}/{draw}"
        new = F.when(role != "whole", _syllables(drawn, role, value)).when(value.contains("@"), _email(drawn, value)).otherwise(_secret(drawn, value))
        if values.groupBy("role", new).agg(F.count(F.lit(1)).alias("n")).where("n > 1").isEmpty():
            return draw
    raise ValueError(f"{most} draws all gave two values the same surrogate")


def _names(old: Column, new: Column) -> Column:
    """The words of all titled names in ``old``, each with its surrogate, from the same places in ``new``."""
    pairs = lambda a, b: F.struct(a.alias("old"), b.alias("new"))
    titled = F.filter(F.zip_with(old, new, pairs), lambda x: x["old"].rlike(rf"^(?:{MEN}|{WOMEN})\.? "))
    words = F.flatten(F.transform(titled, lambda x: F.zip_with(_name_words(x["old"]), _name_words(x["new"]), pairs)))
    # Of several that start alike the longest comes first.
    return F.sort_array(F.array_distinct(F.filter(words, lambda x: (x["old"] != x["new"]) & x["old"].rlike(r"^[^.]{2,}$"))), asc=False)


def surrogate_key(spark: SparkSession) -> str:
    """The secret in the setting ``spark.quarry.surrogateKey``; without one, a new secret for each run.

    Whoever has the key can turn the surrogates of numbers back.
    """
    return spark.conf.get("spark.quarry.surrogateKey", None) or secrets.token_hex(16)


def replace_entities(docs: DataFrame, key: str, carried: tuple[str, ...] = ()) -> DataFrame:
    """``doc_id``, ``carried`` columns, the ``text`` with surrogates, and ``n_entities``, how many values were replaced.

    Found are e-mail addresses, phone numbers, social security numbers, IPv4 addresses, card numbers with a
    right checksum, hexadecimal secrets, and names after a title with all other mentions of these names
    in the same text. Bank accounts (IBAN) and IPv6 addresses are not looked for. All other text stays as
    it is, to the byte. Null texts stay null and hold nothing. Repeated rows are replaced alike.
    """
    draw = _free_draw(docs, key)
    found = F.regexp_extract_all("text", F.lit(ENTITY), F.lit(0))
    rows = docs.select("doc_id", *carried, "text", F.when(F.col("text").rlike(ENTITY), F.struct(found.alias("old"), F.split("text", ENTITY, -1).alias("between"))).alias("_found"))
    rows = rows.withColumn("_old", F.transform("_found.old", _values))
    rows = rows.withColumn("_new", F.transform("_old", lambda values: F.transform(values, lambda v: surrogate(key, v, draw))))
    rows = rows.withColumn("_names", _names(F.flatten("_old"), F.flatten("_new")))
    again = F.concat(F.lit(r"(?<![\p{L}\p{M}])(?:"), F.array_join("_names.old", "|"), F.lit(r")(?![\p{L}\p{M}])"))
    rows = rows.withColumn("_again", F.when(F.size("_names") > 0, again))
    known = lambda word: F.get(F.filter("_names", lambda x: x["old"] == word), F.lit(0))["new"]
    mentions = lambda part: F.transform(F.regexp_extract_all(part, F.col("_again"), F.lit(0)), known)
    renamed = lambda part: F.array_join(F.flatten(F.zip_with(F.split(part, F.col("_again"), -1), mentions(part), lambda a, b: F.array(a, F.coalesce(b, F.lit(""))))), "")
    between = F.when(F.col("_again").isNull(), F.col("_found.between")).otherwise(F.transform("_found.between", renamed))
    repeated = F.when(F.col("_again").isNull(), 0).otherwise(F.aggregate("_found.between", F.lit(0), lambda n, part: n + F.regexp_count(part, F.col("_again"))))
    whole = F.array_join(F.flatten(F.zip_with(between, "_new", lambda a, b: F.concat(F.array(a), F.coalesce(b, F.array(F.lit("")))))), "")
    changed = F.size(F.filter(F.zip_with(F.flatten("_old"), F.flatten("_new"), lambda a, b: a != b), lambda x: x))
    return rows.select("doc_id", *carried, F.when(F.col("_found").isNull(), F.col("text")).otherwise(whole).alias("text"), F.when(F.col("_found").isNull(), 0).otherwise(changed + repeated).cast("long").alias("n_entities"))


def private_surrogates(spark: SparkSession, tables: str) -> DataFrame:
    """Every document with its personal data replaced."""
    return replace_entities(read_table(spark, tables, "documents"), surrogate_key(spark))
