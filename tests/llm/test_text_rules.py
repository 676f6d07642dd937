"""Line rules, surrogates and toxicity on made-up texts."""

from __future__ import annotations

import random
import re
import textwrap
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.llm.line_quality import clean_lines
from quarry.llm.surrogates import replace_entities
from quarry.llm.toxic_spans import LEVELS, chain_marginals, score_toxicity
from tests.llm.texts import frame, invented, table


def measures(text: str | None) -> tuple:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    runs = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    times = Counter(runs)
    repeated = {j for i, r in enumerate(runs) if times[r] > 1 for j in range(i, i + 5)}
    failed = len(words) < 10 or 100 * len(repeated) > 20 * len(words)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated), failed


def test_measures_match_counting(spark):
    odd = ["a b c d e a b c d e a b c", "x y z\nx y z\n\x0b\n x y z", "# $ %%\r\n<b>", "w " * 12 + "a b c d e f g h w w w w w"]
    rows = invented(seed=8) + [(1000 + i, t, None, None, None) for i, t in enumerate(odd)]
    found = clean_lines(frame(spark, rows)).collect()
    assert {r.doc_id: tuple(r)[1:7] for r in found} == {r[0]: measures(r[1]) for r in rows}
    assert not any(r.kept for r in found if r.base_failed)
    assert clean_lines(frame(spark, [])).collect() == []


def test_bad_lines_go_before_documents_do(spark):
    prose = "The river was high that spring, and nobody crossed it.\nWe waited for the ferry until noon."
    menu = "Home | News | Sport | Weather | Video | More"
    docs = table(spark, prose, f"{menu}\n{prose}\nAll rights reserved.", f"{menu}\n" * 2 + "BUY NOW AND SAVE A LOT OF MONEY TODAY!\nno end to this line\nOne good line is left.", None)
    found = {r.doc_id: r for r in clean_lines(docs).collect()}
    assert [found[i].kept for i in range(4)] == [True, True, False, False]
    assert found[0].clean_text == found[1].clean_text == prose and found[2].clean_text == "One good line is left."


def test_wrapped_lines_and_other_scripts_stay(spark):
    prose = "The river was high that spring, and nobody in the village dared to cross it before the old ferry of Martin Hill came back from the town on the other side, where it had been repaired by John and two of his many brothers."
    wrapped = textwrap.fill(prose, 50)
    hindi, arabic = "यह एक अच्छा दिन है और हम सब नदी के पास गए।", "هل ذهبت اليوم إلى النهر مع كل إخوتك في الصباح الباكر؟"
    docs = table(spark, wrapped, f"Contents of this page\n\n{wrapped}\n\nnext page", hindi, arabic)
    found = {r.doc_id: r for r in clean_lines(docs).collect()}
    assert [found[i].clean_text for i in range(4)] == [wrapped, wrapped, hindi, arabic] and all(r.kept for r in found.values())


def swapped(spark, *texts: str | None, key: str = "k") -> list[str | None]:
    return [r.text for r in sorted(replace_entities(table(spark, *texts), key).collect())]


def test_surrogates_keep_format_and_identity(spark):
    # All persons, addresses, numbers and secrets here are made up for the test.
    text = (
        "Mr. Ivan Smith wrote to jo.smith@mail.example.com, JO.SMITH@MAIL.EXAMPLE.COM and al@b.example. Mrs Smith "
        "called +1 (212) 555-0143 from 10.20.30.40, card 4111 1111 1111 1111 or 4111111111111111, not 4111111111111112. "
        f"token = \"{'0a1b' * 10}\" г-жа Мария Иванова, господин Иванова."
    )
    new, again, other = swapped(spark, text, text, None)
    assert new == again and other is None and new != text
    men, women = re.search(r"Mr\. (\w+) (\w+)", new), re.search(r"Mrs (\w+)", new)
    assert men[2] == women[1] != "Smith" and men[2].isascii()
    first, second, third = re.findall(r"[\w.]+@[\w.]+\w", new)
    assert second == first.upper() and third != first and "example.com" not in new
    assert re.search(r"\+1 \(\d{3}\) 555-\d{4} ", new) and "212) 555-0143" not in new
    assert all(int(x) < 256 for x in re.search(r"from (\d+)\.(\d+)\.(\d+)\.(\d+),", new).groups()) and "10.20.30.40" not in new
    spaced, plain = re.search(r"card (\d{4} \d{4} \d{4} \d{4}) or (\d{16}), not 4111111111111112\.", new).groups()
    assert spaced.replace(" ", "") == plain != "4111111111111111"
    assert re.search(r'token = "[0-9a-f]{40}"', new) and "0a1b0a1b" not in new
    assert len(set(re.findall(r"(\w+)[,.]", new[new.index("г-жа") :]))) == 1 and "Иванова" not in new
    assert swapped(spark, text, key="other") != [new]


def test_card_numbers_beside_other_numbers(spark):
    # Card numbers, addresses and secrets made up for the test.
    card, spaced = "4111111111111111", "4111 1111 1111 1111"
    texts = [f"{card} 12/27", f"{spaced} 123", f"2024 {spaced}", f"{card}-2027", f"{card} {spaced} 5", f"{card} 10.20.30.40", f"{card} {'0a1b' * 10}", f"{card} 12jo@b.example", "4111111111111112 123"]
    rows = sorted(replace_entities(table(spark, *texts), "k").collect())
    new, counts = [r.text for r in rows], [r.n_entities for r in rows]
    own = new[0].split()[0]
    split = " ".join(own[i : i + 4] for i in range(0, 16, 4))
    assert own != card and len(own) == 16
    assert new[:5] == [f"{own} 12/27", f"{split} 123", f"2024 {split}", f"{own}-2027", f"{own} {split} 5"]
    assert all(t.startswith(own) for t in new[5:8]) and not re.search(r"10\.20\.30|0a1b0a1b|12jo@", " ".join(new))
    assert new[8] == texts[8] and counts == [1, 1, 1, 1, 2, 2, 2, 2, 0]


def test_surrogates_never_merge_values(spark):
    # Made-up phone numbers and addresses.
    phones = [f"+1 (20{i % 10}) 555-{i:04d}" for i in range(600)]
    hosts = [f"10.0.{i // 200}.{i % 200}" for i in range(600)]
    new = swapped(spark, "\n".join(phones), "\n".join(hosts), "plain text 12 with. odd  spaces \n", "")
    assert len(set(new[0].split("\n"))) == len(set(new[1].split("\n"))) == 600
    assert new[2:] == ["plain text 12 with. odd  spaces \n", ""]
    assert replace_entities(frame(spark, []), "k").collect() == []


def test_surrogates_for_very_many_family_names(spark):
    # Made-up names, one for each number.
    name = F.initcap(F.translate(F.lpad(F.col("id").cast("string"), 6, "0"), "0123456789", "abcdefghij"))
    docs = spark.range(300_000).select(F.col("id").alias("doc_id"), F.concat(F.lit("Mr "), name).alias("text"))
    assert replace_entities(docs, "k").agg(F.count_distinct("text")).first()[0] == 300_000


def test_surrogates_keep_given_names_apart(spark):
    # Made-up persons of one family.
    given = ["".join(x).capitalize() for x in zip("abcdefghijklmnopqrst", "oeiuaoeiuaoeiuaoeiua", "nrslmnrslmnrslmnrslm")]
    new = swapped(spark, "\n".join(f"Mr {x} Smith" for x in given))[0].split("\n")
    assert len(set(new)) == len(given) and len({x.split()[-1] for x in new}) == 1


def test_surrogates_replace_whole_names(spark):
    # Made-up persons.
    names = ["Mr McDonald", "Frau Müller-Schmidt", "Mr O'Brien", "Mr D’Arcy Smith", "Herr Dr. Karl von der Heide", "Mr J. R. Smith", "Mr Lee Ann Jo Smith", "Mr SMITH"]
    new = swapped(spark, *(f"{x}'s house, said {x}." for x in names))
    for old, text in zip(names, new):
        first, second = re.fullmatch(r"(.+)'s house, said (.+)\.", text).groups()
        assert first == second and not set(re.findall(r"\w{3,}", old)[1:]) & set(re.findall(r"\w+", text)) - {"von", "der"}
        assert len(first.split()) == len(old.split())
    family = [x.split("'s house")[0].split()[-1] for x in new]
    assert family[3] == family[5] == family[6] == family[7].capitalize() and family[7].isupper()
    assert re.match(r"Herr Dr\. \w+ von der \w+'s", new[4])


def test_chain_marginals_match_all_labellings():
    rng = np.random.default_rng(4)
    weights = rng.normal(size=LEVELS + 5)
    level = rng.integers(0, LEVELS + 1, (3, 5))
    sizes = np.array([5, 3, 1])
    norm, toxic, moves = chain_marginals(weights, level, np.arange(5) < sizes[:, None])
    start, into, out_of, stay = weights[LEVELS + 1 :]
    for own, n, got, chance, moved in zip(level, sizes, norm, toxic, moves.transpose(1, 0, 2)):
        total, marks, steps = 0.0, np.zeros(n), np.zeros(3)
        for code in range(2**n):
            y = [code >> i & 1 for i in range(n)]
            pairs = list(zip(y, y[1:]))
            kinds = np.array([pairs.count(p) for p in ((0, 1), (1, 0), (1, 1))])
            p = np.exp(sum(weights[own[i]] for i in range(n) if y[i]) + start * y[0] + kinds @ [into, out_of, stay])
            total, marks, steps = total + p, marks + p * np.array(y), steps + p * kinds
        assert np.allclose([got, *chance[:n], *moved.sum(1)], [np.log(total), *marks / total, *steps / total])


@pytest.mark.parametrize("labelled", [True, False])
def test_toxicity_of_held_out_texts(spark, labelled):
    # Random syllables; "grobian" and words in "schuf" stand in for insults.
    rng = random.Random(7)
    word = lambda: "".join(rng.choices(["ba", "do", "ki", "mu", "re", "sa", "to"], k=rng.randint(1, 4)))
    rows, toxic = [], {}
    for i in range(1200):
        words = [word() for _ in range(rng.randint(12, 80))]
        toxic[i] = int(rng.random() < 0.25)
        for _ in range(3 * toxic[i]):
            words.insert(rng.randrange(len(words)), rng.choice(["Grobian", "schuf" + word()]))
        rows.append((i, " ".join(words) + ".", None, None, None))
    rows += [(5000, None, None, None, None), (5001, "", None, None, None)]
    labels = spark.createDataFrame([(i, t) for i, t in toxic.items() if i % 2 and labelled] + [(None, None)], "doc_id long, toxic int")
    found = {r.doc_id: r for r in score_toxicity(frame(spark, rows), labels).collect()}
    assert len(found) == len(rows) and all(0 <= r.score <= 1 for r in found.values())
    if labelled:
        assert np.mean([(found[i].score >= 0.7) == toxic[i] for i in toxic if i % 2 == 0]) > 0.95
        spans = [(rows[i][1].encode()[s.start : s.end].decode()) for i in toxic for s in found[i].spans]
        assert spans and np.mean([s.lower().startswith(("grobian", "schuf")) for s in spans]) > 0.95
        assert max(found[5000].score, found[5001].score) < 0.5


def test_phone_numbers_and_later_mentions(spark):
    # All numbers and people are made up.
    texts = [
        "Call +49 30 1234567, +44 20 7946 0958, +33 1 42 68 53 00, (212) 555-0143, 01 42 68 53 00 or 030/1234567. SSN 078-05-1120.",
        "Mr John Smith left. John Smith came back; Smith said no. Smithers and Johnson's stay, Smith's goes.",
        "John Smith without a title. On 01-02-2020 at 12:30 we had 1,234,567 or 0.123 456 789 of 10.11.2012.",
    ]
    phones, names, clean = (r.text for r in replace_entities(table(spark, *texts), "key").orderBy("doc_id").collect())
    shape = lambda text: re.sub(r"\d", "0", text)
    assert shape(phones) == shape(texts[0]) and clean == texts[2]
    old, new = (re.findall(r"[+(\d][\d /()-]+\d", text) for text in (texts[0], phones))
    assert len(old) == 7 and not set(old) & set(new) and new[2][-11:] == new[4][-11:]
    given, family = re.match(r"Mr (\w+) (\w+) left", names).groups()
    assert names == texts[1].replace("John Smith", f"{given} {family}").replace("Smith said", f"{family} said").replace("Smith's", f"{family}'s")


def test_lines_around_nul_stay(spark):
    text = "One line\0 with a NUL, and it ends here.\nA sentence that runs on\0\0 into\nthe next line.\nNo end\0"
    (row,) = clean_lines(table(spark, text), least_words=1).collect()
    assert row.clean_text == text.removesuffix("\nNo end\0")
