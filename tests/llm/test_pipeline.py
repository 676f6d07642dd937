"""Stages of the document preparation on made-up texts."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from corpus_pipeline import STAGES, drop_contaminated, keep_good_text, keep_one_of_similar, pack, replace_private_data
from quarry.llm.storage import saved
from tests.llm.texts import COLUMNS, frame

OWN_NAMES = ("n_words", "kept", "clean_text", "_m", "n_entities", "_found", "component_id", "_row", "_kept", "key")


def prose(word: str, words: int = 30) -> str:
    return " ".join(f"{word}{i}" for i in range(words)) + "."


@pytest.fixture
def tables(spark, scratch):
    spark.createDataFrame([(1, prose("quiz")), (1, prose("exam")), (None, prose("test"))], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    return scratch


def test_stages_go_by_rows_not_ids(spark, tables):
    texts = [(None, "quiz"), (None, "sea"), (None, "sea"), (1, "hill"), (1, "hill"), (2, "quiz"), (2, "lake"), (9, "wood"), (4, "wood"), (None, "wood"), (7, "exam"), (8, "test")]
    docs = frame(spark, [(i, prose(word), None, None, None) for i, word in texts])
    for stage in (keep_good_text, keep_one_of_similar, drop_contaminated):
        docs = saved(stage(spark, docs, tables), "stage")
    left = {(r.doc_id, r.text[:3]) for r in docs.collect()}
    assert docs.count() == len(left) and left == {(None, "sea"), (1, "hil"), (2, "lak"), (4, "woo")}


def test_whole_run_on_odd_documents(spark, tables):
    # The names and the number are made up.
    rows = [
        (1, None),
        (2, ""),
        (3, f"{prose('good')}\nHome | About | Contact\nMr John Smith called +49 30 1234567 and Smith left."),
        (4, prose("same")),
        (5, prose("same")),
        (5, prose("same")),
        (6, prose("quiz")),
        (7, f"{prose('nul')[:-1]}\0.\n{prose('more')}"),
        (8, "\n".join(prose(f"long{i}x", 50) for i in range(1200))),
    ]
    docs = spark.createDataFrame([(i, text, "en", "web", -1) for i, text in rows], COLUMNS).withColumns({c: F.lit(f"own {c}") for c in OWN_NAMES})
    columns, texts = docs.columns, {}
    for stage in (keep_good_text, keep_one_of_similar, drop_contaminated, replace_private_data):
        docs = saved(stage(spark, docs, tables), "stage")
        texts[stage] = {r.doc_id: r.text for r in docs.collect()}
        assert all(r[f"{c}"] == f"own {c}" for r in docs.collect() for c in OWN_NAMES)
    assert docs.columns == columns
    assert set(texts[keep_good_text]) == {3, 4, 5, 6, 7, 8} and set(texts[keep_one_of_similar]) == {3, 4, 6, 7, 8}
    assert set(texts[drop_contaminated]) == set(texts[replace_private_data]) == {3, 4, 7, 8}
    assert texts[drop_contaminated][7] == rows[7][1] and texts[drop_contaminated][8] == rows[8][1]
    changed = texts[replace_private_data][3]
    assert "About" not in changed and "Smith" not in changed and "1234567" not in changed and changed.startswith(prose("good"))
    assert {i: t for i, t in texts[replace_private_data].items() if i != 3} == {i: t for i, t in texts[drop_contaminated].items() if i != 3}
    assert all(r.n_chars == len(r.text) for r in docs.collect())

    pieces = pack(spark, docs, tables).collect()
    assert {p.doc_id for p in pieces} == {3, 4, 7, 8} and max(p.piece for p in pieces if p.doc_id == 8) > 10
    ends: dict[int, int] = {}
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == ends.get(p.sequence_id, 0)
        ends[p.sequence_id] = p.offset + p.length
    assert max(ends.values()) <= 4096


@pytest.mark.parametrize("stage", [stage for _, stage in STAGES], ids=[name for name, _ in STAGES])
def test_stages_alone_take_empty_tables_and_repeated_rows(spark, tables, stage):
    rows = [(i, text, None, None, None) for i, text in ((1, None), (1, None), (2, ""), (3, prose("one")), (3, prose("one")))]
    assert stage(spark, frame(spark, []), tables).collect() == []
    found = sorted(r.doc_id for r in stage(spark, frame(spark, rows), tables).collect())
    expected = {keep_good_text: [3, 3], keep_one_of_similar: [1, 1, 2, 3]}
    assert found == expected.get(stage, [1, 1, 2, 3, 3])


def test_run_writes_every_stage(spark, tables):
    frame(spark, [(1, prose("sea"), None, None, None), (2, "short", None, None, None)]).write.parquet(f"{tables}/documents.parquet")
    assert [(r.doc_id, r.offset) for r in corpus_pipeline.run(spark, tables).collect()] == [(1, 0)]
