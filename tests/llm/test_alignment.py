"""Token alignment against a plain version that looks at every pair of tokens."""

from __future__ import annotations

from collections import Counter

import pytest
import sentencepiece
from tokenizers import Tokenizer

from quarry.llm.alignment import align_tokenizers, byte_level_tokens, piece_tokens, tokenizer_alignment
from quarry.llm.tokenizing import tokenizer_file
from tests.llm.texts import frame, invented, table

FILES = ("byte_bpe_50k.json", "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def tokenizers():
    paths = [tokenizer_file(name) for name in FILES]
    words, pieces = Tokenizer.from_file(paths[0]), sentencepiece.SentencePieceProcessor(model_file=paths[1])
    words.encode_special_tokens = True
    with open(paths[0], "rb") as file:
        return words, pieces, byte_level_tokens(file.read()).to_pylist(), piece_tokens(pieces).to_pylist()


def spans(ids: list[int], vocabulary: list[bytes]) -> list[tuple[int, int, int]]:
    out, at = [], 0
    for i in ids:
        out.append((i, at, at + len(vocabulary[i])))
        at += len(vocabulary[i])
    return out


def aligned(text: str | None, tokenizers: tuple) -> tuple[int, int, str, list[tuple[int, int]]]:
    words, pieces, word_bytes, piece_bytes = tokenizers
    a, b = (words.encode(" " + text, add_special_tokens=False).ids, pieces.encode(text)) if text else ([], [])
    if text and not b"".join(word_bytes[i] for i in a) == b"".join(piece_bytes[i] for i in b) == (" " + text).encode():
        a, b = [], []
    a, b = spans(a, word_bytes), spans(b, piece_bytes)
    links = [(x, y) for x, s, e in a for y, f, g in b if s < g and f < e]
    groups, start = [], 0
    for cut in sorted({e for *_, e in a} & {e for *_, e in b}):
        groups.append("|".join(",".join(str(i) for i, s, e in side if start <= s and e <= cut) for side in (a, b)))
        start = cut
    return len(a), len(b), ";".join(groups), links


def expected(texts: list[tuple[int, str | None]], tokenizers: tuple) -> dict[int, tuple]:
    every = {i: aligned(text, tokenizers) for i, text in texts}
    count = Counter(pair for *_, links in every.values() for pair in set(links))
    top: dict[int, int] = {}
    for (a, _), n in count.items():
        top[a] = max(top.get(a, 0), n)
    return {
        i: (n_a, n_b, groups.count("|"), len(links), sum(count[x] == top[x[0]] for x in links), sum(count[x] for x in links), groups)
        for i, (n_a, n_b, groups, links) in every.items()
    }


@pytest.mark.parametrize("block_pairs", [1_500_000, 300])
def test_alignment_of_documents(spark, tokenizers, block_pairs):
    odd = ["▁ is a space for one side", "<|endoftext|> and <s> <0x41> are text", "nul \0 inside", "  two  spaces\n\n\nand\ttabs ", "ﬁne ½ ́ é", "�"]
    rows = [r for r in invented(seed=5, count=50) if len(r[1] or "") < 3000]
    rows += [(1000 + i, text, None, None, None) for i, text in enumerate(odd)]
    found, pairs = align_tokenizers(frame(spark, rows), *(tokenizer_file(name) for name in FILES), block_pairs=block_pairs)
    assert {r.doc_id: tuple(r)[1:] for r in found.collect()} == expected([r[:2] for r in rows], tokenizers)
    best = {r.a: r.n for r in pairs.where("best").collect()}
    assert all(r.n <= best[r.a] for r in pairs.collect())


def test_odd_tables(spark, scratch):
    table(spark).write.parquet(f"{scratch}/none/documents.parquet")
    assert tokenizer_alignment(spark, f"{scratch}/none").collect() == []
    frame(spark, [(1, None, None, None, None), (1, "", None, None, None), (None, "Word", None, None, 4), (None, "Word", None, None, 4)]).write.parquet(f"{scratch}/some/documents.parquet")
    found = tokenizer_alignment(spark, f"{scratch}/some").collect()
    assert sorted((r.doc_id or 0, r.n_a, r.count_sum, len(r.groups_sha256)) for r in found) == [(0, 1, 2, 64), (0, 1, 2, 64), (1, 0, 0, 0), (1, 0, 0, 0)]


def test_very_long_text(spark, scratch):
    text = "Some words, again and again. " * 100_000
    frame(spark, [(1, text, None, None, None)]).write.parquet(f"{scratch}/documents.parquet")
    (found,) = tokenizer_alignment(spark, scratch).collect()
    assert found.n_a > 600_000 and found.n_links == found.count_sum >= found.n_a
