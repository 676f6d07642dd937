"""Token packing, counts and shards: exact round trips and counts by the tokenizers themselves."""

from __future__ import annotations

import math
import os
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from quarry.llm.complement_packing import pack_documents, plan_sequences
from quarry.llm.interleaving import interleave
from quarry.llm.matrix_packing import best_fit, pack_matrices
from quarry.llm.token_counts import count_tokens
from quarry.llm.tokenizing import rank_encoder, tokenizer_file
from tests.llm.texts import frame, invented

SPECIAL = [(900, "A<|endoftext|>b <|ENDOFTEXT|> it's L'été, don't!! x2y 3.14 <|startoftext|>", None, None, None), (901, "İstanbul ΣΑΣ éa ́b", None, None, None)]


def test_best_fit_takes_the_fullest_row_with_room():
    rng = np.random.default_rng(5)
    for _ in range(30):
        lengths = rng.integers(1, 51, 80)
        rows: list[list[int]] = []
        for item in np.argsort(-lengths, kind="stable"):
            room = [(50 - int(lengths[r].sum()), i) for i, r in enumerate(rows) if 50 - lengths[r].sum() >= lengths[item]]
            rows[min(room)[1]].append(item) if room else rows.append([item])
        found = best_fit(lengths, 50)
        assert sorted(i for r in found for i in r) == list(range(80))
        assert sorted(lengths[r].sum() for r in found) == sorted(lengths[r].sum() for r in rows)


def test_matrices_hold_every_token_once(spark):
    rows = invented() + SPECIAL
    path = tokenizer_file("byte_bpe_50k.tiktoken")
    packed = pack_matrices(frame(spark, rows), path, capacity=256, block_tokens=5000).collect()
    parts: dict[int, dict[int, list[int]]] = defaultdict(dict)
    for r in packed:
        ids, places = np.frombuffer(r.input_ids, "<u2"), np.frombuffer(r.position_ids, "<u2")
        assert len(ids) == len(places) == 256
        for doc, start, a, b in zip(r.doc_ids, r.starts, r.cu_seqlens, r.cu_seqlens[1:]):
            assert places[a:b].tolist() == list(range(b - a))
            parts[doc][start] = ids[a:b].tolist()
    with open(path, "rb") as file:
        encoder = rank_encoder(file.read())
    for doc, text, *_ in rows:
        whole = [i for _, part in sorted(parts[doc].items()) for i in part]
        assert whole == [*encoder.encode_ordinary(text or ""), 50256]
    assert len({r.sequence_id for r in packed}) == len(packed)
    assert pack_matrices(frame(spark, []), path).collect() == []


def test_plans_use_every_piece_and_complete_exactly():
    rng = np.random.default_rng(2)
    for _ in range(40):
        counts = np.zeros(65, np.int64)
        np.add.at(counts, rng.integers(1, 65, rng.integers(0, 400)), 1)
        used = np.zeros_like(counts)
        for lengths, times in plan_sequences(counts, 64):
            assert sum(lengths) <= 64 and times > 0
            np.add.at(used, lengths, times)
        assert (used == counts).all()
    counts = np.zeros(65, np.int64)
    counts[[40, 24, 50, 10, 4, 30, 20, 11, 3]] = 7
    assert sum(n for _, n in plan_sequences(counts, 64)) == 21


def test_packed_pieces_lie_side_by_side(spark):
    from tokenizers import Tokenizer

    rows = invented(seed=4) + SPECIAL + [(3, "Word", None, None, None)]
    path = tokenizer_file("word_bpe_49k.json")
    packed = pack_documents(frame(spark, rows), path, capacity=512).collect()
    tokenizer, expected = Tokenizer.from_file(path), Counter()
    for doc, text, *_ in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for piece, start in enumerate(range(0, len(ids), 512)):
            part = np.array(ids[start : start + 512], "<u4")
            expected[doc, piece, start, len(part), zlib.crc32(part.tobytes())] += 1
    assert Counter(tuple(r)[:5] for r in packed) == expected
    sequences = defaultdict(list)
    for r in packed:
        sequences[r.sequence_id].append((r.offset, r.length))
    for own in sequences.values():
        end = 0
        for offset, length in sorted(own):
            assert offset == end
            end += length
        assert end <= 512
    assert len(sequences) <= math.ceil(sum(r.length for r in packed) / 512) * 1.05 + 1
    assert pack_documents(frame(spark, []), path).collect() == []


def test_counts_are_remembered(spark, scratch):
    import sentencepiece

    rows = invented(seed=6) + SPECIAL
    path, cache = tokenizer_file("piece_bpe_32k.model"), os.path.join(scratch, "counts")
    encoder = sentencepiece.SentencePieceProcessor(model_file=path)
    expected = {r[0]: (len((r[1] or "").encode()), n := len(encoder.encode(r[1] or "")), n > 100) for r in rows}
    for part in (rows[:20], rows, rows):
        found = count_tokens(frame(spark, part), path, cache, limit=100).collect()
        assert {r.doc_id: tuple(r)[1:] for r in found} == {r[0]: expected[r[0]] for r in part}
        stored = spark.read.parquet(cache)
        assert stored.count() == stored.select("content").distinct().count() == len({r[1] or "" for r in part})
    assert len(count_tokens(frame(spark, [(None, "new", None, None, None)] * 2), path, cache).collect()) == 2


@pytest.mark.parametrize("count, shards", [(60, 7), (3, 5), (0, 4)])
def test_shards_match_the_mixture(spark, count, shards):
    rows = invented(count=count)[:count] if count else []
    found = interleave(frame(spark, rows), shards, buckets=8).collect()
    assert sorted(r.doc_id for r in found) == [r[0] for r in rows]
    sizes = Counter(r.shard for r in found)
    assert not rows or max(sizes.values()) - min(sizes[s] for s in range(shards)) <= 1
    for shard, n in sizes.items():
        assert sorted(r.slot for r in found if r.shard == shard) == list(range(n))
    totals = Counter(r[3] for r in rows)
    for (shard, source), n in Counter((r.shard, r.source) for r in found).items():
        assert abs(n - totals[source] / shards) <= len(totals)
