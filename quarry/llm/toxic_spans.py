"""Toxic spans and document scores from a linear-chain conditional random field.

Labels say only which documents are toxic. Words and word beginnings that are far more frequent in
toxic documents are cues, and the words of toxic documents that hold one are the labelled tokens. A chain
model with two states, clean and toxic, learns from them how far each strength of cue and the state of
the neighbours count. Its forward-backward marginals mark the offending words and add up to the
evidence of a document, which a logistic curve turns into a score.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm import kernels as k
from quarry.sources.tables import read_table

LETTERS = k.byte_class((0x30, 0x39), (0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF))
SENTENCE_END = k.byte_class((0x0A, 0x0A), (0x21, 0x21), (0x2E, 0x2E), (0x3F, 0x3F))
PREFIXES = (4, 5, 6, 7, 8)
CHAIN = 64
LEVELS = 8

RESULT = "doc_id long, score double, spans array<struct<start:long,end:long>>"


def _lower(data: np.ndarray) -> np.ndarray:
    """Lower-cases A to Z and the accented capitals of Latin-1, which UTF-8 writes after 0xC3."""
    out = k.LOWER[data]
    accented = (data[1:] >= 0x80) & (data[1:] <= 0x9E) & (data[1:] != 0x97) & (data[:-1] == 0xC3)
    out[1:][accented] += 0x20
    return out


@dataclass
class _Words:
    """The words of some texts with their cue features; chains are sentences, cut every 64 words."""

    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray
    chain: np.ndarray
    hasher: k.SpanHasher

    @classmethod
    def of(cls, column: pa.Array) -> _Words:
        data, offsets = k.text_bytes(column)
        starts, ends, first = k.word_spans(data, offsets, LETTERS)
        stops = np.concatenate([[0], np.cumsum(SENTENCE_END[data])])
        new = np.ones(len(starts), bool)
        new[1:] = stops[starts[1:]] > stops[ends[:-1]]
        new[first[:-1][np.diff(first) > 0]] = True
        begin = np.maximum.accumulate(np.where(new, np.arange(len(starts)), 0)) if len(starts) else first[:0]
        new |= (np.arange(len(starts)) - begin) % CHAIN == 0
        return cls(starts, ends, first, np.cumsum(new) - 1, k.SpanHasher(_lower(data)))

    def features(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Hashes of whole words, then of each length of word beginning, with the words that have them."""
        yield np.arange(len(self.starts)), self.hasher(self.starts, self.ends)
        for size in PREFIXES:
            long = np.flatnonzero(self.ends - self.starts > size)
            yield long, k.mix(self.hasher(self.starts[long], self.starts[long] + size) + np.uint64(size))


@dataclass
class ToxicModel:
    """Cues with their strength, weights of the chain, and the curve from evidence to score."""

    cues: np.ndarray = field(default_factory=lambda: np.zeros(0, np.uint64))
    levels: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int64))
    weights: np.ndarray = field(default_factory=lambda: np.zeros(LEVELS + 5))
    curve: np.ndarray | None = None

    def __post_init__(self) -> None:
        self.seen = np.zeros(1 << 16, bool)
        self.seen[(self.cues & np.uint64(0xFFFF)).astype(np.int64)] = True

    def observe(self, words: _Words) -> np.ndarray:
        """For each word, the level of its strongest cue, or 0."""
        found = np.zeros(len(words.starts), np.int64)
        for word, feature in words.features():
            maybe = self.seen[(feature & np.uint64(0xFFFF)).astype(np.int64)]
            word, feature = word[maybe], feature[maybe]
            if len(word):
                at = np.searchsorted(self.cues, feature).clip(max=len(self.cues) - 1)
                found[word] = np.maximum(found[word], np.where(self.cues[at] == feature, self.levels[at], 0))
        return found

    def evidence(self, words: _Words) -> tuple[np.ndarray, np.ndarray]:
        """Each word's chance to be toxic, and the evidence of each text."""
        level = self.observe(words)
        toxic = np.zeros(len(level))
        if len(level):
            chains = np.unique(words.chain[level > 0])
            size = np.bincount(words.chain)
            first = np.concatenate([[0], np.cumsum(size)])
            for some in np.array_split(chains, len(chains) // 20_000 + 1):
                if len(some):
                    at, inside = _padded(first[some], size[some])
                    _, marginal, _ = chain_marginals(self.weights, np.where(inside, level[at], 0), inside)
                    toxic[at[inside]] = marginal[inside]
        total = np.diff(np.concatenate([[0], np.cumsum(toxic)])[words.first])
        strong = np.diff(np.concatenate([[0], np.cumsum(toxic > 0.5)])[words.first])
        n = np.diff(words.first)
        return toxic, np.stack([np.ones(len(n)), np.log(total + 0.01), np.minimum(strong, 3), np.log1p(n) * 0.2], axis=1)

    def score(self, evidence: np.ndarray) -> np.ndarray:
        return np.zeros(len(evidence)) if self.curve is None else 1 / (1 + np.exp(-np.clip(evidence @ self.curve, -30, 30)))


def _padded(first: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    place = np.arange(int(size.max(initial=0)))
    inside = place < size[:, None]
    return np.where(inside, first[:, None] + place, first[:, None]), inside


def chain_marginals(weights: np.ndarray, level: np.ndarray, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Forward-backward over chains of equal padded length.

    ``weights`` has the toxic state's score for each cue level, then for a start, and for the steps
    clean to toxic, toxic to clean and toxic to toxic. Returns the logarithm of each chain's
    normaliser, the chance of each place to be toxic, and the chances of the three steps at each place.
    """
    emit = np.exp(np.clip(weights[: LEVELS + 1][level], -20, 20))
    start, into, out_of, stay = np.exp(np.clip(weights[LEVELS + 1 :], -20, 20))
    n, length = level.shape
    forward, scale = np.zeros((length, n, 2)), np.ones((length, n))
    a, b = np.ones(n), start * emit[:, 0]
    for t in range(length):
        if t:
            a, b = np.where(inside[:, t], a + b * out_of, a), np.where(inside[:, t], (a * into + b * stay) * emit[:, t], b)
        scale[t] = a + b
        a, b = a / scale[t], b / scale[t]
        forward[t, :, 0], forward[t, :, 1] = a, b
    toxic, moves = np.zeros((n, length)), np.zeros((3, n, length))
    c, d = np.ones(n), np.ones(n)
    for t in range(length - 1, -1, -1):
        a, b = forward[t, :, 0], forward[t, :, 1]
        total = a * c + b * d
        toxic[:, t] = b * d / total
        if t:
            here, p, q = inside[:, t], forward[t - 1, :, 0], forward[t - 1, :, 1]
            moved = np.stack([p * into * emit[:, t] * d, q * out_of * c, q * stay * emit[:, t] * d])
            moves[:, :, t] = np.where(here, moved / (moved.sum(0) + p * c), 0)
            c, d = np.where(here, (c + into * emit[:, t] * d) / scale[t], c), np.where(here, (out_of * c + stay * emit[:, t] * d) / scale[t], d)
    return np.log(scale).sum(0), toxic, moves


def _fit_chain(level: np.ndarray, inside: np.ndarray, toxic: np.ndarray, times: np.ndarray, rounds: int) -> np.ndarray:
    """Raises the likelihood of the tokens' labels by gradient steps with a small penalty."""
    weights = np.concatenate([[-3.0], np.linspace(0, 3, LEVELS), [0.0, -1.0, 0.0, 0.0]])
    speed = np.zeros_like(weights)
    power = np.zeros_like(weights)
    before = np.concatenate([np.zeros((len(toxic), 1), bool), toxic[:, :-1]], axis=1)
    later = inside.copy()
    later[:, 0] = False
    steps = np.stack([~before & toxic & later, before & ~toxic & later, before & toxic & later])
    share = times / times.sum()
    for i in range(1, rounds + 1):
        _, chance, moves = chain_marginals(weights, level, inside)
        missing = np.where(inside, toxic - chance, 0) * share[:, None]
        slope = np.concatenate([np.bincount(level.ravel(), missing.ravel(), LEVELS + 1), [missing[:, 0].sum()], ((steps - moves) * share[:, None]).sum((1, 2))]) - 1e-5 * weights
        speed, power = 0.9 * speed + 0.1 * slope, 0.99 * power + 0.01 * slope**2
        weights = weights + 0.1 * (speed / (1 - 0.9**i)) / (np.sqrt(power / (1 - 0.99**i)) + 1e-8)
    return weights


def _fit_curve(evidence: np.ndarray, toxic: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """Logistic regression by Newton steps."""
    curve = np.zeros(evidence.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(evidence @ curve, -30, 30)))
        slope = evidence.T @ (weight * (toxic - p)) - 0.1 * curve
        bend = (evidence * (weight * p * (1 - p))[:, None]).T @ evidence + 0.1 * np.eye(len(curve))
        curve = curve + np.linalg.solve(bend, slope)
    return curve


def fit(texts: pa.Array, toxic: np.ndarray, weight: np.ndarray, least: int = 5, ratio: float = 8.0, rounds: int = 150) -> ToxicModel:
    """Learns a model from texts, their labels, and how many documents each of them stands for.

    A cue is in ``least`` toxic texts or more and ``ratio`` times as frequent among them as among the
    clean ones. Without texts of both kinds, or without cues, the model scores every text 0.
    """
    if toxic.all() or not toxic.any():
        return ToxicModel()
    batch = pa.RecordBatch.from_arrays([texts, pa.array(toxic)], ["text", "toxic"])
    counts: list[np.ndarray] = []
    for label in (True, False):
        found = []
        for part in k.small_batches(iter([batch.filter(pa.array(toxic == label))])):
            words = _Words.of(part.column("text"))
            row = k.row_of(words.first).astype(np.uint64)
            feature, owner = (np.concatenate(x) for x in zip(*((f, row[w]) for w, f in words.features())))
            _, one = np.unique(k.mix(feature + k.mix(owner)), return_index=True)
            found.append(feature[one])
        counts += np.unique(np.concatenate(found), return_counts=True)
    cues, times, clean, clean_times = counts
    common = times >= least
    cues, times = cues[common], times[common]
    at = np.searchsorted(clean, cues).clip(max=max(len(clean) - 1, 0))
    against = np.where(clean[at] == cues, clean_times[at], 0) if len(clean) else np.zeros(len(cues))
    odds = (times + 0.5) / (toxic.sum() + 1) / ((against + 0.5) / ((~toxic).sum() + 1))
    strong = odds >= ratio
    if not strong.any():
        return ToxicModel()
    model = ToxicModel(cues[strong], np.clip(np.log2(odds[strong] / ratio) + 1, 1, LEVELS).astype(np.int64))
    chains: dict[tuple[bytes, bool], int] = {}
    for part in k.small_batches(iter([batch])):
        words = _Words.of(part.column("text"))
        level, row = model.observe(words), k.row_of(words.first)
        first = np.flatnonzero(np.diff(words.chain, prepend=-1))
        label = part.column("toxic").to_numpy(zero_copy_only=False)[row[first]] if len(first) else []
        for own, is_toxic in zip(np.split(level.astype(np.uint8), first[1:]), label):
            key = own.tobytes(), bool(is_toxic and own.any())
            chains[key] = chains.get(key, 0) + 1
    size = np.array([len(x) for x, _ in chains])
    at, inside = _padded(np.concatenate([[0], np.cumsum(size)])[:-1], size)
    level = np.where(inside, np.frombuffer(b"".join(x for x, _ in chains), np.uint8)[at], 0).astype(np.int64)
    labelled = (level > 0) & np.array([t for _, t in chains])[:, None]
    model.weights = _fit_chain(level, inside, labelled, np.array(list(chains.values()), float), rounds)
    evidence = np.concatenate([model.evidence(_Words.of(part.column("text")))[1] for part in k.small_batches(iter([batch]))])
    model.curve = _fit_curve(evidence, toxic.astype(float), weight)
    return model


def training_rows(docs: DataFrame, labels: DataFrame, toxic_rows: int, clean_rows: int) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """About so many labelled texts of each kind, chosen by a hash of their id, with their weights."""
    labels = labels.where("toxic is not null and doc_id is not null").select("doc_id", (F.col("toxic") == 1).alias("toxic"))
    n = dict(labels.groupBy("toxic").count().collect())
    share = {t: min(1.0, most / max(1, n.get(t, 0))) for t, most in ((True, toxic_rows), (False, clean_rows))}
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) / 1_000_000
    chosen = labels.where(draw < F.when(F.col("toxic"), share[True]).otherwise(share[False]))
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(F.broadcast(chosen), "doc_id").select("text", "toxic").toArrow().combine_chunks()
    toxic = rows.column("toxic").to_numpy().astype(bool)
    text = rows.column("text").combine_chunks() if rows.num_rows else pa.array([], pa.string())
    return text, toxic, np.where(toxic, 1 / share[True], 1 / share[False])


def score_toxicity(docs: DataFrame, labels: DataFrame, toxic_rows: int = 2000, clean_rows: int = 4000) -> DataFrame:
    """One row per document: a ``score`` from 0 to 1 and the byte offsets of its toxic ``spans``.

    The model is learnt from about ``toxic_rows`` and ``clean_rows`` whole documents of ``labels``; this
    bounds what the driver holds. Every document is then scored as a whole. Null and empty texts have
    no evidence and get the score of a clean text. Repeated rows get equal scores.
    """
    model = docs.sparkSession.sparkContext.broadcast(fit(*training_rows(docs, labels, toxic_rows, clean_rows)))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in k.small_batches(batches):
            words = _Words.of(batch.column("text"))
            toxic, evidence = model.value.evidence(words)
            spans: list[list] = [[] for _ in range(batch.num_rows)]
            offsets, row = k.text_bytes(batch.column("text"))[1], k.row_of(words.first)
            for i in np.flatnonzero(toxic > 0.5).tolist():
                spans[row[i]].append({"start": words.starts[i] - offsets[row[i]], "end": words.ends[i] - offsets[row[i]]})
            kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").cast(pa.int64()), pa.array(model.value.score(evidence)), pa.array(spans, kind)], ["doc_id", "score", "spans"])

    return docs.select("doc_id", "text").mapInArrow(score, RESULT)


def document_toxicity(spark: SparkSession, tables: str) -> DataFrame:
    """Toxicity of every document, learnt from two thirds of the labelled ones."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    labels = read_table(spark, tables, "labels").where(~held_out)
    scored = score_toxicity(read_table(spark, tables, "documents"), labels)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"), F.size("spans").alias("n_spans"))
