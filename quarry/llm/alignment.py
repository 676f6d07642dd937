"""How two tokenizers cut the same texts, and which of their tokens go together.

All of it works on Arrow tables. The bytes of all tokens of a batch, end to end, give each token's
end as a running sum. A join of both tokenizers' ends shows where they cut the same place (these
cuts part a text into groups) and, read in order, which tokens overlap. How many documents link a pair
of tokens is counted in each task first, and Spark adds up these counts.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm import kernels as k
from quarry.llm import tokenizing as t
from quarry.llm.storage import saved
from quarry.sources.tables import read_table

ALIGNED = "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups string, pairs array<long>, times array<int>"

#: A pair of ids as one number: the first one's times this, plus the second one's.
PAIR = 1 << 31


def byte_level_tokens(model: bytes) -> pa.Array:
    """The bytes of each id of a byte-level vocabulary, whose characters stand for one byte each.

    Printable characters of Latin-1 stand for themselves, and the other bytes, in order, for the
    characters from 256 on.
    """
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    table = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in plain)}
    read = json.loads(model)
    words = {i: bytes(table[c] for c in word) for word, i in read["model"]["vocab"].items()}
    words |= {x["id"]: x["content"].encode() for x in read["added_tokens"]}
    return pa.array([words.get(i) for i in range(max(words) + 1)], pa.binary())


def piece_tokens(pieces: object) -> pa.Array:
    """The bytes of each id of a piece vocabulary; U+2581 is a space and ``<0xHH>`` one byte."""
    text = lambda i: pieces.id_to_piece(i)
    return pa.array([bytes([int(text(i)[3:5], 16)]) if pieces.is_byte(i) else text(i).replace("▁", " ").encode() for i in range(pieces.get_piece_size())], pa.binary())


class Tokens:
    """The ids of some texts with the text each belongs to, and the bytes they stand for."""

    def __init__(self, lists: pa.Array, vocabulary: pa.Array):
        self.ids, self.parent = pc.list_flatten(lists), pc.list_parent_indices(lists)
        self.bytes = vocabulary.take(self.ids)

    def ends(self) -> np.ndarray:
        """Where each token ends when all are laid end to end."""
        return np.frombuffer(self.bytes.buffers()[1], np.int32)[1 : len(self.bytes) + 1].astype(np.int64)

    def data(self) -> np.ndarray:
        return np.frombuffer(self.bytes.buffers()[2] or b"", np.uint8)[: int(self.ends()[-1]) if len(self.ids) else 0]

    def sizes(self, rows: int) -> np.ndarray:
        """The bytes of each text's tokens."""
        return np.bincount(self.parent, np.diff(self.ends(), prepend=0), rows).astype(np.int64)


def _faithful(texts: pa.Array, a: pa.Array, b: pa.Array, words: pa.Array, pieces: pa.Array) -> np.ndarray:
    """Whether the tokens of both sides spell the text, for each text."""
    data, offsets = k.text_bytes(texts)
    good = np.ones(len(texts), bool)
    for lists, vocabulary in ((a, words), (b, pieces)):
        good &= Tokens(lists, vocabulary).sizes(len(texts)) == np.diff(offsets)
    rows = np.flatnonzero(good)
    wanted = data[k.ranges(offsets[:-1][rows], np.diff(offsets)[rows])]
    owner = np.repeat(rows, np.diff(offsets)[rows])
    for lists, vocabulary in ((a, words), (b, pieces)):
        good[owner[Tokens(lists.take(pa.array(rows)), vocabulary).data() != wanted]] = False
    return good


def _lists(values: pa.Array, ends: np.ndarray) -> pa.Array:
    """``values`` cut after each of the ``ends``."""
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], ends]), pa.int32()), values)


def align(texts: pa.Array, a: pa.Array, b: pa.Array, words: pa.Array, pieces: pa.Array) -> dict[str, pa.Array]:
    """Groups and linked pairs of the ids ``a`` and ``b`` of each text, as lists with one entry per text.

    Texts whose tokens do not spell them count as having none.
    """
    rows = len(texts)
    keep = pa.array(np.flatnonzero(_faithful(texts, a, b, words, pieces)))
    left, right = Tokens(a.take(keep), words), Tokens(b.take(keep), pieces)
    # Both sides spell the same bytes, so equal ends are equal places in the same text.
    sides = [pa.table({"end": x.ends(), name: np.arange(len(x.ids))}) for x, name in ((left, "a"), (right, "b"))]
    cuts = sides[0].join(sides[1], "end", join_type="full outer", use_threads=False).sort_by("end").combine_chunks()
    at_a, at_b = (cuts.column(c).combine_chunks() for c in ("a", "b"))
    common = pc.and_(pc.is_valid(at_a), pc.is_valid(at_b))
    # Between two cuts lies one token of each side: the next ones to end.
    link_a, link_b = pc.fill_null_backward(at_a), pc.fill_null_backward(at_b)
    pair = pc.add(pc.multiply(left.ids.take(link_a).cast(pa.int64()), PAIR), right.ids.take(link_b).cast(pa.int64()))
    links = pa.table({"text": left.parent.take(link_a), "pair": pair})
    pairs = links.group_by(["text", "pair"], use_threads=False).aggregate([([], "count_all")]).sort_by([("text", "ascending"), ("pair", "ascending")]).combine_chunks()

    groups_a, groups_b = at_a.filter(common).to_numpy() + 1, at_b.filter(common).to_numpy() + 1
    spelled = [pc.binary_join(_lists(x.ids.cast(pa.string()), ends), ",") for x, ends in ((left, groups_a), (right, groups_b))]
    owner = left.parent.take(at_a.filter(common)).to_numpy()
    origin = keep.to_numpy()
    count = lambda parents: np.bincount(origin[parents], minlength=rows) if len(parents) else np.zeros(rows, np.int64)
    n_groups, n_pairs = count(owner), count(pairs.column("text").to_numpy())
    return {
        "n_a": pa.array(count(left.parent.to_numpy())),
        "n_b": pa.array(count(right.parent.to_numpy())),
        "n_groups": pa.array(n_groups),
        "n_links": pa.array(count(links.column("text").to_numpy())),
        "groups": pc.binary_join(_lists(pc.binary_join_element_wise(*spelled, "|"), np.cumsum(n_groups)), ";"),
        "pairs": _lists(pairs.column("pair").combine_chunks(), np.cumsum(n_pairs)),
        "times": _lists(pairs.column("count_all").combine_chunks().cast(pa.int32()), np.cumsum(n_pairs)),
    }


def _aligned(docs: DataFrame, byte_model: str, piece_model: str, finish: Callable[[pa.Array], pa.Array]) -> DataFrame:
    """Both tokenizers' view of each document; ``finish`` turns the groups into what is kept of them."""
    files = []
    for path in (byte_model, piece_model):
        with open(path, "rb") as file:
            files.append(docs.sparkSession.sparkContext.broadcast(file.read()))
    names = [c.split()[0] for c in ALIGNED.split(", ")]

    def encoders() -> tuple:
        import os

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        import sentencepiece
        from tokenizers import Tokenizer

        words, pieces = Tokenizer.from_buffer(files[0].value), sentencepiece.SentencePieceProcessor(model_proto=files[1].value)
        words.encode_special_tokens = True
        return words, pieces, byte_level_tokens(files[0].value), piece_tokens(pieces)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, pieces, word_bytes, piece_bytes = t.once(("aligned", byte_model, piece_model), encoders)
        for batch in k.small_batches(batches, most=1 << 20):
            texts = [x or "" for x in batch.column("text").to_pylist()]
            spaced = [" " + x if x else "" for x in texts]
            kind = pa.list_(pa.int32())
            a = pa.array([x.ids for x in words.encode_batch_fast(spaced, add_special_tokens=False)], kind)
            b = pa.array(pieces.encode(texts, num_threads=1), kind)
            found = align(pa.array(spaced, pa.string()), a, b, word_bytes, piece_bytes)
            found |= {"doc_id": batch.column("doc_id").cast(pa.int64()), "groups": finish(found["groups"])}
            yield pa.RecordBatch.from_arrays([found[c] for c in names], names)

    return docs.select("doc_id", "text").mapInArrow(read, ALIGNED)


def pair_counts(aligned: DataFrame, most: int = 1 << 20) -> DataFrame:
    """In how many documents each pair of ids is linked: ``pair`` and ``n``.

    A task adds up its own counts first and passes them on whenever it holds over ``most`` pairs.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = pa.table({"pair": pa.array([], pa.int64()), "n": pa.array([], pa.int64())})
        for batch in batches:
            pairs = pc.list_flatten(batch.column("pairs"))
            new = pa.table({"pair": pairs, "n": np.ones(len(pairs), np.int64)})
            total = pa.concat_tables([total, new]).group_by("pair", use_threads=False).aggregate([("n", "sum")]).rename_columns(["pair", "n"])
            if len(total) > most:
                yield from total.to_batches()
                total = total.slice(0, 0)
        yield from total.to_batches()

    return aligned.select("pairs").mapInArrow(count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))


def align_tokenizers(docs: DataFrame, byte_model: str, piece_model: str, finish: Callable[[pa.Array], pa.Array] = lambda groups: groups, block_pairs: int = 1_500_000) -> tuple[DataFrame, DataFrame]:
    """How a byte-level tokenizer (A) and a piece tokenizer (B) agree on each document, and on which tokens.

    The first result has a row per document: tokens of both, ``n_groups`` between places where both
    cut, ``groups`` as ``a1,a2|b1;a3|b2,b3``, ``n_links`` between tokens that share bytes,
    ``count_sum``, the sum of their pairs' counts, and ``n_best``, the links to the most frequent
    partner of their A token. The second result has the pairs: ``a``, ``b``, ``n`` documents that link them, and whether that is
    ``best`` for ``a``. A reads the text after a space, as B adds one. Texts that are null or empty, or
    that a tokenizer changes, count as having no tokens. Repeated rows each count.
    """
    aligned = saved(_aligned(docs, byte_model, piece_model, finish).withColumn("row", F.monotonically_increasing_id()), "aligned-tokens")
    counts = saved(pair_counts(aligned), "token-pair-counts").withColumn("a", F.floor(F.col("pair") / PAIR))
    top = counts.groupBy("a").agg(F.max("n").alias("top"))
    counts = saved(counts.join(top, "a").select("pair", "a", (F.col("pair") % PAIR).alias("b"), "n", (F.col("n") == F.col("top")).alias("best")), "token-pairs")
    # Each block of pairs is small enough to be sent to all tasks, so the documents' links stay in place.
    blocks = max(1, -(-counts.count() // block_pairs))
    links = aligned.select("row", F.inline(F.arrays_zip("pairs", "times")).alias("pair", "times"))
    parts = None
    for block in range(blocks):
        own = counts.where(F.pmod(F.xxhash64("pair"), F.lit(blocks)) == block).select("pair", "n", "best")
        part = links.join(F.broadcast(own), "pair").groupBy("row").agg(F.sum(F.col("times") * F.col("n")).alias("count_sum"), F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"))
        parts = part if parts is None else parts.unionByName(part)
    if blocks > 1:
        parts = parts.groupBy("row").agg(F.sum("count_sum").alias("count_sum"), F.sum("n_best").alias("n_best"))
    whole = aligned.drop("pairs", "times").join(parts, "row", "left")
    zero = lambda c: F.coalesce(c, F.lit(0)).cast("long").alias(c)
    return whole.select("doc_id", "n_a", "n_b", "n_groups", "n_links", zero("n_best"), zero("count_sum"), "groups"), counts.drop("pair")


def _digests(groups: pa.Array) -> pa.Array:
    return pa.array([g and hashlib.sha256(g.encode()).hexdigest() for g in groups.to_pylist()], pa.string())


def tokenizer_alignment(spark: SparkSession, tables: str) -> DataFrame:
    """Every document as a byte-level and a piece tokenizer cut it, with a digest of the groups."""
    docs = read_table(spark, tables, "documents")
    found, _ = align_tokenizers(docs, t.tokenizer_file("byte_bpe_50k.json"), t.tokenizer_file("piece_bpe_32k.model"), _digests)
    return found.withColumnRenamed("groups", "groups_sha256")
