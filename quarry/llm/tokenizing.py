"""Tokenizers inside Arrow tasks, loaded once per worker process from broadcast file contents."""

from __future__ import annotations

import base64
import os
from collections.abc import Callable

import numpy as np
import pyarrow as pa

from quarry.llm import kernels as k

_loaded: dict[tuple, object] = {}

#: Split pattern of the byte-level vocabularies.
BYTE_LEVEL_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file; the folder defaults to the environment variable TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def once(key: tuple, make: Callable[[], object]) -> object:
    """``make()``, kept for the life of this worker process."""
    if key not in _loaded:
        _loaded[key] = make()
    return _loaded[key]


def rank_encoder(ranks: bytes) -> object:
    """A byte-level encoder from the contents of a rank file."""
    import tiktoken

    table = {base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding("ranks", pat_str=BYTE_LEVEL_PATTERN, mergeable_ranks=table, special_tokens={})


class WordEncoder:
    """Token ids of whole texts from a tokenizer that treats words apart, encoding each word once.

    It serves tokenizers that drop white space, lower-case, and never join letters with other
    characters. The ids of a text are then those of its parts: texts are cut at white space and
    between ASCII letters and punctuation, and A to Z are lower-cased first, so that fewer distinct
    parts remain. Apostrophes are never cut off, as contractions are tokens. A batch that holds
    ``<|`` may name a special token; it is cut at white space only, with its letters unchanged.
    The parts seen last are remembered, up to ``most`` of them; this saves time and changes no ids.
    """

    _SPACE = k.byte_class((0x20, 0x20), (0x09, 0x0A), (0x0D, 0x0D))
    _LETTER = k.byte_class((0x41, 0x5A), (0x61, 0x7A))
    _PUNCTUATION = k.byte_class((0x21, 0x26), (0x28, 0x2F), (0x3A, 0x40), (0x5B, 0x60), (0x7B, 0x7E))

    def __init__(self, model: bytes, most: int = 2_000_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer, self.most = Tokenizer.from_buffer(model), most
        self._forget()

    def _forget(self) -> None:
        self.known, self.slot = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        self.starts, self.ids = np.zeros(1, np.int64), np.zeros(0, np.uint32)

    def __call__(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of a text column and the offsets of its rows; null counts as empty."""
        data, offsets = k.text_bytes(column)
        cuts = None
        if b"<|" not in data.tobytes():
            letter, punctuation = self._LETTER[data], self._PUNCTUATION[data]
            cuts = np.flatnonzero((letter[:-1] & punctuation[1:]) | (punctuation[:-1] & letter[1:])) + 1
            data = k.LOWER[data]
        starts, ends, first = k.word_spans(data, offsets, ~self._SPACE, cuts)
        hashes, at, part = np.unique(k.SpanHasher(data)(starts, ends), return_index=True, return_inverse=True)
        slots = self._slots(hashes, data, starts[at], ends[at])[part]
        lengths = self.starts[slots + 1] - self.starts[slots]
        total = np.concatenate([[0], np.cumsum(lengths)])
        return self.ids[k.ranges(self.starts[slots], lengths)], total[first]

    def _slots(self, hashes: np.ndarray, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        if len(self.known) > self.most:
            self._forget()
        place = np.searchsorted(self.known, hashes)
        new = np.ones(len(hashes), bool)
        inside = place < len(self.known)
        new[inside] = self.known[place[inside]] != hashes[inside]
        if new.any():
            raw = data.tobytes()
            words = [raw[a:b].decode("utf-8", "replace") for a, b in zip(starts[new], ends[new])]
            ids = []
            for i in range(0, len(words), 10_000):
                ids += [x.ids for x in self.tokenizer.encode_batch_fast(words[i : i + 10_000], add_special_tokens=False)]
            slots = np.arange(len(ids)) + len(self.starts) - 1
            lengths = np.fromiter(map(len, ids), np.int64, len(ids))
            self.starts = np.concatenate([self.starts, self.starts[-1] + np.cumsum(lengths)])
            self.ids = np.concatenate([self.ids, np.fromiter((i for x in ids for i in x), np.uint32, int(lengths.sum()))])
            self.known = np.insert(self.known, place[new], hashes[new])
            self.slot = np.insert(self.slot, place[new], slots)
            place = np.searchsorted(self.known, hashes)
        return self.slot[place]
