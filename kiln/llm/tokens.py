"""Fast token ids from a byte-level BPE tokenizer file.

Byte-level BPE never merges across the start of a word, and most words of a corpus are old acquaintances.
``Encoder`` therefore cuts texts at single spaces, has only pieces that it does not remember encoded, all in one
call, and puts the ids together again with array operations.  The ids are those of encoding the whole text by
the ``tokenizers`` library.  A text in which white space meets a space, or that names a special token, is encoded whole, because
there the cut could matter.
"""

from __future__ import annotations

import os
import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: When more pieces than this are remembered, only those of the latest texts are kept.
REMEMBERED = 300_000
TOKENIZER_FILE = "byte_bpe_50k.json"

_SPACE = r"[\t-\r\x1c-\x1f\x{85}\p{Z}]"


def tokenizer_path(folder: str | None = None) -> str:
    """The tokenizer's file in ``folder``, by default the one named by TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


class Encoder:
    """Token ids as little-endian unsigned 32-bit integers; a special token's name in a text gives that token's id."""

    def __init__(self, tokenizer_json: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs one task for each core already
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        special = [re.escape(t.content) for t in self._tokenizer.get_added_tokens_decoder().values()]
        self._encoded_whole = "|".join([_SPACE + " ", *special])
        vocabulary = self._tokenizer.get_vocab()
        self._bytes = np.zeros(max(vocabulary.values()) + 1, dtype=np.int64)
        for token, i in vocabulary.items():
            self._bytes[i] = len(token)  # one character stands for one byte
        # Remembered pieces, each with a space before it, and where their ids lie.
        self._pieces = pa.array([], type=pa.string())
        self._start = self._size = np.zeros(0, dtype=np.int64)
        self._ids = np.zeros(0, dtype="<u4")
        self._latest = np.zeros(0, dtype=np.int64)

    def _direct(self, texts: list[str]) -> list[bytes]:
        return [np.array(e.ids, dtype="<u4").tobytes()
                for e in self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, pieces: pa.Array) -> None:
        """Remember new pieces.  Those that end in a letter or sign are encoded as one text, the rest singly."""
        single = pc.or_(pc.equal(pc.binary_length(pieces), 0), pc.match_substring_regex(pieces, _SPACE + "$"))
        alone = self._direct([" " + p for p in pieces.filter(single).to_pylist()])
        joined = pieces.filter(pc.invert(single))
        ids, sizes = np.zeros(0, dtype="<u4"), np.zeros(0, dtype=np.int64)
        if len(joined):
            text = " " + pc.binary_join(pa.ListArray.from_arrays([0, len(joined)], joined), " ")[0].as_py()
            ids = np.array(self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, dtype="<u4")
            ends = np.cumsum(pc.binary_length(joined).to_numpy() + 1, dtype=np.int64)
            sizes = np.diff(np.searchsorted(np.cumsum(self._bytes[ids]), ends) + 1, prepend=0)
        sizes = np.concatenate([sizes, np.array([len(a) // 4 for a in alone], dtype=np.int64)])
        self._start = np.concatenate([self._start, len(self._ids) + np.cumsum(sizes) - sizes])
        self._size = np.concatenate([self._size, sizes])
        self._ids = np.concatenate([self._ids, ids, np.frombuffer(b"".join(alone), dtype="<u4")])
        self._pieces = pa.concat_arrays([self._pieces, joined, pieces.filter(single)])

    def _forget(self) -> None:
        """Keep the pieces of the latest texts."""
        size = self._size[self._latest]
        self._ids = self._gather(self._start[self._latest], size)
        self._pieces = self._pieces.take(pa.array(self._latest))
        self._start, self._size = np.cumsum(size) - size, size

    def _gather(self, start: np.ndarray, size: np.ndarray) -> np.ndarray:
        """The ids at many places, one after another."""
        ends = np.cumsum(size)
        return self._ids[np.repeat(start - (ends - size), size) + np.arange(ends[-1] if len(ends) else 0)]

    def encode(self, column: pa.Array) -> list[bytes]:
        """The ids of every text of a string column; null is an empty text."""
        column = pc.fill_null(column, "")
        whole = pc.match_substring_regex(column, self._encoded_whole)
        direct = iter(self._direct(column.filter(whole).to_pylist()))
        cut = iter(self._encode_cut(column.filter(pc.invert(whole))))
        return [next(direct if odd else cut) for odd in whole.to_pylist()]

    def _encode_cut(self, column: pa.Array) -> list[bytes]:
        if not len(column):
            return []
        lists = pc.split_pattern(column, " ")
        edges = lists.offsets.to_numpy() - lists.offsets[0].as_py()
        parts = lists.flatten()
        coded = parts.dictionary_encode()
        if len(self._pieces) > REMEMBERED:
            self._forget()
        new = coded.dictionary.filter(pc.invert(pc.is_in(coded.dictionary, value_set=self._pieces)))
        if len(new):
            self._learn(new)
        self._latest = pc.index_in(coded.dictionary, value_set=self._pieces).to_numpy().astype(np.int64)
        index = self._latest[coded.indices.to_numpy()]
        size = self._size[index]
        size[edges[:-1]] = 0  # a text's first piece has no space before it
        ids = self._gather(self._start[index], size).tobytes()
        ends = (4 * np.cumsum(size)[edges[1:] - 1]).tolist()
        first = self._direct(parts.take(pa.array(edges[:-1])).to_pylist())
        return [head + ids[a:b] for head, a, b in zip(first, [0, *ends], ends)]


@lru_cache(maxsize=1)
def shared_encoder(tokenizer_json: str) -> Encoder:
    """One encoder for all tasks that a Python worker runs, so that later tasks find its memory filled."""
    return Encoder(tokenizer_json)
