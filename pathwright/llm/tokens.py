"""Byte-level BPE encoding and decoding through tables of distinct words.

Spark splits each text into words with the split pattern of the byte-level tokenizers. Words
repeat, so every Arrow batch of words is reduced to its distinct words, each of those is encoded
once, and the ids return to the texts by position. Decoding looks every id up in the table of
pieces. Both look-ups are joins inside the batch: sending each word of a corpus through a
shuffle would move several times the corpus.

NULL texts count as empty; empty texts have no ids.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

#: How byte-level BPE splits a text; Unicode white space, as the tokenizers define ``\s``.
WORD = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{IsWhite_Space}\p{L}\p{N}]+"
        r"|\p{IsWhite_Space}+(?!\P{IsWhite_Space})|\p{IsWhite_Space}+")
#: Words or ids that are looked up at a time.
SLICE = 1 << 19


class Vocabulary:
    """What a byte-level BPE tokenizer file holds: merges, pieces and special strings."""

    def __init__(self, path: str):
        import tiktoken

        with open(path, encoding="utf-8") as file:
            content = json.load(file)
        splitter = content["pre_tokenizer"] or {}
        if (content["model"]["type"], splitter.get("type"), splitter.get("add_prefix_space"), content["normalizer"]) != (
                "BPE", "ByteLevel", False, None):
            raise ValueError(f"{path} isn't a plain byte-level BPE tokenizer")
        # Such files write each byte as one printable character: printable Latin-1 bytes as
        # themselves, the others in order from U+0100.
        plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
        others = sorted(set(range(256)) - set(plain))
        byte_of = {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(others)}
        as_bytes = lambda piece: bytes(byte_of[c] for c in piece)
        self.special = {t["content"]: t["id"] for t in content["added_tokens"]}
        ids = {as_bytes(piece): i for piece, i in content["model"]["vocab"].items() if piece not in self.special}

        merged = ["".join(m) if isinstance(m, list) else m.replace(" ", "") for m in content["model"]["merges"]]
        ranked = dict.fromkeys([*(bytes([b]) for b in range(256)), *map(as_bytes, merged)])
        self.id_of_rank = np.array([ids[piece] for piece in ranked], np.int32)
        self.bpe = tiktoken.Encoding("file", pat_str=r"(?s:.+)", special_tokens={},
                                     mergeable_ranks={piece: rank for rank, piece in enumerate(ranked)})
        pieces = [b""] * (1 + max(*ids.values(), *self.special.values(), 0))
        for piece, i in [*ids.items(), *((text.encode(), i) for text, i in self.special.items())]:
            pieces[i] = piece
        self.pieces = pa.array(pieces, pa.binary())

    def encode(self, words: list[str]) -> pa.ListArray:
        """Ids of each word."""
        ranks = [() if word in self.special else self.bpe.encode_ordinary(word) for word in words]
        ends = np.cumsum([0, *map(len, ranks)], dtype=np.int32)
        ids = pa.ListArray.from_arrays(ends, self.id_of_rank[np.fromiter(chain.from_iterable(ranks), np.int64, ends[-1])])
        if self.special.keys().isdisjoint(words):
            return ids
        return pa.array([[self.special[w]] if w in self.special else i for w, i in zip(words, ids.to_pylist())], ids.type)


def default_file() -> str:
    """The tokenizer file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@lru_cache(maxsize=4)
def vocabulary(path: str) -> Vocabulary:
    return Vocabulary(path)


def words(text: Column, special: list[str]) -> Column:
    """The words of a text, in order; strings in ``special`` are words of their own."""
    text = F.coalesce(text, F.lit(""))
    split = lambda part: F.regexp_extract_all(part, F.lit(WORD), F.lit(0))
    if not special:
        return split(text)
    quoted = "|".join("\\Q" + s + "\\E" for s in special)
    parts = F.split(text, f"(?={quoted})|(?<={quoted})")
    has_special = F.lit(False)
    for s in special:
        has_special |= F.contains(text, F.lit(s))
    whole = F.flatten(F.transform(parts, lambda part: F.when(
        part.isin(special), F.array(part)).otherwise(split(part))))
    return F.when(has_special, whole).otherwise(split(text))


def encode(text: Column, tokenizer: str) -> Column:
    """Ids of a text (``array<int>``), as the tokenizer file ``tokenizer`` gives them without
    added special tokens."""

    @F.arrow_udf("array<int>")
    def ids_of(found: pa.Array) -> pa.Array:
        out = []
        ends = found.offsets.to_numpy()
        for lo, hi in _slices(ends):
            table = found.values.slice(ends[lo], ends[hi] - ends[lo]).dictionary_encode()
            by_word = vocabulary(tokenizer).encode(table.dictionary.to_pylist())
            at = table.indices.to_numpy(zero_copy_only=False)
            sizes = np.diff(by_word.offsets.to_numpy())[at]
            before = np.concatenate([[0], np.cumsum(sizes)])
            out.append(pa.ListArray.from_arrays(
                before[ends[lo:hi + 1] - ends[lo]].astype(np.int32), by_word.take(table.indices).flatten()))
        return pa.concat_arrays(out) if out else pa.array([], pa.list_(pa.int32()))

    # Spark repeats a deterministic function in each expression that uses its result.
    return ids_of.asNondeterministic()(words(text, list(vocabulary(tokenizer).special)))


def _slices(ends: np.ndarray) -> Iterator[tuple[int, int]]:
    """Consecutive lists, given by where their values end, with about ``SLICE`` values together."""
    lo = 0
    while lo < len(ends) - 1:
        hi = max(lo + 1, int(np.searchsorted(ends, ends[lo] + SLICE, "right")) - 1)
        yield lo, hi
        lo = hi


def _texts_of(lists: pa.ListArray, path: str) -> Iterator[bytes]:
    """The bytes of each id list."""
    ends = lists.offsets.to_numpy()
    for lo, hi in _slices(ends):
        found = vocabulary(path).pieces.take(lists.values.slice(ends[lo], ends[hi] - ends[lo]))
        if not len(found):
            yield from [b""] * (hi - lo)
            continue
        at = np.frombuffer(found.buffers()[1], np.int32)[ends[lo:hi + 1] - ends[lo]].tolist()
        data = found.buffers()[2]
        yield from (data[a:b].to_pybytes() for a, b in zip(at, at[1:]))


def decode(ids: Column, tokenizer: str) -> Column:
    """Text of an id list, special tokens included; bytes that are no UTF-8 become U+FFFD."""

    @F.arrow_udf("string")
    def text_of(lists: pa.Array) -> pa.Array:
        return pa.array([b.decode("utf-8", "replace") for b in _texts_of(lists, tokenizer)], pa.string())

    return text_of(ids)


def ids_digest(ids: Column) -> Column:
    """SHA-256 of the ids as little-endian unsigned 32-bit integers, in lowercase hex."""

    @F.arrow_udf("string")
    def digest(lists: pa.Array) -> pa.Array:
        from hashlib import sha256

        ends, values = lists.offsets.to_numpy(), lists.values.to_numpy().view("<u4")
        return pa.array([sha256(values[a:b].tobytes()).hexdigest() for a, b in zip(ends, ends[1:])], pa.string())

    return digest(ids)
