"""Which tokens of two tokenizers cover the same bytes.

Both read a space and the text: a byte-level BPE (``A``) and a sentence-piece BPE (``B``). Where a
token of each ends at the same byte, the text can be cut, and the tokens between two cuts are a group.
Divide and conquer finds the cuts: a shared end is looked for near the middle, by bisection, then both
halves are treated alike; a part without a shared end is a group. Two tokens are linked when their
bytes overlap, and a pair of ids counts as often as the corpus links it.

Both tokenizers always end a token where a space follows other text, and what stands between two such
places is encoded without regard to its surroundings. So each different word is encoded and aligned
once in a block of texts. Blocks hold about ``BLOCK`` bytes (a longer text is a block alone). They
send their pairs of ids with counts, and get back what these come to over all blocks.

A text that is NULL or empty, or whose tokens don't give back its bytes, has no tokens.
"""

from __future__ import annotations

import os
import re
from bisect import bisect_left
from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pathwright.sources.storage import stored

from .hashing import slices
from .tokens import vocabulary

BLOCK = 1 << 24
#: How byte-level BPE splits a text.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: A space and what follows up to the next space that doesn't come after white space.
WORD = re.compile(r" \s*\S*(?:[^\S ]\s*\S*)*")
PER_TEXT = ("n_a", "n_b", "n_groups", "n_links")
LONGS, INTS = pa.list_(pa.int64()), pa.list_(pa.int32())


class Pair:
    """The two tokenizers, and the bytes of each id."""

    def __init__(self, byte_file: str, piece_file: str):
        import sentencepiece
        import tiktoken

        vocab = vocabulary(byte_file)
        ranks = {vocab.bpe.decode_single_token_bytes(rank): rank for rank in range(vocab.bpe.n_vocab)}
        self.bpe = tiktoken.Encoding("split", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.id_of_rank = vocab.id_of_rank.tolist()
        self.a_bytes = vocab.pieces.to_pylist()
        self.pieces = sentencepiece.SentencePieceProcessor(model_file=piece_file)
        names = [self.pieces.id_to_piece(i) for i in range(self.pieces.get_piece_size())]
        if any(re.search("[^▁]▁", name) for name in names):
            raise ValueError(f"{piece_file} has pieces that go on after a space")
        self.b_bytes = [bytes([int(name[3:5], 16)]) if self.pieces.is_byte(i) else name.replace("▁", " ").encode()
                        for i, name in enumerate(names)]

    def encode(self, words: list[str]) -> Iterator[tuple[list[int], list[int]]]:
        """Ids of each word, which begins with a space."""
        # The second tokenizer puts that space there itself.
        for word, b in zip(words, self.pieces.encode([word[1:] for word in words], num_threads=1)):
            # It has no tokens for an empty text.
            yield [self.id_of_rank[rank] for rank in self.bpe.encode_ordinary(word)], b or [self.pieces.piece_to_id("▁")]


@lru_cache(maxsize=2)
def pair(byte_file: str, piece_file: str) -> Pair:
    return Pair(byte_file, piece_file)


def shared_ends(a: list[int], b: list[int]) -> list[tuple[int, int]]:
    """After how many tokens of each list each group ends. The lists hold where tokens end, and their
    last ends are equal."""
    out, parts = [], [(0, len(a), 0, len(b))]
    while parts:
        a0, a1, b0, b1 = parts.pop()
        cut = None
        if a1 - a0 > 1 and b1 - b0 > 1:
            middle = (a0 + a1) // 2 - 1
            for away in range(a1 - a0):
                for k in {middle - away, middle + away}:
                    if a0 <= k < a1 - 1 and b[at := bisect_left(b, a[k], b0, b1)] == a[k]:
                        cut = k + 1, at + 1
                if cut or middle - away < a0 and middle + away >= a1 - 1:
                    break
        if cut:
            parts += [(cut[0], a1, cut[1], b1), (a0, cut[0], b0, cut[1])]
        else:
            out.append((a1, b1))
    return out


def _ends(ids: list[int], content: list[bytes]) -> list[int]:
    at, out = 0, []
    for i in ids:
        at += len(content[i])
        out.append(at)
    return out


def align(a: list[int], b: list[int], a_ends: list[int], b_ends: list[int]) -> tuple[str, int, list[int]]:
    """The groups as text (``a1,a2|b1;a3|b2``), how many, and the linked pairs of ids (A's above B's 32 bits)."""
    groups, links, i, j = [], [], 0, 0
    for a1, b1 in shared_ends(a_ends, b_ends):
        groups.append(",".join(map(str, a[i:a1])) + "|" + ",".join(map(str, b[j:b1])))
        while i < a1 and j < b1:
            links.append(a[i] << 32 | b[j])
            ahead = a_ends[i] - b_ends[j]
            i, j = i + (ahead <= 0), j + (ahead >= 0)
    return ";".join(groups), len(groups), links


def _block(texts: list[str | None], tokenizers: Pair) -> tuple[dict[str, list], dict[str, np.ndarray]]:
    """What is known of each text, and of the block: its pairs of ids, their counts, and the pairs of each word."""
    numbers: dict[str, int] = {}
    found = [np.array([numbers.setdefault(word, len(numbers)) for word in WORD.findall(" " + text)] if text else [], np.int32)
             for text in texts]
    words, sizes, links, written, good = list(numbers), [], [], [], []
    for word, (a, b) in zip(words, tokenizers.encode(words)):
        content = word.encode()
        good.append(b"".join([tokenizers.a_bytes[i] for i in a]) == content == b"".join([tokenizers.b_bytes[i] for i in b]))
        text, n, linked = align(a, b, _ends(a, tokenizers.a_bytes), _ends(b, tokenizers.b_bytes)) if good[-1] else ("", 0, [])
        written.append(text)
        sizes.append((len(a), len(b), n, len(linked)))
        links += linked
    sizes, good = np.array(sizes, np.int64).reshape(-1, 4), np.array(good, bool)
    found = [at if good[at].all() else at[:0] for at in found]
    totals = np.array([sizes[at].sum(0) for at in found], np.int64).reshape(-1, 4)
    digests = [sha256(";".join([written[k] for k in at.tolist()]).encode()).hexdigest() if len(at) else "" for at in found]
    times = np.bincount(np.concatenate([*found, np.empty(0, np.int32)]), minlength=len(words))
    pairs, which = np.unique(np.array(links, np.int64), return_inverse=True)
    counts = np.bincount(which, np.repeat(times, sizes[:, 3]), len(pairs)).astype(np.int64)
    per_text = {name: totals[:, k] for k, name in enumerate(PER_TEXT)} | {"groups_sha256": digests, "words": found}
    return per_text, {"pairs": pairs, "counts": counts, "links": sizes[:, 3], "which": which.astype(np.int32)}


def _batch(columns: dict[str, list], n: int, schema: pa.Schema) -> pa.RecordBatch:
    """``n`` rows; columns that aren't given are NULL."""
    return pa.RecordBatch.from_arrays([pa.array(columns[f.name], f.type) if f.name in columns else pa.nulls(n, f.type)
                                       for f in schema], schema=schema)


def _blocks(batches: Iterator[pa.RecordBatch], files: tuple[str, str]) -> Iterator[pa.RecordBatch]:
    """One row per text, and for each block one row with its pairs."""
    number = TaskContext.get().partitionId() << 32
    for batch in batches:
        schema = pa.schema([("block", pa.int64()), ("key", batch.schema[0].type), *((name, pa.int64()) for name in PER_TEXT),
                            ("groups_sha256", pa.string()), ("words", INTS), ("pairs", LONGS), ("counts", LONGS), ("links", INTS),
                            ("which", INTS)])
        for at, some in slices(batch.column(1).cast(pa.string()), BLOCK):
            per_text, whole = _block(some.to_pylist(), pair(*files))
            n = len(some)
            rows = {"block": [number] * n, "key": batch.column(0).slice(at, n), **per_text}
            yield _batch(rows, n, schema)
            yield _batch({"block": [number]} | {name: [values] for name, values in whole.items()}, 1, schema)
            number += 1


def _sums(rows: pa.Table, values: pa.Table) -> pa.Table:
    """Add up the counts of the pairs in each text of a block."""
    is_block = pc.is_valid(rows["links"])
    whole, texts = rows.filter(is_block), rows.filter(pc.invert(is_block))
    at = values["at"].to_numpy()
    known = np.zeros((len(at), 2), np.int64)
    known[at, 0], known[at, 1] = values["total"].to_numpy(), values["best"].to_numpy()
    links, which = (whole[name].combine_chunks().flatten().to_numpy() for name in ("links", "which"))
    begins = np.concatenate([[0], np.cumsum(links)])
    summed = np.concatenate([np.zeros((1, 2), np.int64), np.cumsum(known[which], 0)])
    per_word = summed[begins[1:]] - summed[begins[:-1]]
    lists = texts["words"].combine_chunks()
    ends = np.concatenate([[0], np.cumsum(pc.list_value_length(lists).to_numpy(zero_copy_only=False))]).astype(np.int64)
    summed = np.concatenate([np.zeros((1, 2), np.int64), np.cumsum(per_word[lists.flatten().to_numpy()], 0)])
    sums = summed[ends[1:]] - summed[ends[:-1]]
    return (texts.select(["key", *PER_TEXT, "groups_sha256"]).append_column("n_best", pa.array(sums[:, 1]))
            .append_column("count_sum", pa.array(sums[:, 0])))


def default_files() -> tuple[str, str]:
    """The tokenizer files in the folder that ``TOKENIZER_DIR`` names."""
    return tuple(os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))


def align_tokens(documents: DataFrame, files: tuple[str, str], key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: its key; ``n_a``, ``n_b``, ``n_groups`` and ``n_links``; ``groups_sha256``, a
    digest of the groups as text (empty without tokens); ``n_best``, the links whose pair counts most
    among those with its B id over all documents; and ``count_sum``, the counts of all links' pairs."""
    kind = documents.schema[key].dataType.simpleString()
    counts = ", ".join(f"{name} long" for name in PER_TEXT)
    blocks = stored(documents.select(key, F.coalesce(F.col(text), F.lit("")).alias("text")).mapInArrow(
        lambda batches: _blocks(batches, files), f"block long, key {kind}, {counts}, groups_sha256 string, words array<int>, "
                                                 "pairs array<long>, counts array<long>, links array<int>, which array<int>"))
    seen = blocks.where("pairs is not null").select("block", F.posexplode(F.arrays_zip("pairs", "counts")).alias("at", "p")).select(
        "block", "at", F.col("p.pairs").alias("pair"), F.col("p.counts").alias("n"))
    totals = seen.groupBy("pair").agg(F.sum("n").alias("total")).withColumn("b", F.col("pair").bitwiseAND(F.lit(0xFFFFFFFF)))
    most = totals.groupBy("b").agg(F.max("total").alias("most"))
    ranked = totals.join(most, "b").select("pair", "total", (F.col("total") == F.col("most")).cast("long").alias("best"))
    values = seen.select("block", "at", "pair").join(ranked, "pair").select(F.col("block").alias("of"), "at", "total", "best")
    return (blocks.drop("pairs", "counts").groupBy("block").cogroup(values.groupBy("of"))
            .applyInArrow(_sums, f"key {kind}, {counts}, groups_sha256 string, n_best long, count_sum long")
            .withColumnRenamed("key", key))
