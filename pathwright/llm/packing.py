"""Training batches with little padding: optimal length buckets, then batches by token budget.

The number of texts of each length, at most one entry per length up to the longest sequence, is
all that the bucket search needs. It finds, by dynamic programming, the bucket lengths with the
least padding over the whole corpus. Batches then form inside each bucket: as many sequences as
fit the token budget at the bucket's length.

Texts above the longest sequence are cut into sequences in order; nothing is dropped. Texts
without words (NULL ones too) take no place in a batch: bucket and batch are NULL.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pathwright.sources.storage import stored

from . import tokens
from .numbering import number_within


def bucket_lengths(histogram: dict[int, int], buckets: int) -> list[int]:
    """The at most ``buckets`` lengths to which padding every sequence up costs the least."""
    lengths = np.array(sorted(histogram), np.float64)
    if not len(lengths):
        return []
    count = np.cumsum([0, *(histogram[int(n)] for n in lengths)], dtype=np.float64)
    cost = np.concatenate([[0], lengths * count[1:]])  # one bucket for the first k lengths
    choices = []
    for _ in range(min(buckets, len(lengths)) - 1):
        best, chosen = np.zeros(len(cost)), np.zeros(len(cost), int)
        for k in range(1, len(cost)):
            options = cost[:k] + lengths[k - 1] * (count[k] - count[:k])
            chosen[k] = int(np.argmin(options))
            best[k] = options[chosen[k]]
        choices.append(chosen)
        cost = best
    out, k = [], len(lengths)
    for chosen in reversed(choices):
        out.append(int(lengths[k - 1]))
        k = chosen[k]
        if not k:
            return out[::-1]
    return [int(lengths[k - 1]), *out[::-1]]


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0))


def pack(documents: DataFrame, key: str = "doc_id", length: Column | None = None, longest: int = 2048,
         buckets: int = 8, token_budget: int = 65_536) -> DataFrame:
    """One row per sequence: its document's key, ``sequence`` (0, 1, ... within the document),
    ``start`` and ``n_tokens`` in the document, ``padded_length`` (its bucket) and ``batch``
    (within the bucket). Without ``length``, a column of token counts, words of ``text`` count.
    Rows that repeat a key are packed one by one."""
    if not 0 < longest <= token_budget or buckets < 1:
        raise ValueError("a batch must hold at least one sequence")
    length = word_count(F.col("text")) if length is None else length
    rows = documents.select(F.col(key).alias("row"), F.greatest(length.cast("long"), F.lit(0).cast("long")).alias("total"))
    starts = F.sequence(F.lit(0).cast("long"), F.greatest(F.col("total") - 1, F.lit(0)), F.lit(longest).cast("long"))
    sequences = stored(rows.select("row", "total", F.posexplode(starts).alias("sequence", "start")).select(
        "row", "sequence", "start", F.least(F.col("total") - F.col("start"), F.lit(longest)).alias("n_tokens")))
    histogram = {r["n_tokens"]: r["count"] for r in sequences.where("n_tokens > 0").groupBy("n_tokens").count().collect()}
    bounds = bucket_lengths(histogram, buckets)
    padded = F.lit(None).cast("long")
    for bound in reversed(bounds):
        padded = F.when(F.col("n_tokens") <= bound, F.lit(bound).cast("long")).otherwise(padded)
    sequences = sequences.withColumn("padded_length", F.when(F.col("n_tokens") > 0, padded))
    placed = number_within(sequences.where("n_tokens > 0"), "padded_length", ["row", "sequence"], "place")
    per_batch = F.floor(F.lit(token_budget) / F.col("padded_length"))
    columns = [F.col("row").alias(key), "sequence", "start", "n_tokens", "padded_length"]
    return placed.select(*columns, F.floor(F.col("place") / per_batch).alias("batch")).unionByName(
        sequences.where("n_tokens = 0").select(*columns, F.lit(None).cast("long").alias("batch")))


def pack_tokens(documents: DataFrame, tokenizer: str | None = None, key: str = "doc_id", text: str = "text", **limits: int) -> DataFrame:
    """``pack`` by the tokens that the tokenizer file ``tokenizer`` makes of each text."""
    # Stored, so that the texts are encoded once.
    counted = stored(documents.select(key, F.size(tokens.encode(F.col(text), tokenizer or tokens.default_file())).alias("length")))
    return pack(counted, key, F.col("length"), **limits)
