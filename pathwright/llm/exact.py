"""Exact duplicates by content-defined chunks.

Each text, without ASCII white space, is cut where its own bytes say so. Chunks are deduplicated
to identifiers, which are verified byte by byte, and texts are compared as ordered lists of
identifiers; so a long text is moved once, in parts, and never as a whole.

A NULL text counts as empty, and all empty texts are equal. Of equal texts, the longest original
stays, then the one with the smallest key.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b, sha256

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pathwright.sources.storage import stored

from .hashing import BASE, INVERSE, _power, mix

SPACE = b" \t\n\v\f\r"
#: Bytes that decide on a cut, mean chunk size, and the sizes between which all chunks lie.
WINDOW, MEAN, SHORTEST, LONGEST = 48, 1 << 13, 1 << 11, 1 << 16


def chunks(text: bytes) -> list[bytes]:
    """Cut a text where the hash of the last bytes is a multiple of the mean size."""
    if len(text) <= SHORTEST:
        return [text]
    sums = np.zeros(len(text) + 1, np.uint64)
    np.cumsum((np.frombuffer(text, np.uint8) + np.uint64(1)) * _power(BASE, len(text)), out=sums[1:])
    seen = mix((sums[WINDOW:] - sums[:-WINDOW]) * _power(INVERSE, len(text))[:len(text) - WINDOW + 1])
    out, start = [], 0
    for cut in [*(np.flatnonzero(seen % np.uint64(MEAN) == 0) + WINDOW).tolist(), len(text)]:
        while cut - start > LONGEST:
            out.append(text[start:start + LONGEST])
            start += LONGEST
        if cut - start >= SHORTEST or cut == len(text) > start:
            out.append(text[start:cut])
            start = cut
    return out


def chunk_id(chunk: bytes) -> int:
    return int.from_bytes(blake2b(chunk, digest_size=8).digest(), "little", signed=True)


def _recipes(batches: Iterator[pd.DataFrame], identify) -> Iterator[pd.DataFrame]:
    for rows in batches:
        plain = [text.translate(None, SPACE) for text in rows["text"]]
        yield pd.DataFrame({
            "row": rows["row"], "chars": rows["chars"], "text_sha256": [sha256(t).hexdigest() for t in plain],
            "recipe": [np.array([identify(c) for c in chunks(t)], np.int64) for t in plain]})


def _pieces(batches: Iterator[pd.DataFrame], identify) -> Iterator[pd.DataFrame]:
    for rows in batches:
        for lo in range(0, len(rows), 1000):
            found = {c for text in rows["text"].iloc[lo:lo + 1000] for c in chunks(text.translate(None, SPACE))}
            yield pd.DataFrame({"id": [identify(c) for c in found], "chunk": list(found)})


def group_equal(documents: DataFrame, key: str = "doc_id", text: str = "text", identify=chunk_id) -> DataFrame:
    """One row per document: its key, ``keep_id`` (the key that stays of its group),
    ``group_size``, ``kept`` and ``text_sha256`` of the text without white space.

    ``identify`` maps a chunk to a 64-bit identifier. Texts holding a chunk whose identifier
    another chunk shares are told apart by their digests as well.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    kind = documents.schema[key].dataType.simpleString()
    rows = documents.select(F.col(key).alias("row"), body.cast("binary").alias("text"),
                            F.length(body).cast("long").alias("chars"))
    recipes = stored(rows.mapInPandas(lambda b: _recipes(b, identify),
                                      f"row {kind}, chars long, text_sha256 string, recipe array<long>"))
    shared = (rows.mapInPandas(lambda b: _pieces(b, identify), "id long, chunk binary")
              .groupBy("id").agg(F.min("chunk").alias("least"), F.max("chunk").alias("most"))
              .where("least <> most").select("id"))
    unsure = (recipes.select("text_sha256", F.explode("recipe").alias("id")).join(shared, "id", "left_semi")
              .select("text_sha256", F.col("text_sha256").alias("digest")).distinct())
    recipes = stored(recipes.join(unsure, "text_sha256", "left").withColumn("digest", F.coalesce("digest", F.lit(""))))

    group = ["recipe", "digest"]
    best = F.min_by("row", F.struct(-F.col("chars"), F.col("row")))
    groups = recipes.groupBy(*group).agg(best.alias("keep_id"), F.count("*").alias("group_size"))
    # The extra key makes both sides shuffle for the join, so that a large group can be split.
    spread = F.xxhash64(*group).alias("spread")
    return (recipes.select("*", spread).join(groups.select("*", spread), [*group, "spread"])
            .select(F.col("row").alias(key), "keep_id", "group_size",
                    F.col("row").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"))
