"""Near duplicates: a join of texts by the Jaccard similarity of their five-word runs.

MinHash banding finds candidates. Each tree has signatures of its own, and texts whose signatures
begin alike meet in one branch. The prefix that must agree has one length for all texts: the longest
at which a pair at the threshold meets with the target recall. Branches that hold the same texts in
several trees are looked at once. All texts of a branch are then compared by their whole sets of
runs, so only true links count.

Texts with equal sets are one node of the join, so copies cost nothing. Large branches are dealt
into blocks, and tasks compare pairs of blocks and return sums for each text, never pairs.

A text of under five words has one run, all its words; texts without words (NULL ones too) are
copies of each other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pathwright.sources.storage import stored

from .components import components
from .hashing import mix, shingles, slices, word_hashes

WIDTH = 5
TREES, DEPTH = 10, 8
#: Stands for NULL keys, whose documents count as one document if their texts are equal.
NO_KEY = -(1 << 63)
#: Texts of a branch that one task compares with as many others.
BLOCK = 512


def prefix_length(threshold: float, recall: float, trees: int = TREES, depth: int = DEPTH) -> int:
    """The longest prefix at which pairs at ``threshold`` meet in a tree with probability ``recall``."""
    while depth > 1 and 1 - (1 - threshold ** depth) ** trees < recall:
        depth -= 1
    return depth


def _runs(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Position of the first text, the hashes of all runs and where each text's runs begin, for
    consecutive parts of ``texts``."""
    for at, some in slices(texts):
        words, begins = word_hashes(some)
        runs, first = shingles(words, begins, WIDTH)
        short = np.flatnonzero((np.diff(first) == 0) & (np.diff(begins) > 0))
        if len(short):
            whole = [mix(words[begins[k]:begins[k + 1]] * np.arange(3, 2 * WIDTH + 1, 2, dtype=np.uint64)[:begins[k + 1] - begins[k]]).sum()
                     for k in short]
            runs = np.insert(runs, first[short], whole)
            first = first + np.searchsorted(short, np.arange(len(first)), "left")
        yield at, runs, first


def _signatures(batches: Iterator[pd.DataFrame], depth: int) -> Iterator[pd.DataFrame]:
    """Per text: a 128-bit name of its set of runs, and the hashed prefix of its signature in each tree."""
    factors = mix(np.arange(1, TREES * depth + 1, dtype=np.uint64)) | np.uint64(1)
    for rows in batches:
        names = np.zeros((len(rows), 2), np.uint64)
        prefixes = np.zeros((len(rows), TREES), np.uint64)
        for at, runs, first in _runs(pa.array(rows["text"], pa.binary())):
            has = np.flatnonzero(np.diff(first))
            if not len(has):
                continue
            for tree in range(TREES):
                prefix = np.full(len(has), tree + 1, np.uint64)
                for factor in factors[tree * depth:(tree + 1) * depth]:
                    prefix = mix(prefix ^ np.minimum.reduceat(runs * factor, first[has]))
                prefixes[at + has, tree] = prefix
            for k in has:
                distinct = np.unique(runs[first[k]:first[k + 1]])
                names[at + k] = mix(distinct).sum(), mix(distinct ^ factors[0]).sum()
        names = names.view(np.int64)
        yield pd.DataFrame({"row": rows["row"], "name1": names[:, 0], "name2": names[:, 1],
                            "prefixes": list(prefixes.view(np.int64)) if len(rows) else []})


def _sets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The distinct runs of each text."""
    for rows in batches:
        for at, runs, first in _runs(pa.array(rows["text"], pa.binary())):
            some = rows.iloc[at:at + len(first) - 1].drop(columns="text")
            yield some.assign(runs=[np.unique(runs[a:b]).view(np.int64) for a, b in zip(first, first[1:])])


def _overlaps(sets: list[np.ndarray]) -> np.ndarray:
    """How many runs each two of the sets share."""
    who = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, column, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = times[column] > 1
    who, column = who[shared], (np.cumsum(times > 1) - 1)[column[shared]]
    order = np.argsort(column, kind="stable")
    who, column = who[order], column[order]
    out = np.zeros((len(sets), len(sets)), np.float32)
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, 4096):
        a, b = np.searchsorted(column, [start, start + 4096])
        part = np.zeros((len(sets), min(4096, int(column[-1]) + 1 - start)), np.float32)
        part[who[a:b], column[a:b] - start] = 1
        out += part @ part.T
    return out


def _compare(branch: int, first: int, second: int, group: pd.DataFrame, threshold: float) -> pd.DataFrame | None:
    """Links between two blocks of a branch, or within one: for each text with a link, the copies
    it is linked to here, and the smallest text of its component."""
    sets = group["runs"].tolist()
    sizes = np.array([len(s) for s in sets], np.float32)
    both = _overlaps(sets)
    linked = both >= threshold * (sizes[:, None] + sizes - both) - 1e-3
    np.fill_diagonal(linked, False)
    if first != second:
        block = group["block"].to_numpy()
        linked &= block[:, None] != block
    a, b = np.nonzero(linked)
    if not len(a):
        return None
    # A pair that meets in several branches counts in the first of them.
    branches = np.stack(group["branches"].to_list())
    same = (branches[a] == branches[b]) & (branches[a] != 0)
    once = branches[a, same.argmax(1)] == branch
    links = np.bincount(a[once], group["copies"].to_numpy()[b[once]], len(sets)).astype(np.int64)
    root = np.arange(len(sets))
    while True:
        lower = root.copy()
        np.minimum.at(lower, a, root[b])
        if (lower == root).all():
            break
        root = lower
    has = np.flatnonzero(linked.any(1))
    rows = group["row"].to_numpy()
    return pd.DataFrame({"a": rows[has], "b": rows[root[has]], "links": links[has]})


def _links(batches: Iterator[pd.DataFrame], threshold: float) -> Iterator[pd.DataFrame]:
    """Compare each group of rows with the same branch and blocks; the rows come in that order."""
    key, held = None, []

    def close() -> Iterator[pd.DataFrame]:
        if held and (found := _compare(*key, pd.concat(held), threshold)) is not None:
            yield found

    for rows in batches:
        keys = rows[["branch", "first", "second"]].to_numpy()
        cuts = [0, *(np.flatnonzero((keys[1:] != keys[:-1]).any(1)) + 1), len(rows)]
        out = []
        for lo, hi in zip(cuts, cuts[1:]):
            if hi > lo and key != (now := tuple(keys[lo])):
                out += close()
                key, held = now, []
            held.append(rows.iloc[lo:hi])
        if out:
            yield pd.concat(out)
    yield from close()


def near_duplicates(documents: DataFrame, key: str = "doc_id", text: str = "text", threshold: float = 0.8,
                    recall: float = 0.99) -> DataFrame:
    """One row per document: its key, ``class_id`` (the smallest key among the texts that links
    connect with it) and ``n_links``, the other documents that are at least ``threshold`` similar.
    A link at the threshold is found with probability ``recall``, a closer one more surely. The key
    must be a whole number."""
    number = F.coalesce(F.col(key).cast("long"), F.lit(NO_KEY))
    rows = documents.select(number.alias("row"), F.coalesce(F.col(text), F.lit("")).cast("binary").alias("text"))
    depth = prefix_length(threshold, recall)
    name = ["name1", "name2"]
    signed = stored(rows.mapInPandas(lambda b: _signatures(b, depth), "row long, name1 long, name2 long, prefixes array<long>"))
    nodes = stored(signed.groupBy(*name).agg(F.count("*").alias("copies"), F.min(F.struct("row", "prefixes")).alias("n"))
                   .select(*name, "copies", F.col("n.row").alias("row"), F.col("n.prefixes").alias("prefixes")))

    # Branches with at least two texts, one of those with the same texts.
    met = nodes.where("name1 <> 0 or name2 <> 0").select("row", "copies", F.posexplode("prefixes").alias("tree", "branch"))
    branches = (met.groupBy("branch").agg(F.count("*").alias("n"), F.bit_xor(F.xxhash64("row")).alias("texts"),
                                          F.bit_xor(F.xxhash64("row", F.lit(1))).alias("again"))
                .where("n > 1").groupBy("n", "texts", "again").agg(F.min("branch").alias("branch"))
                .select("branch", F.ceil(F.col("n") / BLOCK).cast("int").alias("blocks"), F.xxhash64("branch", F.lit(1)).alias("spread")))
    places = (met.withColumn("spread", F.xxhash64("branch", F.lit(1))).join(branches, ["branch", "spread"])
              .groupBy("row", "copies").agg(F.collect_list(F.struct("tree", "branch", "blocks")).alias("places")))
    # A row that repeats a key would bring its text twice.
    texts = rows.join(places, "row").dropDuplicates(["row"])
    kinds = "places array<struct<tree:int,branch:long,blocks:int>>"
    sets = texts.select("row", "copies", "places", "text").mapInPandas(_sets, f"row long, copies long, {kinds}, runs array<long>")
    in_tree = F.transform(F.sequence(F.lit(0), F.lit(TREES - 1)), lambda t: F.coalesce(F.try_element_at(F.transform(
        F.filter("places", lambda p: p["tree"] == t), lambda p: p["branch"]), F.lit(1)), F.lit(0)))
    block = F.pmod(F.xxhash64("row", F.lit(2)), F.col("place.blocks")).cast("int")
    groups = (sets.select("row", "copies", "runs", in_tree.alias("branches"), F.explode("places").alias("place"))
              .withColumn("block", block)
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("place.blocks") - 1)))
              .select(F.col("place.branch").alias("branch"), F.least("block", "other").alias("first"),
                      F.greatest("block", "other").alias("second"), "block", "row", "copies", "branches", "runs"))
    order = ["branch", "first", "second"]
    links = stored(groups.repartition(*order).sortWithinPartitions(*order, "row")
                   .mapInPandas(lambda b: _links(b, threshold), "a long, b long, links long"))

    spread = F.xxhash64(*name).alias("spread")
    counts = links.groupBy(F.col("a").alias("row")).agg(F.sum("links").alias("links"))
    classes = components(links).withColumnRenamed("node", "row")
    known = (nodes.join(counts, "row", "left").join(classes, "row", "left")
             .select(*name, spread, F.coalesce("component", "row").alias("class_id"),
                     (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links")))
    return signed.select("row", *name, spread).join(known, [*name, "spread"]).select(
        *(F.nullif(c, F.lit(NO_KEY)).alias(name) for c, name in (("row", key), ("class_id", "class_id"))), "n_links")
