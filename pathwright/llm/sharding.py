"""Shards of nearly equal size from groups that stay whole, by best fit in decreasing size.

Groups of about the same size are interchangeable, so Spark counts the groups of each size class
(sizes within 0.2 % of each other) and the driver packs classes, of which there are at most some
ten thousand however large the input is. Classes enter in decreasing size; each fills the
bin with the least room that still takes one of its groups. A binary search over the capacity
finds the smallest one that needs no more than the wanted number of shards. Groups then find their
shard by their number within their class.

Equal texts are one group; NULL counts as empty. Copies that take more than one shard's fair share
can't stay whole in shards of equal size: they are dealt into parts, which stay whole instead.
"""

from __future__ import annotations

from bisect import bisect_left, insort

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pathwright.sources.storage import stored

from .numbering import number_within


#: Size classes for each factor e of size: 0.2 % apart, at most some ten thousand in all.
CLASSES = 500
#: Parts, for each shard that they would fill, into which the copies of a text are dealt if they
#: take more than a shard's fair share.
PARTS = 16


def best_fit(classes: list[tuple[int, float, int]], capacity: float) -> tuple[int, list[tuple[int, int, int, int]]]:
    """Pack ``(class, size, count)``, given in decreasing size, into bins of ``capacity``. Returns
    the number of bins and ``(class, first, last, bin)``: which of a class's items go where."""
    room: list[tuple[float, int]] = []  # kept in order, so that the tightest bin is found by bisection
    placed, bins = [], 0
    for name, size, count in classes:
        done = 0
        while done < count:
            at = bisect_left(room, (size, -1))
            if at == len(room):
                insort(room, (max(capacity, size), bins))
                bins += 1
                continue
            left, bin_ = room.pop(at)
            fit = min(count - done, max(1, int(left // size)))
            placed.append((name, done, done + fit - 1, bin_))
            done += fit
            insort(room, (left - fit * size, bin_))
    return bins, placed


def pack_into(classes: list[tuple[int, float, int]], shards: int) -> list[tuple[int, int, int, int]]:
    """The packing with the smallest capacity, to a millionth, that needs at most ``shards``."""
    total = sum(size * count for _, size, count in classes)
    low, high = total / shards, 2 * total / shards + max((size for _, size, _ in classes), default=0)
    while high - low > 1e-6 * total / shards:
        middle = (low + high) / 2
        low, high = (low, middle) if best_fit(classes, middle)[0] <= shards else (middle, high)
    return best_fit(classes, high)[1]


def shard(documents: DataFrame, shards: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: its key, ``size`` (UTF-8 bytes and one), ``text_crc32``, ``shard``
    and ``slot``, its place in the shard (0, 1, ...)."""
    body = F.coalesce(F.col(text), F.lit(""))
    rows = stored(documents.select(
        F.col(key).alias("row"), (F.octet_length(body) + 1).cast("long").alias("size"),
        F.crc32(body.cast("binary")).alias("text_crc32"), F.unhex(F.sha2(body.cast("binary"), 256)).alias("text")))
    fair = (rows.agg(F.sum("size")).first()[0] or 0) / shards
    # Fewer texts than there are shards can have copies that fill more than one shard.
    large = (rows.groupBy("text").agg(F.sum("size").alias("bytes")).where(F.col("bytes") > fair)
             .select("text", F.ceil(PARTS * F.col("bytes") / fair).alias("parts")))
    part = F.coalesce(F.pmod(F.xxhash64("row"), F.col("parts")), F.lit(0))
    group = ["text", "part", "spread"]
    rows = rows.join(F.broadcast(large), "text", "left").withColumn("part", part).drop("parts")
    rows = rows.withColumn("spread", F.xxhash64("text", "part"))

    groups = rows.groupBy("text", "part").agg(F.sum("size").alias("bytes"))
    groups = stored(number_within(groups.withColumn("class", F.floor(F.log("bytes") * CLASSES)), "class",
                                  ["text", "part"], "place"))
    sizes = groups.groupBy("class").agg(F.avg("bytes").alias("mean"), F.count("*").alias("n")).collect()
    placed = pack_into(sorted(((r["class"], r["mean"], r["n"]) for r in sizes), reverse=True), shards)
    ranges = rows.sparkSession.createDataFrame(placed, "of long, first long, last long, shard int")
    homes = groups.join(F.broadcast(ranges), (F.col("class") == F.col("of"))
                        & F.col("place").between(F.col("first"), F.col("last")))
    # "spread" makes both sides shuffle for the join, so that a large group can be split.
    homes = homes.select("text", "part", F.xxhash64("text", "part").alias("spread"), "shard")
    dealt = stored(rows.join(homes, group).select("row", "size", "text_crc32", "shard"))
    return number_within(dealt, "shard", ["row", "text_crc32"], "slot").select(
        F.col("row").alias(key), "size", "text_crc32", "shard", "slot")
