"""Lines that documents share, found batch by batch with levelled sorted runs.

A run is a bucketed, sorted table of line hashes: in how many documents of its batches each line
stands, and the largest key among them. Batches go from the largest keys down. A new batch first
loses the lines that a run already holds often enough (a merge anti-join: both sides are bucketed
alike), and the rest becomes a run of its own. Whenever a level is full, its runs are compacted into
one of the next level, so the number of runs grows with the logarithm of the batches.

A line's key is the line without ASCII white space at both ends, in ASCII lower case. Keys of at
least ``SHORTEST`` code points that at least ``DOCUMENTS`` documents hold lose all their lines but
those in the document with the largest key; lines are compared by 128-bit hashes. Rows that share a
document key are documents of their own for the count, and all rows with the largest key keep the
line. A NULL key counts as smaller than all others, a NULL text as empty.
"""

from __future__ import annotations

import uuid
from functools import reduce
from hashlib import blake2b

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pathwright.sources.storage import Workspace, stored

SHORTEST, DOCUMENTS = 20, 3
#: Batches in which a table is read, and runs of a level that are compacted into one.
BATCHES, FANOUT = 4, 2
#: Stands for a NULL document key.
NO_KEY = -(1 << 63)
SPACE = b" \t\n\v\f\r"


def line_hash(line: bytes) -> bytes | None:
    """The hash of a line's key; None for a key that is too short to count."""
    key = line.strip(SPACE).lower()
    if len(key) < SHORTEST or (len(key) < 4 * SHORTEST and len(key.decode()) < SHORTEST):
        return None
    return blake2b(key, digest_size=16).digest()


@F.arrow_udf(T.ArrayType(T.BinaryType()))
def _hashes(texts: pa.Array) -> pa.Array:
    """The different line hashes of each text."""
    found = ({line_hash(line) for line in text.split(b"\n")} - {None} for text in texts.to_pylist())
    return pa.array([list(lines) for lines in found], pa.list_(pa.binary()))


@F.arrow_udf(T.StructType().add("text", "string").add("n_lines", "long").add("n_dropped", "long"))
def _without(texts: pa.Array, dropped: pa.Array) -> pa.Array:
    """Texts without the lines whose hashes are given."""
    def cut(text: bytes, gone: list[bytes] | None) -> dict:
        lines = text.split(b"\n")
        kept = [line for line in lines if line_hash(line) not in gone] if gone else lines
        return {"text": b"\n".join(kept).decode(), "n_lines": len(lines), "n_dropped": len(lines) - len(kept)}

    return pa.array([cut(text, gone and set(gone)) for text, gone in zip(texts.to_pylist(), dropped.to_pylist())],
                    pa.struct([("text", pa.string()), ("n_lines", pa.int64()), ("n_dropped", pa.int64())]))


def merged(first: DataFrame, second: DataFrame) -> DataFrame:
    """The lines of two runs, each once. Runs are bucketed alike, so their rows don't move."""
    other = second.withColumnsRenamed({"documents": "more", "last": "later"})
    return first.join(other, "line", "full_outer").select(
        "line", (F.coalesce("documents", F.lit(0)) + F.coalesce("more", F.lit(0))).alias("documents"),
        F.greatest("last", "later").alias("last"))


class Runs:
    """Levels of sorted runs (``line, documents, last``), kept in a workspace and, as bucketed
    tables, in the session's catalog until ``close``."""

    def __init__(self, space: Workspace, fanout: int = FANOUT):
        self.space, self.fanout = space, fanout
        self.buckets = int(space.spark.conf.get("spark.sql.shuffle.partitions"))
        self.levels: list[list[DataFrame]] = []
        self.names: list[str] = []

    def add(self, batch: DataFrame, enough: int = DOCUMENTS) -> None:
        """Add a batch (``line, document``) whose documents have no larger keys than those of earlier
        batches. Lines that a run already holds ``enough`` times are left out."""
        lines = batch.groupBy("line").agg(F.count("*").alias("documents"), F.max("document").alias("last"))
        for run in sum(self.levels, []):
            lines = lines.join(run.where(F.col("documents") >= enough), "line", "left_anti")
        self._push(lines, 0)

    def _push(self, lines: DataFrame, level: int) -> None:
        if level == len(self.levels):
            self.levels.append([])
        self.levels[level].append(self._written(lines))
        if len(self.levels[level]) == self.fanout:
            full, self.levels[level] = self.levels[level], []
            self._push(reduce(merged, full), level + 1)

    def _written(self, lines: DataFrame) -> DataFrame:
        name = f"line_run_{uuid.uuid4().hex}"
        (lines.repartition(self.buckets, "line").write.bucketBy(self.buckets, "line").sortBy("line")
         .option("path", self.space.path()).saveAsTable(name))
        self.names.append(name)
        return self.space.spark.table(name)

    def lines(self) -> DataFrame:
        """Every line once."""
        return reduce(merged, sum(self.levels, []))

    def close(self) -> None:
        for name in self.names:
            self.space.spark.sql(f"DROP TABLE IF EXISTS {name}")


def shared_lines(documents: DataFrame, key: str, text: str, batches: int = BATCHES) -> DataFrame:
    """``document, lines``: the hashes of the lines that each document loses, if any."""
    number = F.coalesce(F.col(key).cast("long"), F.lit(NO_KEY))
    cuts = documents.select(number.alias("n")).approxQuantile("n", [i / batches for i in range(1, batches)], 0.01)
    batch = sum((F.col("document") < F.lit(cut)).cast("int") for cut in cuts) if cuts else F.lit(0)
    found = documents.select(number.alias("document"), _hashes(F.coalesce(F.col(text), F.lit("")).cast("binary")).alias("lines"))
    with Workspace(documents.sparkSession) as space:
        held = space.table(found.where(F.size("lines") > 0).withColumn("batch", batch), "batch")
        runs = Runs(space)
        try:
            for k in range(batches):
                runs.add(held.where(F.col("batch") == k).select("document", F.explode("lines").alias("line")))
            # The extra key makes both sides shuffle for the join, so that a frequent line can be split.
            spread = F.xxhash64("line").alias("spread")
            common = runs.lines().where(F.col("documents") >= DOCUMENTS).select("line", "last", spread)
            lost = (held.select("document", F.explode("lines").alias("line")).select("*", spread)
                    .join(common, ["line", "spread"]).where("document <> last"))
            return stored(lost.groupBy("document").agg(F.collect_set("line").alias("lines")))
        finally:
            runs.close()


def drop_shared_lines(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: its key, the text that is left, ``n_lines`` before and ``n_dropped``.
    The key must be a whole number."""
    lost = shared_lines(documents, key, text)
    rows = documents.select(F.col(key), F.coalesce(F.col(key).cast("long"), F.lit(NO_KEY)).alias("_document"),
                            F.coalesce(F.col(text), F.lit("")).cast("binary").alias("_text"))
    joined = rows.join(lost.withColumnRenamed("document", "_document"), "_document", "left")
    # Spark repeats a deterministic function in each expression that uses its result.
    return joined.select(key, _without.asNondeterministic()("_text", "lines").alias("_left")).select(key, "_left.*")
