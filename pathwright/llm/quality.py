"""Quality rules: measures of single texts, then lines that a host repeats across documents.

Lines are normalised (lower case, single spaces) and hashed. A line that more than a set share of
a host's different texts carry is page furniture; it is removed, and a document left with too little
of its text is rejected. The rule is the same for hosts of all sizes.

Near copies must not make their own lines look like furniture. So each text has a sketch, four
min-hashes of its five-word runs, which two texts of Jaccard similarity J share with a probability of
J**4. A line counts only if the texts that carry it have as many sketches as texts that are less
similar than near copies would have.

A NULL text counts as empty, a NULL host as a host of its own. Rows are judged by their own text, also
if they have no key or share it with others.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pathwright.sources.storage import stored

from .hashing import mix, shingles, slices, word_hashes

SPACE = b" \t\n\v\f\r"
SYMBOLS = b"#*$%&|<>"
#: Odd factors that turn one hash of a run of words into several.
SKETCH = mix(np.arange(1, 5, dtype=np.uint64)) | np.uint64(1)
MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def repeated_words(words: list[bytes]) -> int:
    """Words inside three-word windows that the text holds at least twice."""
    windows = list(zip(words, words[1:], words[2:]))
    if len(set(windows)) == len(windows):
        return 0
    times = Counter(windows)
    covered = end = 0
    for at, window in enumerate(windows):
        if times[window] > 1:
            covered += at + 3 - max(at, end)
            end = at + 3
    return covered


def normal_line(line: bytes) -> int:
    """Hash of a line without regard to case and spacing."""
    plain = b" ".join(line.decode("utf-8", "replace").lower().encode().split())
    return int.from_bytes(blake2b(plain, digest_size=8).digest(), "little", signed=True)


def sketches(texts: pa.Array) -> np.ndarray:
    """For each text, a hash of the min-hashes of its five-word runs; of all its words if it has fewer."""
    out = np.zeros(len(texts), np.uint64)
    for at, some in slices(texts):
        words, begins = word_hashes(some)
        runs, first = shingles(words, begins, 5)
        has = np.flatnonzero(np.diff(first))
        if len(has):
            for factor in SKETCH:
                out[at + has] = mix(out[at + has] ^ np.minimum.reduceat(runs * factor, first[has]))
        for k in np.flatnonzero((np.diff(first) == 0) & (np.diff(begins) > 0)):
            out[at + k] = np.bitwise_xor.reduce(words[begins[k]:begins[k + 1]])
    return out.view(np.int64)


def _measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for rows in batches:
        for lo in range(0, len(rows), 1000):
            some = rows.iloc[lo:lo + 1000]
            found = []
            for text in some["text"]:
                words = text.split()
                lines = [line for line in text.split(b"\n") if line.strip()]
                found.append((
                    len(words), len(text) - len(text.translate(None, SYMBOLS)),
                    len(lines) - len(set(lines)), repeated_words(words),
                    np.array([normal_line(line) for line in lines], np.int64),
                    np.array([len(line.split()) for line in lines], np.int32)))
            out = pd.DataFrame(found, columns=["n_words", "n_symbols", "n_dup_lines", "n_repeat_words",
                                               "lines", "line_words"])
            out.insert(0, "row", some["row"].to_numpy())
            out["word_chars"] = some["visible"].to_numpy()
            out["host"] = some["host"].to_numpy()
            out["content"] = some["content"].to_numpy()
            out["sketch"] = sketches(pa.array(some["text"], pa.binary()))
            yield out


def measure(documents: DataFrame, key: str = "doc_id", text: str = "text", host: str = "source") -> DataFrame:
    """One row per document: ``row`` (its key), ``host``, the measures, its line hashes, the words
    in each line, ``content``, a hash of the text, and ``sketch``, which near copies mostly share."""
    body = F.coalesce(F.col(text), F.lit(""))
    visible = F.length(F.translate(body, SPACE.decode(), ""))
    rows = documents.select(F.col(key).alias("row"), F.coalesce(F.col(host).cast("string"), F.lit("")).alias("host"),
                            body.cast("binary").alias("text"), F.xxhash64(body).alias("content"), visible.cast("long").alias("visible"))
    return rows.mapInPandas(_measure, f"""
        row {documents.schema[key].dataType.simpleString()}, host string, n_words long, word_chars long,
        n_symbols long, n_dup_lines long, n_repeat_words long, lines array<long>, line_words array<int>,
        content long, sketch long""")


def furniture(measured: DataFrame, max_share: float, min_documents: int, near_copies: float) -> DataFrame:
    """``host, line``: lines in more than ``max_share`` of the host's different texts and in at least
    ``min_documents`` with different sketches, unless these texts are mostly near copies."""
    # Of texts whose pairs have similarity J, a part of 2 J / (1 + J) of each is common to all.
    own = 1 - (2 * near_copies / (1 + near_copies)) ** len(SKETCH)
    per_line = (measured.select("host", "content", "sketch", F.explode(F.array_distinct("lines")).alias("line")).distinct()
                .groupBy("host", "line", "sketch").agg(F.count("*").alias("texts"))
                .groupBy("host", "line").agg(F.sum("texts").alias("texts"), F.count("*").alias("sketches"))
                .where((F.col("sketches") >= min_documents) & (F.col("sketches") >= own * F.col("texts"))))
    hosts = measured.select("host", "content").distinct().groupBy("host").agg(F.count("*").alias("all"))
    return (per_line.join(hosts, "host").where(F.col("texts") > max_share * F.col("all"))
            .select("host", "line"))


def judge(documents: DataFrame, key: str = "doc_id", text: str = "text", host: str = "source",
          max_share: float = 0.02, min_documents: int = 5, min_left: float = 0.3, near_copies: float = 0.8) -> DataFrame:
    """One row per document: its key, the measures, ``n_removed_words``, ``removed_lines`` (hashes
    of its furniture lines), ``base_failed`` (under 50 words, or more than half of them repeated)
    and ``kept`` (false for those, and where under ``min_left`` of the words remain)."""
    measured = stored(measure(documents, key, text, host).withColumn("at", F.monotonically_increasing_id()))
    lines = measured.select("at", "host", F.explode(F.arrays_zip("lines", "line_words")).alias("l")).select(
        "at", "host", F.col("l.lines").alias("line"), F.col("l.line_words").alias("words"))
    # The extra key makes both sides shuffle for the join, so that a frequent line can be split.
    both = F.xxhash64("host", "line").alias("pair")
    removed = (lines.select("*", both)
               .join(furniture(measured, max_share, min_documents, near_copies).select("*", both), ["host", "line", "pair"], "left_semi")
               .groupBy("at").agg(F.sum("words").alias("gone"), F.collect_set("line").alias("removed_lines")))
    base_failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    gone = F.coalesce("gone", F.lit(0))
    return (measured.join(removed, "at", "left")
            .select(F.col("row").alias(key), *MEASURES, base_failed.alias("base_failed"),
                    (~base_failed & (F.col("n_words") - gone >= min_left * F.col("n_words"))).alias("kept"),
                    gone.alias("n_removed_words"), "removed_lines"))
