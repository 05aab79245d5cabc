"""Secret scans: credentials by pattern, and weaker candidates by what stands near them.

Three patterns report on their own: assignments to a password-like name, access identifiers and
long hexadecimal strings. A credential often comes in parts, though, and some parts say little
alone. Within ``SCOPE`` characters of complementary parts they are reported too: a bare string of
40 key characters near an access identifier, and the address of a service near both an access
identifier and a secret.

Everything works inside the row: matches are found by splitting the text at a pattern, and parts
are linked by an interval join over the text's few matches. NULL texts have no spans. Positions
count code points; ends are exclusive.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Kind, pattern, the group whose length decides, and its least length. Where a whole run of
#: characters matches, the pattern itself asks for the length.
BASE = (
    ("assign", r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 1, 12),
    ("access", r"AKIA[A-Z0-9]{14,}", 0, 18),
    ("hex", r"[0-9a-f]{16,}", 0, 16),
)
#: ``=`` may stand before a key, as in ``NAME=value``, but not after one.
KEY = ("key", r"(?<![A-Za-z0-9+/])[A-Za-z0-9+/]{40}(?![A-Za-z0-9+/=])", 0, 40)
ENDPOINT = ("endpoint", r"https?://[A-Za-z0-9.-]+[^\s\"'<>]*", 0, 8)
KINDS = [*(name for name, *_ in BASE), KEY[0], ENDPOINT[0]]
#: Characters between parts that belong together.
SCOPE = 400
NONE = "cast(array() as array<struct<start:int,rank:int,end:int,kind:string>>)"


def matches(text: Column, kind: str, pattern: str, group: int, least: int) -> Column:
    """Leftmost non-overlapping matches of ``pattern`` as spans, of those whose ``group`` has at
    least ``least`` characters."""
    found = F.arrays_zip(
        F.transform(F.split(text, pattern), F.length).alias("before"),
        F.transform(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.length).alias("whole"),
        F.transform(F.regexp_extract_all(text, F.lit(pattern), F.lit(group)), F.length).alias("part"))

    def step(state: Column, m: Column) -> Column:
        start = state["at"] + m["before"]
        end = start + F.coalesce(m["whole"], F.lit(0))
        span = F.struct(start.alias("start"), F.lit(KINDS.index(kind)).alias("rank"), end.alias("end"),
                        F.lit(kind).alias("kind"))
        spans = F.when(m["part"] >= least, F.concat(state["spans"], F.array(span))).otherwise(state["spans"])
        return F.struct(end.alias("at"), spans.alias("spans"))

    begin = F.struct(F.lit(0).alias("at"), F.expr(NONE).alias("spans"))
    return F.when(F.regexp_like(text, F.lit(pattern)), F.aggregate(found, begin, step, lambda s: s["spans"])).otherwise(
        F.expr(NONE))


def _near(one: Column, others: Column, gap: int) -> Column:
    return F.exists(others, lambda o: (one["start"] < o["end"] + gap) & (o["start"] < one["end"] + gap))


def scan(text: Column) -> Column:
    """``struct<base, linked>``: spans (``start``, ``rank``, ``end``, ``kind``) that the patterns
    report, and those that only their neighbours make credible, each in order."""
    text = F.coalesce(text, F.lit(""))
    base = F.sort_array(F.concat(*(matches(text, *rule) for rule in BASE)))

    def link(found: Column) -> Column:
        """Within one text: ``found`` are the spans of the patterns."""
        identifiers = F.filter(found, lambda s: s["kind"] == "access")
        keys = F.filter(matches(text, *KEY), lambda k: _near(k, identifiers, SCOPE) & ~_near(k, found, 0))

        def endpoints(keys: Column) -> Column:
            secrets = F.concat(keys, F.filter(found, lambda s: s["kind"] != "access"))
            return F.concat(keys, F.filter(
                matches(text, *ENDPOINT), lambda e: _near(e, identifiers, SCOPE) & _near(e, secrets, SCOPE)))

        return F.when(F.size(identifiers) > 0, F.sort_array(_let(keys, endpoints))).otherwise(F.expr(NONE))

    return _let(base, lambda found: F.struct(found.alias("base"), link(found).alias("linked")))


def _let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once."""
    return F.element_at(F.transform(F.array(value), body), 1)


def written(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def redact(text: Column, spans: Column, mask: str = "[secret]") -> Column:
    """``text`` with every span of ``spans``, given in order, replaced by ``mask``; spans that
    overlap count as one."""
    def step(state: Column, s: Column) -> Column:
        between = F.substring(text, state["at"] + 1, s["start"] - state["at"])
        return F.when(s["start"] >= state["at"], F.struct(
            s["end"].alias("at"), F.concat(state["out"], F.array(between, F.lit(mask))).alias("out"))).otherwise(
            F.struct(F.greatest(state["at"], s["end"]).alias("at"), state["out"].alias("out")))

    begin = F.struct(F.lit(0).alias("at"), F.expr("cast(array() as array<string>)").alias("out"))
    rest = lambda s: F.array_join(F.concat(s["out"], F.array(F.substring(text, s["at"] + 1, F.length(text)))), "")
    return F.when(F.size(spans) > 0, F.aggregate(spans, begin, step, rest)).otherwise(text)


def all_spans(found: Column) -> Column:
    return F.sort_array(reduce(lambda a, b: F.concat(a, b), (found["base"], found["linked"])))
