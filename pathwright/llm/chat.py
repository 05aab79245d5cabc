"""Chat formatting: turns of typed content parts become one marked-up string with a loss mask.

A turn is ``<turn>role<text>content</turn>`` and a newline. Text parts stand as they are; an
image, audio or document part becomes a placeholder such as ``<image>``, with its reference and
its expanded token count listed beside the string. Control strings inside texts and roles get a
backslash after their ``<`` (one more where there are some), which ``unescape`` takes away again.

Turns are ordered by ``turn``, ties by role and text; repeated rows stay repeated. NULL roles and
texts count as empty, and a part of an unknown type as a document. NULL conversation ids form one
conversation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Types of parts that become placeholders.
MEDIA = ("image", "audio", "document")
CONTROL = "/?turn>|text>|" + "|".join(f"{kind}>" for kind in MEDIA)
PART = "struct<type:string,text:string,ref:string,tokens:int>"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, rf"<(\\*(?:{CONTROL}))", r"<\\$1")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, rf"<\\(\\*(?:{CONTROL}))", "<$1")


def text_part(text: Column) -> Column:
    """Content of one text part."""
    return F.array(F.struct(F.lit("text").alias("type"), text.alias("text"), F.lit(None).cast("string").alias("ref"),
                            F.lit(None).cast("int").alias("tokens")))


def _body(parts: Column) -> Column:
    """What the parts of a turn look like in the formatted string. Neighbouring texts are escaped as
    one, so a control string can't come about where two of them meet."""
    def visit(seen: Column, part: Column) -> Column:
        kind = F.when(part["type"].isin(*MEDIA), part["type"]).otherwise(F.lit("document"))
        is_text = part["type"].eqNullSafe(F.lit("text"))
        return F.struct(
            F.when(is_text, seen["done"]).otherwise(F.concat(seen["done"], escape(seen["run"]), F.lit("<"), kind, F.lit(">"))).alias("done"),
            F.when(is_text, F.concat(seen["run"], F.coalesce(part["text"], F.lit("")))).otherwise(F.lit("")).alias("run"))

    nothing = F.struct(F.lit("").alias("done"), F.lit("").alias("run"))
    return F.aggregate(parts, nothing, visit, lambda seen: F.concat(seen["done"], escape(seen["run"])))


def format_turns(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role",
                 content: str = "content", trained: str = "assistant") -> DataFrame:
    """One row per conversation: its id, ``formatted``, ``loss`` (for each turn of the role
    ``trained``: ``turn``, its position, and the range of its content, ``start`` to ``end``
    exclusive, in code points from the start of that turn's markup), ``attachments`` (``turn``,
    ``type``, ``ref``, ``tokens``, in order of their placeholders) and ``media_tokens``."""
    parts = F.coalesce(F.col(content), F.array().cast(f"array<{PART}>"))
    named = F.coalesce(F.col(role), F.lit(""))
    rows = turns.select(
        F.col(conversation).alias("conversation"),
        F.struct(F.col(turn).alias("turn"), named.alias("role"),
                 _body(parts).alias("body"),
                 F.filter(parts, lambda p: ~p["type"].eqNullSafe(F.lit("text"))).alias("media")).alias("said"))
    said = rows.groupBy("conversation").agg(F.sort_array(F.collect_list("said")).alias("said"))
    opening = lambda s: F.concat(F.lit("<turn>"), escape(s["role"]), F.lit("<text>"))
    start = lambda s: F.length(opening(s))
    loss = F.transform("said", lambda s, at: F.when(s["role"] == trained, F.struct(
        at.alias("turn"), start(s).alias("start"), (start(s) + F.length(s["body"])).alias("end"))))
    media = F.flatten(F.transform("said", lambda s, at: F.transform(s["media"], lambda p: F.struct(
        at.alias("turn"), p["type"].alias("type"), p["ref"].alias("ref"), p["tokens"].alias("tokens")))))
    return said.select(
        F.col("conversation").alias(conversation),
        F.array_join(F.transform("said", lambda s: F.concat(opening(s), s["body"], F.lit("</turn>\n"))), "").alias("formatted"),
        F.filter(loss, lambda x: x.isNotNull()).alias("loss"), media.alias("attachments"),
        F.aggregate(media, F.lit(0).cast("long"), lambda n, p: n + F.coalesce(p["tokens"], F.lit(0))).alias("media_tokens"))


def read_turns(formatted: Column) -> Column:
    """The turns in a formatted string, markup included: no text can hold the end of a turn."""
    return F.filter(F.split(formatted, r"(?<=</turn>\n)"), lambda t: t != "")


def read_role(turn: Column) -> Column:
    return unescape(F.regexp_extract(turn, r"(?s)^<turn>(.*?)<text>", 1))


def read_text(turn: Column) -> Column:
    return unescape(F.regexp_extract(turn, r"(?s)^<turn>.*?<text>(.*)</turn>\n$", 1))


def read_loss(turns: Column, loss: Column) -> Column:
    """The texts under the loss mask, unescaped, in order."""
    return F.transform(loss, lambda m: unescape(F.substring(
        F.element_at(turns, m["turn"] + 1), m["start"] + 1, m["end"] - m["start"])))
