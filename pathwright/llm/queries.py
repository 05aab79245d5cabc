"""The operators applied to whole tables, with production parameters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from . import alignment, chat, exact, extraction, lines, near, packing, quality, repair, secrets, sharding, tokens


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def token_round_trip(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Encode and decode every document; digests tell whether ids and texts are right."""
    tokenizer = tokenizer or tokens.default_file()
    ids = table(spark, folder, "documents").select("doc_id", tokens.encode(F.col("text"), tokenizer).alias("ids"))
    return ids.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), tokens.ids_digest(F.col("ids")).alias("ids_sha256"),
                      F.sha2(tokens.decode(F.col("ids"), tokenizer).cast("binary"), 256).alias("decoded_sha256"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Judge every document by its own measures and by the lines its source repeats."""
    return quality.judge(table(spark, folder, "documents")).select(
        "doc_id", *quality.MEASURES, "base_failed", "kept", "n_removed_words")


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, the one that stays of those with the same text."""
    return exact.group_equal(table(spark, folder, "documents"))


def training_batches(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Pack every document into batches of 65,536 padded tokens."""
    return packing.pack_tokens(table(spark, folder, "documents"), tokenizer)


def chat_digests(turns: DataFrame) -> DataFrame:
    """Format conversations and read back turns and loss mask from the formatted strings."""
    typed = turns.select("conv_id", "turn", "role", chat.text_part(F.col("text")).alias("content"))
    read = chat.format_turns(typed).select("*", chat.read_turns(F.col("formatted")).alias("turns"))
    said = F.transform("turns", lambda t: F.concat(chat.read_role(t), F.lit("\n"), chat.read_text(t), F.lit("\n")))
    read = read.select("conv_id", "formatted", F.size("turns").cast("long").alias("n_turns"),
                       F.sha2(F.array_join(said, "").cast("binary"), 256).alias("turns_sha256"),
                       F.array_join(chat.read_loss(F.col("turns"), F.col("loss")), "").alias("trained"))
    return read.select("conv_id", "n_turns", "turns_sha256", F.length("trained").cast("long").alias("loss_chars"),
                       F.sha2(F.col("trained").cast("binary"), 256).alias("loss_sha256"),
                       F.length("formatted").cast("long").alias("formatted_chars"))


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in every document, as digests and spans."""
    found = table(spark, folder, "documents").select("doc_id", secrets.scan(F.col("text")).alias("found"))
    base = F.col("found.base")
    count = lambda kind: F.size(F.filter(base, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", count("assign"), count("access"), count("hex"),
                        F.sha2(secrets.written(base).cast("binary"), 256).alias("base_sha256"),
                        secrets.written(secrets.all_spans(F.col("found"))).alias("spans"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    return extraction.main_text(table(spark, folder, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Deal every document to 16 shards of nearly equal bytes."""
    return sharding.shard(table(spark, folder, "documents"), 16).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, its class of near duplicates and the number of its links."""
    return near.near_duplicates(table(spark, folder, "documents"))


def line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Drop the lines that at least three documents share, but for one document each."""
    left = lines.drop_shared_lines(table(spark, folder, "documents"))
    return left.select("doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def conversation_repairs(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Repair conversations, with digests of the repaired ones. ``conversations`` lists all keys, so
    that those without turns are reported too."""
    audits, repaired = repair.repair(turns)
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit(":"), t["text"])), "\n")
    parts = repaired.where(F.size("turns") > 0).select("conv_id", F.struct("place", said.alias("said")).alias("part"))
    whole = parts.groupBy("conv_id").agg(F.array_sort(F.collect_list("part")).alias("parts")).select(
        F.col("conv_id").alias("of"), F.array_join(F.transform("parts", lambda p: p["said"]), "\n").alias("said"))
    named = audits.withColumnRenamed("conv_id", "audited")
    counts = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
    return (conversations.select("conv_id").distinct().join(named, F.col("conv_id").eqNullSafe(F.col("audited")), "left")
            .join(whole, F.col("conv_id").eqNullSafe(F.col("of")), "left")
            .select("conv_id", *(F.coalesce(c, F.lit(0)).alias(c) for c in counts), F.coalesce("audit", F.lit("")).alias("audit"),
                    F.sha2(F.coalesce("said", F.lit("")).cast("binary"), 256).alias("repaired_sha256")))


def token_alignment(spark: SparkSession, folder: str, files: tuple[str, str] | None = None) -> DataFrame:
    """Align the tokens that two tokenizers make of every document."""
    found = alignment.align_tokens(table(spark, folder, "documents"), files or alignment.default_files())
    return found.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
