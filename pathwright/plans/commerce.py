"""Order-line reports over the shop order feed (``shop_orders``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pathwright.functions import money
from pathwright.functions.dates import seconds_between, utc_date
from pathwright.operators.asof import latest_before
from pathwright.operators.journeys import HIT_ORDER, SESSION
from pathwright.operators.tables import add_audit_time as _stamp
from pathwright.operators.tables import filter_since as _since
from pathwright.sources import drift, lake, staging
from pathwright.sources.feeds import PAGE_VIEWS, SHOP_ORDERS, USER_BRANDS, read_feed
from pathwright.sources.storage import Workspace

PAID_AT = "payment_time_utc"
APPROX_QUANTILES = (0.5, 0.9, 0.99)


def lines(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_feed(spark, source_dir, SHOP_ORDERS)


def paid(df: DataFrame) -> DataFrame:
    return df.where(F.col(PAID_AT).isNotNull())


def clean_order_lines(df: DataFrame) -> DataFrame:
    """Each distinct line once, minus unpaid lines whose paid version (equal in every other
    column) also arrived: the payment times of each line are gathered as a set, which leaves out
    NULL, and a line without any stays once as unpaid."""
    others = [c for c in df.columns if c != PAID_AT]
    return (df.groupBy(*others).agg(F.collect_set(PAID_AT).alias("_paid"))
            .withColumn(PAID_AT, F.explode_outer("_paid")).select(*df.columns))


def order_lines_dedup(spark: SparkSession, source_dir: str) -> DataFrame:
    return clean_order_lines(lines(spark, source_dir))


def filter_since(spark: SparkSession, source_dir: str, start: str = "2026-03-15") -> DataFrame:
    return _since(lines(spark, source_dir), start)


def add_audit_time(spark: SparkSession, source_dir: str, at=None) -> DataFrame:
    return _stamp(lines(spark, source_dir), at)


def paid_orders_gmv_of(df: DataFrame) -> DataFrame:
    """Paid GMV per country as stored (NULL a group), summed exactly to the cent."""
    return paid(df).groupBy("country").agg(money.exact_sum("gmv").alias("gmv"))


def paid_orders_gmv(spark: SparkSession, source_dir: str) -> DataFrame:
    return paid_orders_gmv_of(lines(spark, source_dir))


def clean_country(c="country"):
    """Country code trimmed of spaces and upper-cased."""
    return F.upper(F.trim(F.col(c)))


def paid_gmv_by_day_country(spark: SparkSession, source_dir: str) -> DataFrame:
    rows = paid(order_lines_dedup(spark, source_dir))
    return rows.groupBy(utc_date(PAID_AT).alias("day"), clean_country().alias("country")).agg(
        money.exact_sum("gmv").alias("gmv"),
        F.count(F.lit(1)).alias("lines"),
        F.countDistinct("order_id").alias("orders"))


def gmv_by_brand(spark: SparkSession, source_dir: str) -> DataFrame:
    """Paid GMV per buyer brand, a line counted once per brand of its buyer. Lines are totalled
    per buyer first, so the brand join sees one row per buyer (guests become a single row)."""
    per_user = paid(order_lines_dedup(spark, source_dir)).groupBy("user_id").agg(
        F.sum(money.cents("gmv")).alias("_gmv"), F.count(F.lit(1)).alias("_lines"))
    brands = read_feed(spark, source_dir, USER_BRANDS).select("user_id", "brand_id").distinct()
    joined = per_user.join(brands, "user_id", "left")
    return joined.groupBy("brand_id").agg(
        F.sum("_gmv").cast("double").alias("paid_gmv"), F.sum("_lines").alias("lines"))


def paid_share_by_store(spark: SparkSession, source_dir: str) -> DataFrame:
    rows = order_lines_dedup(spark, source_dir)
    out = rows.groupBy("store_id").agg(
        F.count(F.lit(1)).alias("lines"), F.count(PAID_AT).alias("paid_lines"))
    return out.withColumn("paid_share", F.col("paid_lines") / F.col("lines"))


def top_products_by_paid_gmv(spark: SparkSession, source_dir: str, top: int = 20) -> DataFrame:
    """The ``top`` products by exact paid GMV; ties by product id. A global top-k keeps only
    the best rows of every task before merging."""
    totals = (paid(order_lines_dedup(spark, source_dir)).groupBy("product_id")
              .agg(F.sum(money.cents("gmv")).alias("_gmv")).where(F.col("_gmv").isNotNull()))
    best = totals.orderBy(F.desc("_gmv"), F.asc("product_id")).limit(top)
    w = Window.orderBy(F.desc("_gmv"), F.asc("product_id"))
    return best.select(F.row_number().over(w).alias("product_rank"), "product_id",
                       F.col("_gmv").cast("double").alias("paid_gmv"))


def approx_payment_delay_quantiles(spark: SparkSession, source_dir: str, quantiles=APPROX_QUANTILES,
                                   accuracy: int = 10_000) -> DataFrame:
    qs = list(quantiles)
    rows = paid(order_lines_dedup(spark, source_dir)).select(
        seconds_between("created_time_utc", PAID_AT).alias("delay_seconds"))
    est = rows.agg(F.percentile_approx("delay_seconds", qs, accuracy).alias("_v"))
    return est.select(F.posexplode("_v").alias("_i", "delay_seconds")).select(
        F.element_at(F.array(*[F.lit(q) for q in qs]), F.col("_i") + 1).alias("q"), "delay_seconds")


def order_journey_attribution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each paid order line with its buyer's last session before the order: its id, the last page
    seen, the page where it began, and the seconds from the last hit to the order. Lines of guests
    and of buyers without an earlier hit stay, with these columns NULL."""
    hits = read_feed(spark, source_dir, PAGE_VIEWS)
    bought = paid(order_lines_dedup(spark, source_dir)).select("order_id", "product_id", "user_id", "created_time_utc", "gmv")
    touched = latest_before(bought, "created_time_utc", hits, [*HIT_ORDER, SESSION, "page_type"], "user_id", "_touch")
    entries = hits.groupBy(F.col(SESSION).alias("_session")).agg(
        F.min_by("page_type", F.struct(*HIT_ORDER)).alias("_entry"))
    # Lines without a session get keys of their own, which match nothing, so they stay spread out.
    session = F.col("_touch")[SESSION]
    alone = F.concat(F.lit("none "), F.xxhash64("order_id", "product_id", "created_time_utc").cast("string"))
    return touched.join(entries, F.coalesce(session, alone) == F.col("_session"), "left").select(
        *bought.columns, session.alias(SESSION), F.col("_touch.page_type").alias("last_page"),
        F.when(session.isNotNull(), F.col("_entry")).alias("entry_page"),
        seconds_between("_touch.event_ts", "created_time_utc").alias("seconds_before"))


def publish_clean_lines(spark: SparkSession, source_dir: str, dest_path: str) -> DataFrame:
    """Write the cleaned order lines to a day-partitioned lake table, replacing the feed's days
    there; returns the table."""
    days = [r[0] for r in lines(spark, source_dir).select("datepartition").distinct().collect()]
    lake.replace_days(order_lines_dedup(spark, source_dir), dest_path, days)
    return lake.read_lake(spark, dest_path)


def merge_lines(batch: DataFrame, path: str) -> list[str | None]:
    """Merge new order lines into the stored, cleaned order table (see ``clean_order_lines``): lines that
    are stored already change nothing, and a paid version takes the place of its unpaid line, whichever
    came first. Only days that change are written; returns them. Merging a batch again changes
    nothing, and a rerun completes a stopped run."""
    spark = batch.sparkSession
    changed = [step[0] for step in staging.complete(spark, path)]
    days = [r[0] for r in batch.select(lake.DAY).distinct().collect()]
    known = lake.read_lake(spark, path, batch.schema).where(F.coalesce(F.col(lake.DAY).isin([d for d in days if d]), F.lit(None in days)))
    with Workspace(spark) as space:
        merged = space.table(clean_order_lines(known.select(batch.columns).unionByName(batch)))
        touched = drift.differing_days(known.select(batch.columns), merged)
        if touched:
            rows = drift.of_days(merged, touched)
            changed += [step[0] for step in staging.replace(rows, path, [[d and d.isoformat(), 1] for d in touched])]
    return changed
