"""Sales reports over reps and their deals.

Deals are skewed (one rep may hold a large share), so reports that only need per-rep numbers
aggregate the deals first and join the small per-rep result to the reps. Row-level joins are
written as an inner join (which adaptive execution may split on a hot rep) plus an anti join
for reps without deals.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pathwright.functions import money, text
from pathwright.operators.tables import conform_schema, rename_columns
from pathwright.sources.feeds import REP_DEALS, REPS, read_feed

DEAL_COLUMNS = ("deal_date", "customer_name", "amount_dollars")
REPORT_NAMES = {"deal_date": "SALES_DATE", "person_id": "PERSON_ID", "customer_name": "CUSTOMER_NAME",
                "amount_dollars": "SALES_IN_DOLLARS", "region": "REGION"}
REP_RECORD = T.StructType([
    T.StructField("person_id", T.LongType(), False),
    T.StructField("first_name", T.StringType(), True),
    T.StructField("last_name", T.StringType(), True),
])


def reps(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_feed(spark, source_dir, REPS)


def deals(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_feed(spark, source_dir, REP_DEALS)


def left_join_deals(rep_rows: DataFrame, deal_rows: DataFrame, key: str = "person_id") -> DataFrame:
    """Every rep with each matching deal; reps without deals once with NULL deal columns.
    Same result as ``rep_rows.join(deal_rows, key, "left")``, planned as inner + anti join so
    that a rep with a large share of the deals can be split across tasks."""
    matched = rep_rows.join(deal_rows, key, "inner")
    deal_keys = deal_rows.select(key).distinct()
    lonely = rep_rows.join(deal_keys, key, "left_anti")
    for field in deal_rows.schema.fields:
        if field.name != key:
            lonely = lonely.withColumn(field.name, F.lit(None).cast(field.dataType))
    return matched.unionByName(lonely)


# -- filters and column functions ----------------------------------------------------------------

def reps_filter_contains(spark: SparkSession, source_dir: str, needle: str = "ka") -> DataFrame:
    return reps(spark, source_dir).where(F.col("first_name").contains(needle))


def deals_filter_equals(spark: SparkSession, source_dir: str, person_id: int = 1000000001) -> DataFrame:
    return deals(spark, source_dir).where(F.col("person_id") == F.lit(person_id))


def deals_filter_greater(spark: SparkSession, source_dir: str, bound: float = 100) -> DataFrame:
    return deals(spark, source_dir).where(F.col("amount_dollars") > F.lit(bound))


def deals_filter_open_range(spark: SparkSession, source_dir: str, low: float = 600,
                            high: float = 5000) -> DataFrame:
    """Strictly between the bounds (``between`` would include them)."""
    a = F.col("amount_dollars")
    return deals(spark, source_dir).where((a > F.lit(low)) & (a < F.lit(high)))


def string_case_names(spark: SparkSession, source_dir: str) -> DataFrame:
    return reps(spark, source_dir).select(
        "person_id", text.upper_name("first_name").alias("first_upper"),
        text.lower_name("last_name").alias("last_lower"))


def string_trim_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    return deals(spark, source_dir).select(
        "customer_name", text.trim_control("customer_name").alias("customer_trimmed"))


def rep_initials(spark: SparkSession, source_dir: str) -> DataFrame:
    return reps(spark, source_dir).select("person_id", text.initials("first_name", "last_name").alias("initials"))


def convert_currency(spark: SparkSession, source_dir: str, rate: Decimal = money.DEFAULT_EURO_RATE) -> DataFrame:
    return deals(spark, source_dir).select(
        "person_id", "amount_dollars", money.convert("amount_dollars", rate).alias("amount_euros"))


def sales_renamed(spark: SparkSession, source_dir: str) -> DataFrame:
    return rename_columns(deals(spark, source_dir), REPORT_NAMES)


def conform_reps(df: DataFrame) -> DataFrame:
    """Bind a reps-like table to the rep record type by column name."""
    return conform_schema(df, REP_RECORD)


# -- joins and reports ---------------------------------------------------------------------------

def sales_person_join(spark: SparkSession, source_dir: str) -> DataFrame:
    joined = left_join_deals(reps(spark, source_dir), deals(spark, source_dir))
    return joined.select("person_id", "first_name", "last_name", *DEAL_COLUMNS)


def _names(first="first_name", last="last_name"):
    return [text.upper_name(first).alias("first_name"), text.lower_name(last).alias("last_name"),
            text.initials(first, last).alias("initials")]


def sales_enriched(spark: SparkSession, source_dir: str, rate: Decimal = money.DEFAULT_EURO_RATE) -> DataFrame:
    joined = left_join_deals(reps(spark, source_dir), deals(spark, source_dir))
    return joined.select(
        "deal_date", "person_id", *_names(),
        text.trim_control("customer_name").alias("customer_name"),
        "amount_dollars", money.convert("amount_dollars", rate).alias("amount_euros"))


def _deal_totals(deal_rows: DataFrame, keys, rate) -> DataFrame:
    return deal_rows.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("deals"),
        money.exact_sum("amount_dollars").alias("sum_dollars"),
        money.exact_converted_sum("amount_dollars", rate).alias("sum_euros"))


def sales_by_person(spark: SparkSession, source_dir: str, rate: Decimal = money.DEFAULT_EURO_RATE) -> DataFrame:
    """Every rep with normalised names, initials and the sum and average of their deals in
    dollars and euros (NULL for reps without deals). Deals are totalled per rep before the
    join, so the join sees one row per rep."""
    totals = _deal_totals(deals(spark, source_dir), ["person_id"], rate)
    joined = reps(spark, source_dir).join(totals, "person_id", "left")
    return joined.select(
        "person_id", *_names(),
        F.col("sum_dollars").alias("sum_amount_dollars"),
        F.col("sum_euros").alias("sum_amount_euros"),
        (F.col("sum_dollars") / F.col("deals")).alias("avg_amount_dollars"),
        (F.col("sum_euros") / F.col("deals")).alias("avg_amount_euros"))


def deal_totals_by_month(spark: SparkSession, source_dir: str, rate: Decimal = money.DEFAULT_EURO_RATE) -> DataFrame:
    rows = deals(spark, source_dir).withColumn("month", F.trunc("deal_date", "month"))
    totals = _deal_totals(rows, ["person_id", "month"], rate)
    return totals.select("person_id", "month", "deals", "sum_dollars", "sum_euros",
                         (F.col("sum_dollars") / F.col("deals")).alias("avg_dollars"),
                         (F.col("sum_euros") / F.col("deals")).alias("avg_euros"))


def top_customers_by_rep(spark: SparkSession, source_dir: str, top: int = 3) -> DataFrame:
    """Each rep's ``top`` customers by total amount. The rank filter lets Spark keep only the
    best rows per rep in every task before the shuffle (window group limit)."""
    rows = deals(spark, source_dir).select(
        "person_id", text.trim_control("customer_name").alias("customer_name"), "amount_dollars")
    totals = (rows.where(F.col("customer_name").isNotNull())
              .groupBy("person_id", "customer_name")
              .agg(F.sum(money.cents("amount_dollars")).alias("_total")))
    w = Window.partitionBy("person_id").orderBy(F.desc("_total"), F.asc("customer_name"))
    ranked = totals.withColumn("customer_rank", F.row_number().over(w)).where(F.col("customer_rank") <= top)
    return ranked.select("person_id", "customer_rank", "customer_name",
                         F.col("_total").cast("double").alias("total_dollars"))


def rep_deal_orphans(spark: SparkSession, source_dir: str) -> DataFrame:
    """Deals booked to person ids that are not reps, totalled per id before the anti join."""
    per_person = deals(spark, source_dir).groupBy("person_id").agg(
        F.count(F.lit(1)).alias("deals"),
        money.exact_sum("amount_dollars").alias("sum_dollars"),
        F.min("deal_date").alias("first_date"), F.max("deal_date").alias("last_date"))
    known = reps(spark, source_dir).select("person_id")
    return per_person.join(known, "person_id", "left_anti")
