"""Raw feeds stored as Parquet tables under one folder, ``<base>/<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

PAGE_VIEWS = "page_views"
USER_BRANDS = "user_brands"
PAGE_MAPPING = "page_mapping"
VIRTUAL_PAGE_RULES = "virtual_page_rules"
SHOP_ORDERS = "shop_orders"
REPS = "reps"
REP_DEALS = "rep_deals"
POS_ORDERS = "pos_orders"
ORDER_EDITS = "order_edits"


def feed_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_feed(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one feed. Column pruning and filters reach the Parquet scan."""
    return spark.read.parquet(feed_path(base_dir, name))
