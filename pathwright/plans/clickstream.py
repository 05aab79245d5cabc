"""Clickstream reports over tracked page hits (``page_views``).

The feed guarantees that hits equal in (``hit_id``, ``datepartition``) are exact copies, so
"distinct rows" is computed on that key over only the columns a report needs: the wide columns
(URLs of several KB) never enter the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pathwright.functions import flags
from pathwright.functions.dates import day_range, partition_id, seconds_between, utc_date
from pathwright.operators import credit, journeys, lateness, sessions, virtual
from pathwright.operators.journeys import HIT_ORDER, JOURNEY_ORDER, SESSION, VIEW, page_groups, page_name
from pathwright.operators.tables import add_row_id
from pathwright.sources.feeds import PAGE_MAPPING, PAGE_VIEWS, USER_BRANDS, VIRTUAL_PAGE_RULES, read_feed

HIT_KEY = ("hit_id", "datepartition")
APPROX_QUANTILES = (0.5, 0.9, 0.99)


def hits(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_feed(spark, source_dir, PAGE_VIEWS)


def rules(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_feed(spark, source_dir, VIRTUAL_PAGE_RULES)


def distinct_hits_of(df: DataFrame, columns) -> DataFrame:
    """Each distinct hit once, projected to ``columns`` (plus the hit key)."""
    cols = list(dict.fromkeys([*HIT_KEY, *columns]))
    return df.select(*cols).dropDuplicates(list(HIT_KEY))


# -- row-level operators -----------------------------------------------------------------------

def distinct_hits(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each distinct raw hit once; all columns compared, NULL equal to NULL."""
    return hits(spark, source_dir).distinct()


def flag_filter_event(spark: SparkSession, source_dir: str) -> DataFrame:
    return hits(spark, source_dir).select(
        "hit_id", "datepartition", "view_type", "view_subtype",
        flags.is_filter_event("view_type", "view_subtype").alias("is_filter"))


def flag_listing_page(spark: SparkSession, source_dir: str) -> DataFrame:
    return hits(spark, source_dir).select(
        "hit_id", "datepartition", "page_type", flags.is_listing_page("page_type").alias("is_listing_page"))


def flag_exit_background(spark: SparkSession, source_dir: str) -> DataFrame:
    return hits(spark, source_dir).select(
        "hit_id", "datepartition", "exit_interaction",
        flags.is_background("exit_interaction").alias("is_background"))


def flag_exit_back(spark: SparkSession, source_dir: str) -> DataFrame:
    return hits(spark, source_dir).select(
        "hit_id", "datepartition", "exit_interaction", flags.is_back("exit_interaction").alias("is_back"))


def window_lead_page(spark: SparkSession, source_dir: str) -> DataFrame:
    """Page of the next hit in the session, '0' after the last one."""
    narrow = hits(spark, source_dir).select(SESSION, *HIT_ORDER, "page_type")
    out = sessions.next_in_session(narrow, SESSION, HIT_ORDER, "page_type", "next_page")
    return out.select("hit_id", "datepartition", SESSION, "page_type", "next_page")


def window_last_in_view(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every hit of a view gets the page of the view's last hit, NULL included."""
    narrow = hits(spark, source_dir).select(SESSION, VIEW, *HIT_ORDER, "page_type")
    out = sessions.spread_last_in_group(narrow, [SESSION, VIEW], HIT_ORDER, "page_type", "last_view_page")
    return out.select("hit_id", "datepartition", SESSION, VIEW, "page_type", "last_view_page")


def next_view_page(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every hit gets the page the visitor went to after its view."""
    narrow = hits(spark, source_dir).select(SESSION, VIEW, *HIT_ORDER, "page_type")
    out = sessions.next_view_value(narrow, SESSION, VIEW, HIT_ORDER, "page_type")
    return out.select("hit_id", "datepartition", SESSION, VIEW, "page_type", "next_view_page")


def virtual_events(spark: SparkSession, source_dir: str) -> DataFrame:
    """One synthetic view per matching (hit, rule), with ``is_virtual`` and ``rule_id``."""
    return virtual.virtual_events(hits(spark, source_dir), rules(spark, source_dir))


def union_real_virtual(spark: SparkSession, source_dir: str) -> DataFrame:
    h = hits(spark, source_dir)
    return virtual.union_real_virtual(h, virtual.virtual_events(h, rules(spark, source_dir), keep_rule_id=False))


def transform_chain(spark: SparkSession, source_dir: str) -> DataFrame:
    """User steps applied in order: drop NULL pages, lower-case pages, add the next page."""
    steps = [
        lambda df: df.where(F.col("page_type").isNotNull()),
        lambda df: df.withColumn("page_type", F.lower("page_type")),
        lambda df: sessions.next_in_session(df, SESSION, HIT_ORDER, "page_type", "next_page"),
    ]
    narrow = hits(spark, source_dir).select(SESSION, *HIT_ORDER, "page_type")
    out = journeys.transform_chain(narrow, steps)
    return out.select("hit_id", "datepartition", SESSION, "page_type", "next_page")


def add_row_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    return add_row_id(hits(spark, source_dir))


def date_partition_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each session's UTC date range expanded to one row per day, with its yyyyMMdd id."""
    spans = hits(spark, source_dir).groupBy(SESSION).agg(
        F.date_format(utc_date(F.min("event_ts")), "yyyy-MM-dd").alias("_from"),
        F.date_format(utc_date(F.max("event_ts")), "yyyy-MM-dd").alias("_to"))
    days = spans.select(SESSION, F.explode(day_range(F.to_date("_from", "yyyy-MM-dd"),
                                                     F.to_date("_to", "yyyy-MM-dd"))).alias("day"))
    return days.select(SESSION, "day", partition_id("day").alias("partition_id"))


# -- journeys ------------------------------------------------------------------------------------

def journey_transform(spark: SparkSession, source_dir: str) -> DataFrame:
    return journeys.journey_transform(hits(spark, source_dir), rules(spark, source_dir))


JOURNEY_INPUTS = (SESSION, VIEW, *HIT_ORDER, "user_id", "page_type", "view_type", "view_subtype",
                  "tracker_id", "exit_interaction")


def narrow_journey(spark: SparkSession, source_dir: str) -> DataFrame:
    """Journey rows without the descriptive hit columns (URL, country, platform). Hits equal in
    (hit_id, datepartition) are copies, so projecting before the transform keeps it exact,
    and the wide columns stay out of its shuffles."""
    return journeys.journey_transform(hits(spark, source_dir).select(*JOURNEY_INPUTS),
                                      rules(spark, source_dir))


def journey_dev_preview(spark: SparkSession, source_dir: str, rows: int = 200) -> DataFrame:
    """Dry run: the journey of all hits, first ``rows`` rows in session order; nothing written."""
    journey = journey_transform(spark, source_dir)
    order = [F.col(c).asc_nulls_first() for c in (SESSION, *JOURNEY_ORDER)]
    return journey.orderBy(*order).limit(rows)


def journey_with_brand(spark: SparkSession, source_dir: str) -> DataFrame:
    """Real journey rows with each of the visitor's brands; anonymous and unknown visitors keep
    one row with a NULL brand. The left side may be split by adaptive skew handling, so a hot
    visitor (or the NULL visitor) does not make one huge task."""
    journey = narrow_journey(spark, source_dir).where(~F.col("is_virtual"))
    brands = (read_feed(spark, source_dir, USER_BRANDS).select("user_id", "brand_id").distinct()
              .select(F.col("user_id").alias("_user_key"), "brand_id"))
    # Anonymous hits cannot match; a per-hit key that no user has spreads them over all tasks
    # instead of hashing every NULL to one.
    user_key = F.coalesce(F.col("user_id"), F.concat(F.lit("\u0000anonymous:"), F.col("hit_id").cast("string"),
                                                     F.lit(":"), F.col("datepartition").cast("string")))
    rows = journey.select("hit_id", "datepartition", SESSION, "user_id", "page_type", "next_view_page",
                          user_key.alias("_user_key"))
    return rows.join(brands, "_user_key", "left").select(
        "hit_id", "datepartition", SESSION, "user_id", "page_type", "next_view_page", "brand_id")


def page_transition_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Views counted by (page of the view's last row, page the visitor went to next), virtual
    views included. Computed from the narrow per-view table; the wide rows are never needed."""
    rows = virtual.with_virtual_views(hits(spark, source_dir), rules(spark, source_dir))
    exits = sessions.view_exits(rows, SESSION, VIEW, JOURNEY_ORDER, "page_type")
    return exits.groupBy(F.col("last_page").alias("from_page"),
                         F.col("next_view_page").alias("to_page")).agg(F.count(F.lit(1)).alias("views"))


def journey_mid_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    """The view-level journey table (second destination of the clickstream job); see
    ``journey_session_table`` for the session-level third one."""
    return journeys.journey_views(narrow_journey(spark, source_dir))


def journey_sessions(spark: SparkSession, source_dir: str) -> DataFrame:
    """The session-level journey table (third destination of the clickstream job)."""
    return journey_session_table(journey_mid_tables(spark, source_dir))


def journey_levels(views: DataFrame, per_session: DataFrame) -> DataFrame:
    """The view-level and the session-level journey table, one below the other: ``level`` tells them
    apart, and columns that a level lacks are NULL."""
    columns = ["level", SESSION, VIEW, "is_virtual", "page_type", "next_view_page", "first_ts", "last_ts", *journeys.COUNTS]
    both = views.withColumn("level", F.lit("view")).unionByName(per_session.withColumn("level", F.lit("session")), allowMissingColumns=True)
    return both.select(columns)


def journey_session_table(views: DataFrame) -> DataFrame:
    """Session-level journey table from the view-level one: views, virtual views, first and
    last time, hits, back and background exits."""
    return views.groupBy(SESSION).agg(
        F.min("user_id").alias("user_id"),
        F.count(F.lit(1)).alias("views"),
        F.sum(F.col("is_virtual").cast("long")).alias("virtual_views"),
        F.min("first_ts").alias("first_ts"), F.max("last_ts").alias("last_ts"),
        F.sum("hits").alias("hits"),
        F.sum(F.col("back_exit").cast("long")).alias("back_exits"),
        F.sum(F.col("background_exit").cast("long")).alias("background_exits"))


# -- daily and session reports -------------------------------------------------------------------

def interaction_flags_by_day(spark: SparkSession, source_dir: str) -> DataFrame:
    d = distinct_hits_of(hits(spark, source_dir),
                         [SESSION, "view_type", "view_subtype", "page_type", "exit_interaction"])

    def n(flag):
        return F.count_if(flag)

    return d.groupBy("datepartition").agg(
        F.count(F.lit(1)).alias("hits"),
        F.countDistinct(SESSION).alias("sessions"),
        n(flags.is_filter_event("view_type", "view_subtype")).alias("filter_hits"),
        n(flags.is_listing_page("page_type")).alias("listing_hits"),
        n(flags.is_back("exit_interaction")).alias("back_exits"),
        n(flags.is_background("exit_interaction")).alias("background_exits"))


def session_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    d = distinct_hits_of(hits(spark, source_dir), [SESSION, VIEW, "user_id", "event_ts", "exit_interaction"])
    out = d.groupBy(SESSION).agg(
        F.min("user_id").alias("user_id"),
        F.min("event_ts").alias("first_ts"), F.max("event_ts").alias("last_ts"),
        F.countDistinct("hit_id").alias("hits"),
        F.countDistinct(VIEW).alias("views"),
        F.count_if(flags.is_back("exit_interaction")).alias("back_exits"),
        F.min("datepartition").alias("first_day"), F.max("datepartition").alias("last_day"))
    return out.select(SESSION, "user_id", "first_ts", "last_ts",
                      seconds_between("first_ts", "last_ts").alias("duration_seconds"),
                      "hits", "views", "back_exits", "first_day", "last_day")


def page_group_views(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily hits per page group. Hits are first counted per (day, page type), so the mapping
    join sees one row per day and page type whatever the data volume."""
    mapping = page_groups(read_feed(spark, source_dir, PAGE_MAPPING))
    counts = (distinct_hits_of(hits(spark, source_dir), ["page_type"])
              .groupBy("datepartition", page_name("page_type").alias("_page")).agg(F.count(F.lit(1)).alias("_n")))
    return (counts.join(mapping, "_page", "left")
            .groupBy("datepartition", "page_group").agg(F.sum("_n").alias("hits")))


def virtual_events_by_rule(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily synthetic views per rule. Hits are pre-counted per (day, tracker, type, subtype)
    before matching, so the rule join works on a small table."""
    d = distinct_hits_of(hits(spark, source_dir), ["tracker_id", "view_type", "view_subtype"])
    counts = d.groupBy("datepartition", "tracker_id", "view_type", "view_subtype").agg(
        F.count(F.lit(1)).alias("_n"))
    matched = virtual.match_rules(counts, rules(spark, source_dir))
    return matched.groupBy("rule_id", "datepartition").agg(F.sum("_n").alias("matches"))


def late_hits_by_partition(spark: SparkSession, source_dir: str) -> DataFrame:
    """Late and re-sent hits per landing day. Distinct hits are clustered by ``hit_id`` once;
    the de-duplication and the earliest landing day of each hit both use that clustering."""
    d = (hits(spark, source_dir).select("hit_id", "datepartition", "event_ts")
         .repartition("hit_id").dropDuplicates(list(HIT_KEY)))
    first_landing = F.min("datepartition").over(Window.partitionBy("hit_id"))
    delay = F.datediff(F.col("datepartition"), utc_date("event_ts"))
    rows = d.select("datepartition", delay.alias("_delay"),
                    (F.col("datepartition") > first_landing).alias("_resent"))
    return rows.groupBy("datepartition").agg(
        F.count(F.lit(1)).alias("hits"),
        F.count_if(F.col("_delay") > 0).alias("late_hits"),
        F.max(F.greatest(F.col("_delay"), F.lit(0))).alias("max_delay_days"),
        F.count_if("_resent").alias("resent_hits"))


def _session_hits(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct hit ids per session; the distinct runs on (session, hit) so a crawler session
    is spread over many tasks before its final count."""
    return hits(spark, source_dir).groupBy(SESSION).agg(F.countDistinct("hit_id").alias("hits"))


def top_sessions_by_hits(spark: SparkSession, source_dir: str, top: int = 10) -> DataFrame:
    """The ``top`` sessions by distinct hits and their share of all distinct hits."""
    h = hits(spark, source_dir)
    total = h.select(F.countDistinct("hit_id")).scalar()
    ranked = _session_hits(spark, source_dir).orderBy(F.desc("hits"), F.asc(SESSION)).limit(top)
    w = Window.orderBy(F.desc("hits"), F.asc(SESSION))
    return ranked.select(F.row_number().over(w).alias("hit_rank"), SESSION, "hits",
                         (F.col("hits") / total).alias("share"))


def approx_distinct_users_by_day(spark: SparkSession, source_dir: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct signed-in visitors per landing day."""
    return hits(spark, source_dir).groupBy("datepartition").agg(
        F.approx_count_distinct("user_id", rsd).alias("users"))


def approx_session_length_quantiles(spark: SparkSession, source_dir: str,
                                    quantiles=APPROX_QUANTILES, accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles of distinct hits per session (rank error about 1/accuracy)."""
    qs = list(quantiles)
    est = _session_hits(spark, source_dir).agg(
        F.percentile_approx("hits", qs, accuracy).alias("_v"))
    return est.select(F.posexplode("_v").alias("_i", "hits")).select(
        F.element_at(F.array(*[F.lit(q) for q in qs]), F.col("_i") + 1).alias("q"),
        F.col("hits").cast("long").alias("hits"))


# -- validation ----------------------------------------------------------------------------------

def quarantine_reason(df: DataFrame) -> DataFrame:
    """Add ``reason``: the first failed check of a raw hit, or ``none``."""
    reason = (F.when(utc_date("event_ts") > F.col("datepartition"), "future_event")
              .when(F.col("page_type").isNull(), "missing_page")
              .when(F.col("tracker_id").isNull(), "missing_tracker")
              .when(F.col("country").isNotNull() & ~F.col("country").rlike(r"\A[A-Z]{2}\z"), "bad_country")
              .otherwise("none"))
    return df.withColumn("reason", reason)


def split_quarantine(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean rows unchanged, quarantined rows with their reason)."""
    checked = quarantine_reason(df)
    clean = checked.where(F.col("reason") == "none").drop("reason")
    bad = checked.where(F.col("reason") != "none")
    return clean, bad


def hit_quarantine(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quarantined hits with their reason (see ``split_quarantine`` for the clean side)."""
    _, bad = split_quarantine(hits(spark, source_dir))
    return bad.select("hit_id", "datepartition", "reason")


def quarantine_job(hit_rows: DataFrame, clean_path: str, quarantine_path: str) -> tuple[int, int]:
    """Write clean hits and quarantined hits (with ``reason``) to two day-partitioned lake
    tables, replacing the batch's days there. Returns the rows written to each, whose sum is the
    input row count."""
    from pathwright.sources import lake

    clean, bad = split_quarantine(hit_rows)
    days = [r[0] for r in hit_rows.select("datepartition").distinct().collect()]
    return lake.replace_days(clean, clean_path, days), lake.replace_days(bad, quarantine_path, days)


LISTING_STAGE = ("listing", "search", "category")


def brand_journey_funnel(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per brand and landing day: sessions of the brand's signed-in members with journey rows
    that day, and how many of them reached a listing-type page, a product page and the bag
    (virtual bag views included). Page types are compared trimmed and lower-cased. Journey
    rows are reduced to one row per (visitor, session, day) before meeting the brands."""
    page = F.lower(F.trim(F.col("page_type")))

    def reached(cond):
        return F.max(F.coalesce(cond, F.lit(False)))

    visits = (narrow_journey(spark, source_dir).where(F.col("user_id").isNotNull())
              .groupBy("user_id", SESSION, "datepartition")
              .agg(reached(page.isin(*LISTING_STAGE)).alias("_listing"),
                   reached(page == "product").alias("_product"), reached(page == "bag").alias("_bag")))
    brands = read_feed(spark, source_dir, USER_BRANDS).select("user_id", "brand_id").distinct()
    per_session = (visits.join(brands, "user_id", "inner")
                   .groupBy("brand_id", "datepartition", SESSION)
                   .agg(F.max("_listing").alias("_listing"), F.max("_product").alias("_product"),
                        F.max("_bag").alias("_bag")))
    return per_session.groupBy("brand_id", "datepartition").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count_if("_listing").alias("listing_sessions"),
        F.count_if("_product").alias("product_sessions"),
        F.count_if("_bag").alias("bag_sessions"))


def late_hit_impact(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per landing day: journey rows whose next page changed because of hits that landed later, and
    after how many days the last change came, to size the rebuild window of incremental loads."""
    return lateness.late_hit_impact(hits(spark, source_dir), rules(spark, source_dir))


def page_purchase_credit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per page: how likely visitors on it go on to buy, and the share of purchases that would be lost
    without it. Pages are compared trimmed and in lower case."""
    page = lambda c: F.lower(F.trim(F.col(c)))
    steps = page_transition_counts(spark, source_dir).groupBy(
        page("from_page").alias("from_page"), page("to_page").alias("to_page")).agg(F.sum("views").alias("views"))
    rows = virtual.with_virtual_views(hits(spark, source_dir), rules(spark, source_dir))
    entries = rows.groupBy(SESSION).agg(F.min_by("page_type", F.struct(*JOURNEY_ORDER)).alias("page"))
    starts = entries.groupBy(page("page").alias("page")).agg(F.count("*").alias("sessions"))
    found = credit.page_credit(steps, starts, goal="confirmation", end=sessions.SESSION_END)
    return spark.createDataFrame(found, "page string, purchase_probability double, removal_effect double")
