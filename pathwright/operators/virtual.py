"""Virtual page views: rules that turn matching hits into extra, synthetic views.

A rule matches a hit when the hit's tracker is listed in the rule and either its view type and
subtype equal the rule's, or its view type is one of the rule's alternative types. Comparison
is exact and NULL never matches. Each matching (hit, rule) pair yields a copy of the hit whose
page is the rule's label and whose view id is the hit's view id + ``#`` + label.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def rule_pairs(rules: DataFrame) -> DataFrame:
    """One row per (tracker id, rule); a tracker listed twice in a rule counts once."""
    return rules.select(
        F.explode(F.array_distinct(F.col("tracker_ids"))).alias("_rule_tracker"),
        F.col("rule_id"), F.col("view_type").alias("_rule_type"),
        F.col("view_subtype").alias("_rule_subtype"),
        F.col("alt_view_types").alias("_rule_alt_types"), F.col("page_label").alias("_rule_label"))


def _matches(view_type, view_subtype, rule_type, rule_subtype, alt_types):
    same_type = (view_type == rule_type) & (view_subtype == rule_subtype)
    return F.coalesce(same_type, F.lit(False)) | F.coalesce(F.array_contains(alt_types, view_type), F.lit(False))


def match_rules(hits: DataFrame, rules: DataFrame) -> DataFrame:
    """All (hit, rule) matches: the hit's columns plus the ``_rule_*`` columns and ``rule_id``."""
    match = _matches(*map(F.col, ("view_type", "view_subtype", "_rule_type", "_rule_subtype", "_rule_alt_types")))
    return hits.join(rule_pairs(rules), (F.col("tracker_id") == F.col("_rule_tracker")) & match, "inner")


def with_virtual_views(hits: DataFrame, rules: DataFrame) -> DataFrame:
    """Real hits plus the synthetic views of ``rules``, with ``is_virtual``, in one pass: each hit
    meets the list of its tracker's rules and repeats once for each that matches."""
    per_tracker = rule_pairs(rules).groupBy("_rule_tracker").agg(F.collect_list(F.struct(
        "_rule_type", "_rule_subtype", "_rule_alt_types", "_rule_label")).alias("_rules"))
    found = F.filter("_rules", lambda r: _matches(
        F.col("view_type"), F.col("view_subtype"), r["_rule_type"], r["_rule_subtype"], r["_rule_alt_types"]))
    own = F.array(F.lit(None).cast("string"))
    labels = F.when(F.col("_rules").isNull(), own).otherwise(F.concat(own, F.transform(found, lambda r: r["_rule_label"])))
    rows = (hits.join(per_tracker, F.col("tracker_id") == F.col("_rule_tracker"), "left")
            .select(*hits.columns, F.explode(labels).alias("_label")))
    changed = {"page_type": F.coalesce("_label", "page_type"),
               "unique_view_id": F.when(F.col("_label").isNull(), F.col("unique_view_id")).otherwise(
                   F.concat("unique_view_id", F.lit("#"), "_label"))}
    return rows.select(*(changed.get(c, F.col(c)).alias(c) for c in hits.columns if c != "is_virtual"),
                       F.col("_label").isNotNull().alias("is_virtual"))


def virtual_events(hits: DataFrame, rules: DataFrame, keep_rule_id: bool = True) -> DataFrame:
    """One synthetic view per matching (hit, rule), repeated hits giving repeated rows: the
    hit's columns with ``page_type`` set to the rule's label, ``unique_view_id`` suffixed with
    ``#label``, ``is_virtual`` true and (optionally) ``rule_id``."""
    matched = match_rules(hits, rules)
    cols = []
    for name in hits.columns:
        if name == "page_type":
            cols.append(F.col("_rule_label").alias("page_type"))
        elif name == "unique_view_id":
            cols.append(F.concat(F.col("unique_view_id"), F.lit("#"), F.col("_rule_label")).alias(name))
        elif name == "is_virtual":
            continue
        else:
            cols.append(F.col(name))
    cols.append(F.lit(True).alias("is_virtual"))
    if keep_rule_id:
        cols.append(F.col("rule_id"))
    return matched.select(*cols)


def union_real_virtual(hits: DataFrame, virtual: DataFrame) -> DataFrame:
    """Real hits (``is_virtual`` false) followed by the synthetic ones, matched by column name,
    duplicates kept on both sides."""
    real = hits.withColumn("is_virtual", F.lit(False))
    return real.unionByName(virtual.select(*real.columns))
