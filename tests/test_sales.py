import datetime as dt

import pytest
from pyspark.sql import types as T
from pathwright.plans import sales
from tests.feeds import write_feeds

REPS = "person_id bigint, first_name string, last_name string"
DEALS = "deal_date date, person_id bigint, customer_name string, amount_dollars double"

# Made-up people and deals for the test.
PEOPLE = [(1, "Nora", "Vik"), (2, "Idris", "B"), (3, "Mara", "Odu"),
          (4, "lou", ""), (5, None, "Nul")]
DEAL_ROWS = [
    (dt.date(2025, 5, 2), 1, "Harbour Tea", 250.50),
    (dt.date(2025, 6, 9), 3, "Lamp & Wick's", 90000.25),
    (dt.date(2025, 6, 9), 2, "North Kites", 4000.40),
    (dt.date(2025, 8, 30), 1, "Quilt'n'Co", 7000.00),
    (dt.date(2025, 11, 3), 1, "Fern Works", 601.00),
    (dt.date(2025, 11, 3), 2, "Old Maps", 10.20),
    (None, 9, "\tOrphan Co\n", 100.0),
]


@pytest.fixture(scope="module")
def feed(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("sales"))
    return write_feeds(spark, folder, {"reps": (PEOPLE, REPS), "rep_deals": (DEAL_ROWS, DEALS)})


def test_sales_by_person_matches_fixture(spark, feed):
    got = {r.person_id: r for r in sales.sales_by_person(spark, feed).collect()}
    assert set(got) == {1, 2, 3, 4, 5}
    nora = got[1]
    assert (nora.first_name, nora.last_name, nora.initials) == ("NORA", "vik", "NV")
    # 250.50 + 7000.00 + 601.00; a dollar is 1.19 euros in this report.
    assert nora.sum_amount_dollars == 7851.50 and nora.sum_amount_euros == pytest.approx(9343.285, abs=1e-9)
    assert nora.avg_amount_dollars == pytest.approx(7851.50 / 3) and nora.avg_amount_euros == pytest.approx(9343.285 / 3)
    assert got[2].sum_amount_dollars == 4010.60 and got[2].avg_amount_euros == pytest.approx(2386.307)
    assert got[3].sum_amount_euros == pytest.approx(107100.2975)
    assert got[4].initials == "l" and got[4].sum_amount_dollars is None and got[4].avg_amount_euros is None
    assert got[5].initials is None and got[5].first_name is None


def test_filters(spark, feed):
    assert sales.reps_filter_contains(spark, feed, "ar").count() == 1
    assert sales.deals_filter_equals(spark, feed, 1).count() == 3
    assert sales.deals_filter_greater(spark, feed, 100).count() == 5
    assert sales.deals_filter_open_range(spark, feed, 600, 5000).count() == 2
    assert sales.deals_filter_open_range(spark, feed, 601, 4000.40).count() == 0


def test_left_join_keeps_lonely_reps_and_drops_orphans(spark, feed):
    rows = sales.sales_person_join(spark, feed).collect()
    assert len(rows) == 6 + 2
    assert sales.sales_person_join(spark, feed).columns == [
        "person_id", "first_name", "last_name", "deal_date", "customer_name", "amount_dollars"]
    assert all(r.person_id != 9 for r in rows)
    lonely = [r for r in rows if r.person_id in (4, 5)]
    assert all(r.deal_date is None and r.amount_dollars is None for r in lonely)


def test_enriched_columns(spark, feed):
    df = sales.sales_enriched(spark, feed)
    assert df.columns == ["deal_date", "person_id", "first_name", "last_name", "initials",
                          "customer_name", "amount_dollars", "amount_euros"]
    r = [x for x in df.collect() if x.customer_name == "Harbour Tea"][0]
    assert r.amount_euros == 250.50 * 1.19


def test_orphans(spark, feed):
    (r,) = sales.rep_deal_orphans(spark, feed).collect()
    assert (r.person_id, r.deals, r.sum_dollars, r.first_date) == (9, 1, 100.0, None)


def test_top_customers(spark, feed):
    rows = sales.top_customers_by_rep(spark, feed, top=2).collect()
    nora = sorted((r.customer_rank, r.customer_name) for r in rows if r.person_id == 1)
    assert nora == [(1, "Quilt'n'Co"), (2, "Fern Works")]
    assert [r.customer_name for r in rows if r.person_id == 9] == ["Orphan Co"]


RECORD = T.StructType([T.StructField("person_id", T.LongType(), False),
                       T.StructField("first_name", T.StringType()), T.StructField("last_name", T.StringType())])
