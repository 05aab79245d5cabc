import datetime as dt
import random

import pytest

from pathwright.plans import commerce
from tests.feeds import write_feeds

ITEM = "struct<size:string,variant:string,options:array<string>>"
POS = (f"order_id bigint, placed_at timestamp, items array<{ITEM}>, "
       "customer struct<name:string,phone:string,address:struct<street1:string,street2:string,city:string,state:string,zipCode:string>>")
EDITS = f"edit_id bigint, order_id bigint, item_index int, action string, value string, item {ITEM}, edit_ts timestamp"
LINES = ("order_id string, created_time_utc timestamp, product_id string, user_id string, store_id string, "
         "country string, gmv double, payment_time_utc timestamp, datepartition date")
T0 = dt.datetime(2026, 3, 1, 10, 0, tzinfo=dt.timezone.utc)
# Made-up customer for the test.
CUSTOMER = ("Ann", "555", ("1 Main", None, "Springfield", "XX", "01234"))
ORDERS = [
    (1, T0, [("Medium", "Regular", ["Cheese"]), ("Large", "Thick", ["Cheese", "Pepperoni", "Mushrooms"])], CUSTOMER),
    (2, T0, [], CUSTOMER),
    (3, T0, None, None),
    (4, T0, [("Small", "Thin", ["Cheese", "Pepperoni", "Pepperoni", "Sausage"]), ("XL", "thin", None),
             ("Small", "Regular", ["Onions", None])], CUSTOMER),
]


def t(minutes):
    return T0 + dt.timedelta(minutes=minutes)


EDIT_ROWS = [
    (10, 1, 1, "add_option", "Sausage", None, t(1)),
    (10, 1, 1, "add_option", "Sausage", None, t(1)),  # a retried edit
    (11, 1, 2, "remove_option", "Cheese", None, t(2)),
    (12, 1, 3, "set_size", "Small", None, t(3)),       # no third item yet: skipped
    (13, 1, 0, "add_item", None, ("Small", "Regular", None), t(4)),
    (14, 1, 3, "add_option", "Onions", None, t(5)),    # third item exists now
    (15, 1, 1, "set_variant", None, None, t(6)),        # NULL value: skipped
    (16, 2, 1, "clear_options", None, None, t(1)),      # empty order: skipped
    (17, 3, 0, "add_item", None, ("Large", "Thin", ["Cheese"]), t(1)),
    (18, 99, 1, "set_size", "Large", None, t(1)),       # unknown order
    (20, 4, 1, "remove_option", "Pepperoni", None, t(1)),
    (19, 4, 1, "clear_options", None, None, t(1)),      # same time: edit id decides, 19 first
    (21, 4, 2, "set_size", "Medium", None, t(2)),
]


@pytest.fixture(scope="module")
def feed(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("pos"))
    return write_feeds(spark, folder, {"pos_orders": (ORDERS, POS), "order_edits": (EDIT_ROWS, EDITS)})


def python_remove_first(options, value):
    out = list(options)
    if value in out:
        out.remove(value)
    return out


def test_paid_gmv_and_clean_lines(spark, tmp_path):
    paid_at = t(20)
    rows = [("O1", T0, "p1", None, None, "DE", 5.5, paid_at, dt.date(2026, 3, 1)),
            ("O1", T0, "p2", None, None, "DE", 3.5, t(21), dt.date(2026, 3, 1)),
            ("O1", T0, "p3", None, None, "DE", 2.5, None, dt.date(2026, 3, 1)),
            ("O2", T0, "p1", "u", "s1", " de", 1.0, None, dt.date(2026, 3, 1)),
            ("O2", T0, "p1", "u", "s1", " de", 1.0, paid_at, dt.date(2026, 3, 1)),
            ("O2", T0, "p1", "u", "s1", " de", 1.0, paid_at, dt.date(2026, 3, 1)),
            (None, T0, "p9", None, None, None, None, None, dt.date(2026, 3, 2)),
            (None, T0, "p9", None, None, None, None, None, dt.date(2026, 3, 2))]
    feed = write_feeds(spark, str(tmp_path), {"shop_orders": (rows, LINES)})
    gmv = {r.country: r.gmv for r in commerce.paid_orders_gmv(spark, feed).collect()}
    assert gmv == {"DE": 9.0, " de": 2.0}
    clean = commerce.order_lines_dedup(spark, feed).collect()
    assert len(clean) == 5
    by_day = {(r.day, r.country): r for r in commerce.paid_gmv_by_day_country(spark, feed).collect()}
    assert by_day[(dt.date(2026, 3, 1), "DE")].gmv == 10.0
    assert by_day[(dt.date(2026, 3, 1), "DE")].orders == 2 and by_day[(dt.date(2026, 3, 1), "DE")].lines == 3
    share = {r.store_id: r.paid_share for r in commerce.paid_share_by_store(spark, feed).collect()}
    assert share["s1"] == 1.0 and share[None] == pytest.approx(2 / 4)


def random_log(seed, n_orders=12, n_edits=160):
    rng = random.Random(seed)
    opts = ["Cheese", "Pepperoni", "Sausage", None, "Onions"]

    def item():
        return (rng.choice(["Small", "Large", None]), rng.choice(["Thin", "Regular"]),
                None if rng.random() < 0.15 else [rng.choice(opts) for _ in range(rng.randint(0, 4))])

    orders = [(i, T0, None if rng.random() < 0.1 else [item() for _ in range(rng.randint(0, 3))], None)
              for i in range(n_orders)]
    actions = ["add_option", "remove_option", "clear_options", "set_size", "set_variant", "add_item", "teleport"]
    edit_rows = []
    for e in range(n_edits):
        action = rng.choice(actions)
        value = None if action in ("clear_options", "add_item") or rng.random() < 0.1 else rng.choice(
            ["Cheese", "Pepperoni", "Sausage", "Large", "Thin", "Olives"])
        edit_rows.append((e, rng.randrange(n_orders + 1), rng.randint(0, 5), action, value,
                          item() if action == "add_item" else None, t(rng.randint(0, 30))))
    return orders, edit_rows
