"""Payments against item costs, drivers of the late rate, and features as of the purchase (all rows are made up)."""

import datetime as dt
from decimal import Decimal

import pytest

from builders import frame, item, order, silver
from parcelflow.operators import gold as G
from parcelflow.operators.drivers import late_rate_drivers
from parcelflow.operators.payments import reconcile_payments
from parcelflow.operators.purchase_features import purchase_time_features


def _payment(oid, n, value):
    return {"order_id": oid, "order_item_id": n, "payment_sequential": n, "payment_value": None if value is None else Decimal(value)}


def test_several_items_and_payments_do_not_multiply(spark):
    orders = [order(o) for o in ("even", "less", "more", "none", "bare", "odd")]
    items = [item("even", 1), item("even", 2), item("less"), item("more"), item("none"), item("odd", price=None), item("lost")]
    paid = [_payment("even", 1, "20.50"), _payment("even", 2, "1.50"), _payment("less", 1, "10.99"), _payment("more", 1, "11.01"),
            _payment("none", 1, None), _payment("bare", 1, "5"), _payment("stray", 1, "7")]
    rows = reconcile_payments(frame(spark, "shop_orders", orders), frame(spark, "order_items", items),
                              frame(spark, "order_payments", paid)).collect()
    got = {r.order_id: (r.due, r.paid, r.difference, r.outcome) for r in rows}
    money = Decimal
    assert got == {
        "even": (money("22.00"), money("22.00"), money(0), "paid"), "less": (money(11), money("10.99"), money("-0.01"), "underpaid"),
        "more": (money(11), money("11.01"), money("0.01"), "overpaid"), "none": (money(11), money(0), money(-11), "unpaid"),
        "bare": (None, money(5), None, "no items"), "odd": (None, money(0), None, "unknown"),
        "lost": (money(11), money(0), money(-11), "no order"), "stray": (None, money(7), None, "no order")}


def _sale(oid, year, seller, late, state="SP", km=10.0):
    return {"order_id": oid, "seller_id": seller, "is_delivery_late": late, "customer_state": state, "distance_km": km,
            "order_purchase_year": year}


def _perf(spark, sales):
    names = ("order_id", "seller_id", "is_delivery_late", "customer_state", "distance_km", "order_purchase_year")
    return spark.createDataFrame([tuple(s[n] for n in names) for s in sales],
                                 "order_id string, seller_id string, is_delivery_late int, customer_state string, "
                                 "distance_km double, order_purchase_year int")


def test_effects_add_up_to_the_change_of_the_rate(spark):
    sales = [_sale("a", 2023, "s1", 0), _sale("b", 2023, "s1", 1), _sale("c", 2023, "s2", 0, None), _sale("d", 2023, "s2", 0, km=None),
             _sale("e", 2024, "s1", 1), _sale("f", 2024, "s3", 1, "RJ", 2000.0), _sale("g", 2024, "s1", 0), _sale("g", 2024, "s2", 0),
             _sale("open", 2024, "s1", None), _sale("old", 2022, "s1", 1)]
    rows = late_rate_drivers(_perf(spark, sales), 2024).collect()
    change = 100 * 2 / 3 - 25
    for dimension in ("seller", "customer_state", "distance"):
        assert sum(r.rate_effect + r.mix_effect for r in rows if r.dimension == dimension) == pytest.approx(change, abs=1e-5)
    sellers = {r.segment: tuple(r)[2:6] for r in rows if r.dimension == "seller"}
    assert sellers == {"s1": (2, 1, 1, 1), "s2": (2, 0, 0, 0), "s3": (0, 0, 1, 1), "several": (0, 0, 1, 0)}
    assert {r.segment for r in rows if r.dimension == "distance"} == {"0-50 km", "1000+ km", None}
    first = next(r for r in rows if r.segment == "s1")
    assert first.rate_effect == pytest.approx((2 / 4 + 1 / 3) / 2 * 50, abs=1e-6)
    assert late_rate_drivers(_perf(spark, sales), 2022).isEmpty()


def _features(spark, orders, items):
    rows = G.performance_rows(silver(spark, orders, items))
    return {r.order_id: r for r in purchase_time_features(rows).collect()}


def test_features_know_only_what_had_happened(spark):
    orders = [order("first", purchase="2024-03-01 10:00:00", carrier="2024-03-04 10:00:00", delivered="2024-03-12 10:00:00"),
              order("during", purchase="2024-03-02 10:00:00", carrier=None, delivered=None),
              # Bought at the very moment of the hand-over, which therefore does not count yet.
              order("moment", purchase="2024-03-04 10:00:00", carrier="2024-03-05 10:00:00", delivered="2024-03-06 10:00:00"),
              order("after", purchase="2024-03-04 10:00:01", carrier=None, delivered=None),
              order("edge", purchase="2024-03-16 10:00:00", carrier=None, delivered=None),
              order("undated", purchase=None)]
    got = _features(spark, orders, [item(o["order_id"]) for o in orders])
    known = {k: (r.seller_handovers, r.seller_late_rate, r.seller_processing_days, r.seller_open_items, r.state_late_rate)
             for k, r in got.items()}
    assert known == {"first": (0, None, None, 0, None), "during": (0, None, None, 1, None), "moment": (0, None, None, 2, None),
                     "after": (1, 1.0, 3.0, 2, None), "edge": (2, 1.0, 2.0, 2, 0.5)}
    assert got["first"].is_delivery_late == 1 and got["first"].order_purchase_date == dt.date(2024, 3, 1)


def test_what_comes_later_changes_no_feature(spark):
    orders = [order(f"o{n}", purchase=f"2024-03-{n:02} 10:00:00", carrier=f"2024-03-{n + 1:02} 12:00:00",
                    delivered=f"2024-03-{n + 5:02} 10:00:00") for n in range(1, 12)]
    whole = _features(spark, orders, [item(o["order_id"]) for o in orders])
    cut = dt.datetime(2024, 3, 7, 10)
    for o in orders:
        for step in ("order_delivered_carrier_date", "order_delivered_customer_date"):
            o[step] = o[step] if o[step] < cut else None
    before = [o for o in orders if o["order_purchase_timestamp"] <= cut]
    cut_off = _features(spark, before, [item(o["order_id"]) for o in before])
    for name, row in cut_off.items():
        assert {**whole[name].asDict(), "is_delivery_late": None} == {**row.asDict(), "is_delivery_late": None}
