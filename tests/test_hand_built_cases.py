"""Small cases, worked out by hand, of questions about orders, payments, sellers and places (all rows are made up)."""

from decimal import Decimal

import pytest

from builders import frame, item, order, silver, ts
from parcelflow.operators import changes as C
from parcelflow.operators import gold as G
from parcelflow.operators import insights as I
from parcelflow.operators.hubs import place_hubs
from parcelflow.operators.places import clean_places
from parcelflow.operators.review_words import late_words, word_counts

B1, B2, B3 = "20240302T020000", "20240304T020000", "20240306T020000"


def _payments(spark, *rows):
    return frame(spark, "order_payments", [dict(zip(("order_id", "payment_sequential", "payment_type", "payment_installments"), r)) for r in rows])


def test_a_version_lasts_until_a_value_changes(spark):
    shipped = {"status": "shipped", "delivered": None}
    landed = [order("a", batch=B1, **shipped), order("a", batch=B1, **shipped), order("a", batch=B2, **shipped), order("a", batch=B3)]
    got = C.order_versions(frame(spark, "shop_orders", landed)).collect()
    assert {(r.version, r.order_status, r.valid_from_batch, r.valid_to_batch) for r in got} == {
        (1, "shipped", B1, B3), (2, "delivered", B3, None)}


def test_a_look_back_catches_late_orders_but_not_at_its_very_bound(spark):
    first = {"purchase": "2024-03-01 10:00:00"}
    landed = [order("a", batch=B1, **first), order("b", purchase="2024-03-03 10:00:00", batch=B2),
              order("c", purchase="2024-03-02 10:00:00", batch=B3), order("a", batch=B3, **first)]
    got = {tuple(r) for r in C.watermark_gaps(frame(spark, "shop_orders", landed), (0, 2)).collect()}
    assert got == {(0, "new", 3, 1), (0, "update", 1, 1), (2, "new", 3, 0), (2, "update", 1, 1)}


def test_only_new_items_and_other_levels_are_changes(spark):
    schema = "order_id string, order_item_id int, seller_id string, risk_level string, risk_score double"
    old = spark.createDataFrame([("a", 1, "s", "LOW", 10.0), ("b", 1, "s", "HIGH", 70.0), ("gone", 1, "s", "LOW", 1.0)], schema)
    new = spark.createDataFrame([("a", 1, "s", "HIGH", 65.0), ("b", 1, "s", "HIGH", 90.0), ("c", 1, "s", "LOW", 5.0)], schema)
    got = {r.order_id: (r.old_level, r.new_level, r.old_score, r.new_score) for r in C.level_changes(old, new).collect()}
    assert got == {"a": ("LOW", "HIGH", 10.0, 65.0), "c": (None, "LOW", None, 5.0)}


def test_people_are_followed_across_their_customer_ids(spark):
    late, waiting = {"delivered": "2024-03-15 10:00:00"}, {"delivered": None}
    orders = [order("1", "c1", **late), order("2", "c2", purchase="2024-03-20 10:00:00", **waiting),
              # Bought while the late order was still on its way, so not after it.
              order("3", "c3", **late), order("4", "c3", purchase="2024-03-12 10:00:00", **waiting), order("5", "c4")]
    people = [{"customer_id": c, "customer_unique_id": u} for c, u in (("c1", "u1"), ("c2", "u1"), ("c3", "u2"), ("c4", "u3"))]
    got = I.repeat_customer_lateness(frame(spark, "shop_orders", orders), frame(spark, "customers", people)).collect()
    assert {tuple(r) for r in got} == {(1, 2, 1, 50.0), (0, 1, 0, 0.0)}


def test_places_get_one_spelling_and_gaps_the_usual_one_of_the_zip(spark):
    customers = [{"customer_id": "c1", "customer_zip_code_prefix": 1, "customer_city": "  SÃO  Paulo ", "customer_state": "sp"},
                 {"customer_id": "c2", "customer_zip_code_prefix": 1}]
    sellers = [{"seller_id": "s1", "seller_zip_code_prefix": 9, "seller_city": "Rio de Janeiro / rj", "seller_state": " "}]
    points = [{"geolocation_zip_code_prefix": 1, "geolocation_city": city, "geolocation_state": state}
              for city, state in (("Campinas", "sp"), ("campinas", "SP"), ("Santos", "RJ"))]
    got = clean_places(frame(spark, "customers", customers), frame(spark, "sellers", sellers), frame(spark, "geolocation", points))
    assert {tuple(r) for r in got.collect()} == {
        ("customer", "c1", "sao paulo", "SP"), ("customer", "c2", "campinas", "SP"), ("seller", "s1", "rio de janeiro", None)}


def test_the_first_payment_names_the_type_and_orders_count_once(spark):
    perf = G.performance_fact(silver(spark, [order("a", delivered="2024-03-12 10:00:00"), order("b")], [item("a"), item("a", 2), item("b")]))
    got = I.payment_mix_by_lateness(perf, _payments(spark, ("a", 2, "voucher", 1), ("a", 1, "credit_card", 5))).collect()
    assert {tuple(r) for r in got} == {("credit_card", "4-6", 1, 100.0, 11.0), ("unknown", "unknown", 1, 0.0, 4.0)}


def test_freight_share_is_of_sums_and_skips_unpriced_items(spark):
    rows = [(10.0, "100", "10"), (20.0, "50", "5.55"), (10.0, "0", "9"), (None, "10", "1"), (2000.0, "10", None), (2000.0, "10", "20")]
    frame_ = spark.createDataFrame([(d, *(None if v is None else Decimal(v) for v in money)) for d, *money in rows],
                                   "distance_km double, price decimal(10,2), freight_value decimal(10,2)")
    assert [tuple(r) for r in I.freight_share_by_distance(frame_).collect()] == [
        ("0-50 km", 1, 2, 7.78, 10.37), ("1000+ km", 6, 1, 20.0, 200.0)]


def test_approvals_before_the_purchase_are_no_delay(spark):
    approved = {"a": "2024-03-01 12:00:00", "b": "2024-03-02 16:00:00", "c": "2024-02-28 10:00:00", "d": None}
    orders = [{**order(o), "order_approved_at": at and ts(at)} for o, at in approved.items()]
    payments = _payments(spark, *((o, 1, "credit_card", 1) for o in "abc"))
    got = I.approval_delay_by_payment(frame(spark, "shop_orders", orders), payments).collect()
    assert {tuple(r)[1:] for r in got} == {("credit_card", 3, 2, 16.0, 50.0), ("unknown", 1, 0, None, None)}


def test_a_scorecard_counts_items_and_orders_apart(spark):
    perf = G.performance_fact(silver(spark, [order("a"), order("b", carrier="2024-03-04 10:00:00")], [item("a"), item("a", 2), item("b")]))
    risk = spark.createDataFrame([("s1", "HIGH"), ("s1", "LOW"), ("s1", "MEDIUM")], "seller_id string, risk_level string")
    assert [tuple(r) for r in I.seller_scorecard(perf, risk).collect()] == [("s1", "RJ", 3, 2, 33.33, 0.0, None, 1.67, 33.33)]


def test_hubs_stand_where_most_distance_is_saved(spark):
    places = spark.createDataFrame([(1, -23.0, -46.0), (2, -22.0, -46.0), (3, -10.0, -46.0)], "zip_code_prefix int, lat double, lng double")
    demand = spark.createDataFrame([(-23.0, -46.0, 10), (-22.0, -46.0, 1), (-10.0, -46.0, 5)], "lat double, lng double, orders bigint")
    hubs = place_hubs(demand, places, 2).orderBy("step").collect()
    assert [(h.step, h.zip_code_prefix, h.orders) for h in hubs] == [(1, 1, 11), (2, 3, 5)]
    degree = 6371 * 3.141592653589793 / 180
    assert [h.mean_km for h in hubs] == pytest.approx([(1 + 5 * 13) * degree / 16, degree / 16])


def test_a_word_counts_once_in_each_review(spark):
    orders = [order("late", delivered="2024-03-15 10:00:00"), order("punctual"), order("lost", delivered=None)]
    reviews = [{"review_id": o, "order_id": o, "review_comment_message": text} for o, text in (
        ("late", "Atrasado! Muito ATRASADO"), ("punctual", "muito bom"), ("punctual", None), ("lost", "nada"))]
    counts = word_counts(frame(spark, "order_reviews", reviews), frame(spark, "shop_orders", orders))
    got = {r.word: (r.late_reviews, r.punctual_reviews, r.late_share, r.punctual_share, r.lift) for r in late_words(counts).collect()}
    assert got == {"atrasado": (1, 0, 1.0, 0.0, None), "muito": (1, 1, 1.0, 1.0, 1.0), "bom": (0, 1, 0.0, 1.0, 0.0)}
