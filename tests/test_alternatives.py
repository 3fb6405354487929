"""The seller with the lowest risk among those who offer the same product."""

from builders import item, order, silver
from parcelflow.operators import gold as G
from parcelflow.operators.alternatives import lower_risk_sellers


def test_best_other_seller_of_the_product(spark):
    late = {"limit": "2024-03-01 12:00:00"}
    slow = [order(f"o{n}", carrier="2024-03-09 10:00:00", delivered="2024-03-12 10:00:00") for n in (1, 2)]
    waiting = [order("w1", status="approved", carrier=None, delivered=None),
               order("w2", status="approved", carrier=None, delivered=None)]
    items = [item("o1", seller="s1", **late), item("o2", seller="s1", product="p2", **late),
             item("q1", seller="s2"), item("q2", seller="s3"),
             # Nobody knows how punctual s4 is, so it is no option.
             item("w2", n=2, seller="s4"),
             item("w1", seller="s1"), item("w2", seller="s1", product="p2")]
    quick = [order("q1"), order("q2")]
    sellers = [{"seller_id": f"s{n}", "seller_zip_code_prefix": zip_code, "seller_state": "SP"}
               for n, zip_code in ((1, 3000), (2, 2000), (3, 1000), (4, 1000))]
    places = [{"geolocation_zip_code_prefix": zip_code, "geolocation_lat": lat, "geolocation_lng": -46.0}
              for zip_code, lat in ((1000, -23.0), (2000, -22.0), (3000, -10.0))]
    s = silver(spark, slow + waiting + quick, items, sellers=sellers, geo=places)
    rows = G.performance_rows(s)
    found = lower_risk_sellers(rows, G.seller_history(rows), G.seller_places(s, G.zip_centroids(s.geolocation)))
    got = {(r.order_id, r.order_item_id): (r.alternatives, r.best_seller_id, r.best_distance_km) for r in found.collect()}
    assert got == {("w1", 1): (2, "s3", 0.0), ("w2", 1): (0, None, None)}
