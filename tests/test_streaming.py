"""Arriving batches, delivered twice or late, leave the same current orders and counts."""

from builders import frame, order
from parcelflow.streaming import orders as S


def test_redelivered_and_late_batches_keep_state_exact(spark, tmp_path):
    sink = S.CurrentOrdersSink(spark, str(tmp_path / "log"), str(tmp_path / "months"))
    late = {"delivered": "2024-03-20 10:00:00"}
    first = frame(spark, "shop_orders", [order("a", status="shipped", delivered=None), order("b")])
    second = frame(spark, "shop_orders", [order("a", batch="20240322T020000", **late),
                                          order("c", batch="20240322T020000")])
    older = frame(spark, "shop_orders", [order("a", status="created", delivered=None,
                                               batch="20240301T020000")])
    for epoch, batch in enumerate([first, second]):
        sink(batch, epoch)
    sink(second, 1)
    sink(older, 2)
    got = {r.order_id: r.order_status for r in S.read_current_orders(spark, str(tmp_path / "log")).collect()}
    assert got == {"a": "delivered", "b": "delivered", "c": "delivered"}
    month = S.monthly_late_rate(spark, str(tmp_path / "months")).collect()
    assert [(r.total_orders, r.late_rate) for r in month] == [(3, 33.33)]
