"""Importing files of changing types, and merging batches under readers and writers."""

import os
from collections import Counter

import pandas as pd
import pytest

from builders import frame, order
from parcelflow.sources import compaction

RUNS = [{"run_id": 1, "batch_id": "20240105T020000", "table_name": "shop_orders", "status": "FAILED"}]


def _rows(df):
    return Counter(tuple(r) for r in df.collect())


def test_differing_rows_stop_a_compaction(spark, tmp_path):
    rows = frame(spark, "shop_orders", [order("a"), order("a"), order("b")])
    with pytest.raises(RuntimeError, match="differ"):
        compaction._check_same(rows, rows.distinct(), "shop_orders")


def _extract_file(root, date, batch, rows):
    os.makedirs(f"{root}/order_items/ingestion_date={date}", exist_ok=True)
    pd.DataFrame(rows).to_parquet(f"{root}/order_items/ingestion_date={date}/order_items_{batch}.parquet", index=False, coerce_timestamps="us")
