"""A pseudonymized copy gives the same analyses and names nobody."""

import hashlib
import hmac
import os

from pyspark.sql import functions as F

from compare import diff_rows, spark_rows
from parcelflow.operators.pseudonyms import PERSONAL_IDS, PERSONAL_TEXTS, pseudonym
from parcelflow.plans.delivery import delivery_performance_fact
from parcelflow.plans.refresh import current_tables, read_table
from parcelflow.plans.sharing import pseudonymized_copy
from parcelflow.sources.tables import Tables

KEY = b"made up for this test"


def _expected(value, key=KEY):
    return None if value is None else hmac.new(key, value.encode(), hashlib.sha256).hexdigest()[:32]


def test_pseudonyms_are_keyed_and_exact(spark):
    ids = ["a1", "A1", "a1 ", "", None, "ção", "a1"]
    rows = spark.createDataFrame([(i,) for i in ids], "id string")
    for key in (KEY, b"k" * 64, b"k" * 65, b"other"):
        assert [r[0] for r in rows.select(pseudonym(F.col("id"), key)).collect()] == [_expected(i, key) for i in ids]


def test_copy_gives_the_same_fact_and_holds_no_original(spark, data_root, tmp_path):
    source, copy = os.path.join(data_root, "sf0.001"), str(tmp_path / "copy")
    columns, fact = spark_rows(pseudonymized_copy(spark, source, KEY, copy))
    original = delivery_performance_fact(spark, source).select(*columns)
    ids = [columns.index(c) for c in ("order_id", "seller_id")]
    renamed = [tuple(_expected(v) if n in ids else v for n, v in enumerate(r)) for r in original.collect()]
    assert diff_rows(fact, renamed) == []

    tables = current_tables(Tables(spark, source))
    real = {v for rows in tables.values() for c in PERSONAL_IDS if c in rows.columns for v, in rows.select(c).distinct().collect()} - {None}
    assert len(tables) == 9
    for name, rows in tables.items():
        copied = read_table(spark, f"{copy}/{name}")
        assert copied.columns == rows.columns and copied.count() == rows.count()
        stored = copied.collect()
        assert not real & {v for r in stored for v in r if isinstance(v, str)}
        assert all(r[c] is None for r in stored for c in PERSONAL_TEXTS if c in copied.columns)
