"""Data-quality rules and the default eighteen-check suite.

Rules are data: each names a check, a table and what makes a row (or a
key) fail. Row rules of one table are fused into a single aggregation pass;
uniqueness rules are one grouped aggregation; foreign-key rules are one
anti-join each. Every rule yields ``(check_name, failed_count)``.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelflow.operators.profiling import key_text


@dataclass(frozen=True)
class RowRule:
    """A row fails when ``condition`` is true (NULL comparisons pass)."""

    check_name: str
    table: str
    condition: Column
    kind: str


@dataclass(frozen=True)
class UniqueRule:
    """A key value fails when two or more stored rows hold it (NULLs form one group)."""

    check_name: str
    table: str
    keys: tuple[str, ...]


@dataclass(frozen=True)
class ReferenceRule:
    """A child row fails when its key has no parent (a NULL child key has none)."""

    check_name: str
    table: str
    column: str
    parent: str
    parent_column: str


def not_null(check: str, table: str, col: str) -> RowRule:
    return RowRule(check, table, F.col(col).isNull(), "not_null")


def negative(check: str, table: str, cols: Sequence[str], strict: bool = False) -> RowRule:
    """Any listed column below 0 (or at most 0 with ``strict``); each row fails once."""
    conds = [(F.col(c) <= 0) if strict else (F.col(c) < 0) for c in cols]
    cond = conds[0]
    for c in conds[1:]:
        cond = cond | c
    return RowRule(check, table, F.coalesce(cond, F.lit(False)), "sign")


def outside(check: str, table: str, col: str, lo, hi) -> RowRule:
    return RowRule(check, table, F.coalesce(~F.col(col).between(lo, hi), F.lit(False)), "range")


def before(check: str, table: str, later: str, earlier: str) -> RowRule:
    return RowRule(check, table, F.coalesce(F.col(later) < F.col(earlier), F.lit(False)),
                   "time_order")


def default_rules() -> list:
    """The default suite of eighteen checks."""
    return [
        not_null("CUSTOMERS_001_customer_id_not_null", "customers", "customer_id"),
        UniqueRule("CUSTOMERS_002_customer_id_duplicate", "customers", ("customer_id",)),
        not_null("SELLERS_001_seller_id_not_null", "sellers", "seller_id"),
        UniqueRule("SELLERS_002_seller_id_duplicate", "sellers", ("seller_id",)),
        not_null("PRODUCTS_001_product_id_not_null", "products", "product_id"),
        negative("PRODUCTS_002_negative_dimension", "products",
                 ("product_weight_g", "product_length_cm", "product_height_cm",
                  "product_width_cm")),
        not_null("ORDERS_001_order_id_not_null", "shop_orders", "order_id"),
        UniqueRule("ORDERS_002_order_id_duplicate", "shop_orders", ("order_id",)),
        before("ORDERS_003_invalid_purchase_approved_time", "shop_orders", "order_approved_at",
               "order_purchase_timestamp"),
        before("ORDERS_004_invalid_delivery_time", "shop_orders",
               "order_delivered_customer_date", "order_purchase_timestamp"),
        UniqueRule("ORDER_ITEMS_001_duplicate_order_item", "order_items",
                   ("order_id", "order_item_id")),
        negative("ORDER_ITEMS_002_invalid_price", "order_items", ("price",), strict=True),
        negative("ORDER_ITEMS_003_invalid_freight", "order_items", ("freight_value",)),
        ReferenceRule("FK_001_order_items_product_missing", "order_items", "product_id",
                      "products", "product_id"),
        ReferenceRule("FK_002_order_items_seller_missing", "order_items", "seller_id",
                      "sellers", "seller_id"),
        ReferenceRule("FK_003_orders_customer_missing", "shop_orders", "customer_id",
                      "customers", "customer_id"),
        negative("PAYMENT_001_invalid_payment_value", "order_payments", ("payment_value",),
                 strict=True),
        outside("REVIEW_001_invalid_review_score", "order_reviews", "review_score", 1, 5),
    ]


# Identity of a row of each table, for listing failing rows.
ROW_IDENTITY: dict[str, tuple[str, ...]] = {
    "customers": ("customer_id",),
    "sellers": ("seller_id",),
    "products": ("product_id",),
    "shop_orders": ("order_id",),
    "order_items": ("order_id", "order_item_id"),
    "order_payments": ("order_id", "payment_sequential"),
    "order_reviews": ("review_id", "order_id"),
}


def _union(frames: Sequence[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def _by_table(rules, kind):
    groups: dict[str, list] = {}
    for r in rules:
        if isinstance(r, kind):
            groups.setdefault(r.table, []).append(r)
    return groups


def parent_keys(tables: Mapping[str, DataFrame], rule: ReferenceRule) -> DataFrame:
    """The distinct keys that a reference may name, as ``_k``."""
    return (tables[rule.parent].select(F.col(rule.parent_column).alias("_k"))
            .where(F.col("_k").isNotNull()).distinct())


def check_counts(tables: Mapping[str, DataFrame], rules: Sequence | None = None) -> DataFrame:
    """``(check_name, failed_count)`` for every rule, computed table by table."""
    rules = default_rules() if rules is None else list(rules)
    parts = []
    for table, rs in _by_table(rules, RowRule).items():
        wide = tables[table].agg(*[F.count_if(r.condition).alias(r.check_name) for r in rs])
        parts.append(wide.unpivot([], [r.check_name for r in rs], "check_name", "failed_count"))
    for r in rules:
        if isinstance(r, UniqueRule):
            parts.append(
                tables[r.table].groupBy(*r.keys).agg(F.count(F.lit(1)).alias("_n"))
                .agg(F.count_if(F.col("_n") > 1).alias("failed_count"))
                .select(F.lit(r.check_name).alias("check_name"), "failed_count"))
        elif isinstance(r, ReferenceRule):
            child = tables[r.table].select(F.col(r.column).alias("_k"))
            parts.append(
                child.join(parent_keys(tables, r), "_k", "left_anti")
                .agg(F.count(F.lit(1)).alias("failed_count"))
                .select(F.lit(r.check_name).alias("check_name"), "failed_count"))
    return _union(parts).select("check_name", F.col("failed_count").cast("bigint"))


def quality_report(tables: Mapping[str, DataFrame], rules: Sequence | None = None) -> DataFrame:
    """All checks with PASS at zero failures, else FAIL; PASS first, then by name."""
    counts = check_counts(tables, rules)
    status = F.when(F.col("failed_count") == 0, F.lit("PASS")).otherwise(F.lit("FAIL"))
    return (counts.withColumn("status", status)
            .orderBy(F.col("status").desc(), F.col("check_name").asc()))


def failing_rows(tables: Mapping[str, DataFrame], rules: Sequence | None = None) -> DataFrame:
    """Every failing stored row, tagged with its check, table and key text.

    Uniqueness checks list every row of a repeated key; the other checks
    list the failing rows. ``row`` holds the whole row as JSON so it can be
    inspected or quarantined.
    """
    rules = default_rules() if rules is None else list(rules)
    parts = []
    for r in rules:
        df = tables[r.table]
        ident = ROW_IDENTITY[r.table]
        payload = F.to_json(F.struct(*df.columns)).alias("row")
        head = [F.lit(r.check_name).alias("check_name"), F.lit(r.table).alias("table_name")]
        if isinstance(r, RowRule):
            parts.append(df.where(r.condition).select(
                *head, key_text(ident, "").alias("key_value"), payload))
        elif isinstance(r, UniqueRule):
            repeated = (df.groupBy(*r.keys).agg(F.count(F.lit(1)).alias("_n"))
                        .where(F.col("_n") > 1).drop("_n"))
            parts.append(df.join(repeated, [df[k].eqNullSafe(repeated[k]) for k in r.keys],
                                 "left_semi")
                         .select(*head, key_text(r.keys, "").alias("key_value"), payload))
        else:
            child = df.withColumn("_k", F.col(r.column))
            parts.append(child.join(parent_keys(tables, r), "_k", "left_anti").select(
                *head, key_text(ident, "").alias("key_value"), payload))
    return _union(parts)


def failing_keys(rows: DataFrame) -> DataFrame:
    """Failing rows counted per check and key."""
    return (rows.groupBy("check_name", "table_name", "key_value")
            .agg(F.count(F.lit(1)).alias("rows")))
