"""Removing people from the lake who have not ordered for long."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from parcelflow.operators import retention as R
from parcelflow.plans.refresh import rebuild, write_whole
from parcelflow.session import new_work_dir, temporary_dir
from parcelflow.sources.tables import Tables, read_table

DEFAULT_CUTOFF = "2023-01-01 00:00:00"


def purge_inactive_customers(spark: SparkSession, source_dir: str, cutoff: str = DEFAULT_CUTOFF,
                             lake_dir: str | None = None):
    """Writes the tables without people who have not ordered since the cut-off; counts removed rows.

    ``<lake>/tables`` gets the five tables with personal data, and ``<lake>``
    the current tables and facts rebuilt from them. The source stays as it is,
    so a stopped run can simply start again; delete the source once this
    has finished.
    """
    t, root = Tables(spark, source_dir), lake_dir or new_work_dir(spark, "retention")
    kept, counts = {}, None
    # The work tables name the people, so they must not outlive the run.
    with temporary_dir(spark, "inactive") as work:
        orders = write_whole(R.orders_of_people(t.shop_orders, t.customers), f"{work}/orders")
        people = write_whole(R.inactive_people(orders, cutoff), f"{work}/people")
        removed = write_whole(orders.join(people, "person", "left_semi").select("order_id"), f"{work}/removed")
        left = {"customers": R.without_people(t.customers, people),
                **{name: t[name].join(removed, "order_id", "left_anti").select(*t[name].columns) for name in R.ORDER_TABLES}}
        for name, rows in left.items():
            rows.write.mode("overwrite").parquet(f"{root}/tables/{name}.parquet")
            kept[name] = read_table(spark, f"{root}/tables", name)
    for name, rows in kept.items():
        both = (t[name].select(F.lit(1).alias("before"), F.lit(1).alias("removed"))
                .unionByName(rows.select(F.lit(0).alias("before"), F.lit(-1).alias("removed")))
                .agg(*(F.coalesce(F.sum(c), F.lit(0)).alias(f"rows_{c}") for c in ("before", "removed")))
                .select(F.lit(name).alias("table_name"), "*"))
        counts = both if counts is None else counts.unionByName(both)
    rebuild(Tables(spark, source_dir, kept), root)
    return counts


PURGE_INACTIVE_CUSTOMERS_SQL = f"""
WITH people AS (SELECT customer_id, min(customer_unique_id) AS unique_id FROM customers GROUP BY 1),
newest AS (SELECT * FROM shop_orders WHERE order_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY batch_id DESC) = 1),
owned AS (SELECT o.order_id, coalesce(p.unique_id, o.customer_id) AS person, o.order_purchase_timestamp AS bought
    FROM newest o LEFT JOIN people p ON o.customer_id = p.customer_id),
inactive AS (SELECT person FROM owned WHERE person IS NOT NULL GROUP BY 1
    HAVING count(*) FILTER (WHERE bought < TIMESTAMP '{DEFAULT_CUTOFF}') > 0
       AND count(*) FILTER (WHERE bought >= TIMESTAMP '{DEFAULT_CUTOFF}') = 0),
gone AS (SELECT order_id FROM owned WHERE person IN (SELECT person FROM inactive))
SELECT 'customers' AS table_name, count(*) AS rows_before, count(*) FILTER (
    WHERE coalesce(customer_unique_id, customer_id) IN (SELECT person FROM inactive)) AS rows_removed FROM customers
""" + "".join(f"""UNION ALL SELECT '{name}', count(*), count(*) FILTER (WHERE order_id IN (SELECT order_id FROM gone)) FROM {name}
""" for name in R.ORDER_TABLES)
