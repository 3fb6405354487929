"""Placing fulfilment hubs close to the customers."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelflow.functions.expressions import EARTH_RADIUS_KM

HUB_SCHEMA = "step int, zip_code_prefix int, lat double, lng double, mean_km double, orders bigint"
#: Places compared with all demand points at a time.
PLACES_AT_ONCE = 64


def distances(lat: np.ndarray, lng: np.ndarray, points: np.ndarray) -> np.ndarray:
    """Great-circle km from every place (rows) to every point, given as rows of latitude and longitude."""
    la, lo = np.radians(lat)[:, None], np.radians(lng)[:, None]
    point_la, point_lo = np.radians(points.T)
    a = np.sin((point_la - la) / 2) ** 2 + np.cos(la) * np.cos(point_la) * np.sin((point_lo - lo) / 2) ** 2
    return 2 * EARTH_RADIUS_KM * np.arcsin(np.sqrt(np.minimum(a, 1)))


def place_hubs(demand: DataFrame, places: DataFrame, k: int) -> DataFrame:
    """Choose ``k`` hubs one by one, each where it lowers the mean distance to the nearest hub most.

    ``demand`` has lat, lng and orders, ``places`` has zip_code_prefix, lat and
    lng. Both have at most one row per zip prefix, so at most 100,000 of these
    five-digit numbers: the demand goes to every task, and Spark compares the
    places. Ties go to the lower zip. Returns HUB_SCHEMA, where ``orders`` are
    those nearest to the hub once all are chosen; no demand gives no rows.
    """
    spark = demand.sparkSession
    rows = demand.select("lat", "lng", "orders").orderBy("lat", "lng").toPandas()
    points, orders = rows[["lat", "lng"]].to_numpy(float), rows["orders"].to_numpy(np.int64)
    nearest, hub_of, hubs = np.full(len(points), np.inf), np.zeros(len(points), int), []

    def mean_km(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo in range(0, batch.num_rows, PLACES_AT_ONCE):
                part = batch.slice(lo, PLACES_AT_ONCE)
                km = np.minimum(distances(part["lat"].to_numpy(), part["lng"].to_numpy(), points), nearest)
                yield pa.record_batch([*part.columns, pa.array((km * orders).sum(1) / orders.sum())],
                                      names=["zip_code_prefix", "lat", "lng", "mean_km"])

    for step in range(1, k + 1 if len(points) else 1):
        free = places.where(~F.col("zip_code_prefix").isin([h.zip_code_prefix for h in hubs]))
        best = (free.select("zip_code_prefix", "lat", "lng")
                .mapInArrow(mean_km, "zip_code_prefix int, lat double, lng double, mean_km double")
                .orderBy("mean_km", "zip_code_prefix").first())
        if best is None:
            break
        hubs.append(best)
        km = distances(np.array([best.lat]), np.array([best.lng]), points)[0]
        hub_of[km < nearest] = step
        nearest = np.minimum(nearest, km)
    return spark.createDataFrame([(n, *h, int(orders[hub_of == n].sum())) for n, h in enumerate(hubs, 1)], HUB_SCHEMA)
