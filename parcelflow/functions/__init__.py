"""Column expressions shared by the operators (all built-in Spark functions)."""

from parcelflow.functions.expressions import (
    days_between,
    exact_mean,
    haversine_km,
    mean_pct,
    pct,
    round_half_up,
    year_filter,
)

__all__ = ["days_between", "exact_mean", "haversine_km", "mean_pct", "pct", "round_half_up", "year_filter"]
