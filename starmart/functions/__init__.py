"""Column expressions shared by the cleaning, star-schema and report jobs.

All are built from ``pyspark.sql.functions`` so they stay inside whole-stage codegen.
"""

from starmart.functions.scalar import (
    date_key,
    date_parts,
    delivery_days,
    fill_default,
    haversine_km,
    is_weekend,
    line_total,
    nulls_first,
    weekday_name,
)

__all__ = [
    "date_key",
    "date_parts",
    "delivery_days",
    "fill_default",
    "haversine_km",
    "is_weekend",
    "line_total",
    "nulls_first",
    "weekday_name",
]
