"""Derived trip measures, shared by training and scoring to prevent training-serving skew."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, get, lit, log1p, try_divide, when

from cabinwise.domain import AGE_BANDS, AGE_LABELS, CABIN_CLASSES, DEFAULT_AGE_GROUP


def sum_or_zero(col: Column | str) -> Column:
    """Sum the non-null values, returning 0 if there are none."""
    return coalesce(F.sum(col), lit(0))


def is_finite(col: Column) -> Column:
    return F.abs(col.cast("double")) < float("inf")


def is_cabin_class() -> Column:
    return F.col("flight_type").isin(*CABIN_CLASSES)


def age_group_number() -> Column:
    """Return the zero-based age group index, or null if the age is outside every group."""
    age = F.col("age")
    return coalesce(*(when(age.between(*band), i) for i, band in enumerate(AGE_BANDS)))


def age_group_label() -> Column:
    return get(lit(list(AGE_LABELS)), age_group_number())


def trip_ratios() -> dict[str, Column]:
    """Return price-per-kilometre and speed expressions, which are null if the divisor is 0."""
    return {
        "price_per_km": try_divide("price", "distance"),
        "speed_kmh": try_divide("distance", "flight_hours"),
    }


def derived_features() -> dict[str, Column]:
    """Return expressions for the model features derived from a trip's columns."""
    return {
        "age_group": coalesce(age_group_number(), lit(DEFAULT_AGE_GROUP)),
        "price_log": log1p("price"),
        "hotel_total_log": log1p("hotel_total"),
    }


def has_valid_log_inputs() -> Column:
    """Check that log1p is defined for both amounts, which every model requires for scoring."""
    return (F.col("price") > -1) & (F.col("hotel_total") > -1)
