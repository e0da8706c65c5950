"""Aggregate bookings by class, agency, company, age, route, hotel and calendar period."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    collect_list,
    concat,
    count,
    count_if,
    create_map,
    desc,
    desc_nulls_last,
    explode,
    inline,
    lit,
    map_from_entries,
    struct,
    trunc,
    try_divide,
    try_element_at,
    when,
    zeroifnull,
)

from cabinwise.domain import AGE_LABELS, CABIN_CLASSES, CLASS_SLUGS
from cabinwise.functions.dates import parse_booking_date, month_label
from cabinwise.functions.measures import is_cabin_class, sum_or_zero
from cabinwise.operators.joins import fill_missing_groups
from cabinwise.operators.ordering import SortedSlices, with_row_number, get_top_n
from cabinwise.sources.tables import create_literal_table
from cabinwise.workspace import checkpoint

ROUTE_SEPARATOR = " → "
TOP_ROUTES = 15
TOP_HOTELS = 10


def _class_count_columns() -> list[Column]:
    return [
        count_if(col("flight_type") == name).alias(f"{slug}_trips")
        for name, slug in CLASS_SLUGS.items()
    ]


def aggregate_legs(flights: DataFrame, *keys: str) -> DataFrame:
    """Compute the leg count (`n_legs`), priced leg count (`n_priced`) and `revenue` by `keys`.

    Leg breakdowns build on these aggregates so that several can share one scan of the flights.
    """
    return flights.groupBy(*keys).agg(
        count("*").alias("n_legs"),
        count("price").alias("n_priced"),
        sum_or_zero("price").alias("revenue"),
    )


def compute_value_shares(
    totals: DataFrame, value_col: str, count_col: str
) -> DataFrame:
    """Return the total count, percentage share and rank of each non-null value in `value_col`."""
    counts = (
        totals.dropna(subset=[value_col])
        .groupBy(value_col)
        .agg(F.sum(count_col).alias(count_col))
    )
    sorted_counts = SortedSlices.of(counts, [], [desc(count_col), value_col])
    ranked = sorted_counts.running_totals({"rows": col(count_col), "values": lit(1)})
    return ranked.select(
        value_col,
        count_col,
        (100 * col(count_col) / col("total_rows")).alias("share_pct"),
        col("running_values").cast("int").alias("count_rank"),
    )


def agency_prices(totals: DataFrame) -> DataFrame:
    """Compute each agency's leg count and mean price per class.

    `totals` is the output of `aggregate_legs`, grouped by agency and class.
    """

    def mean_price(cabin_class: str) -> Column:
        in_class = col("flight_type") == cabin_class
        return try_divide(
            *(F.sum(when(in_class, col(name))) for name in ("revenue", "n_priced"))
        )

    prices = [
        mean_price(name).alias(f"{slug}_price") for name, slug in CLASS_SLUGS.items()
    ]
    by_agency = totals.filter(col("agency").isNotNull()).groupBy("agency")
    return by_agency.agg(F.sum("n_legs").alias("n_legs"), *prices)


def get_top_routes(trips: DataFrame, limit: int = TOP_ROUTES) -> DataFrame:
    routes = trips.select(
        concat("origin", lit(ROUTE_SEPARATOR), "destination").alias("route")
    )
    counts = routes.dropna().groupBy("route").agg(count("*").alias("n_trips"))
    return get_top_n(counts, [desc("n_trips"), "route"], limit, "route_rank")


def get_top_hotels_by_revenue(hotels: DataFrame, limit: int = TOP_HOTELS) -> DataFrame:
    """Return the top hotels by revenue, compared in whole cents so float error cannot break ties."""
    revenues = (
        hotels.filter(col("hotel_name").isNotNull())
        .groupBy("hotel_name")
        .agg(sum_or_zero("total").alias("revenue"))
    )
    cents = F.round(col("revenue") * 100)
    return get_top_n(revenues, [cents.desc(), "hotel_name"], limit, "revenue_rank")


def company_mix(trips: DataFrame) -> DataFrame:
    """Count each company's trips per class and rank companies by mean price."""
    companies = (
        trips.filter(col("company").isNotNull())
        .groupBy("company")
        .agg(
            *_class_count_columns(),
            count("*").alias("n_trips"),
            avg("price").alias("mean_price"),
        )
    )
    ranked = with_row_number(
        companies, [], [desc_nulls_last("mean_price"), "company"], "price_rank"
    )
    return ranked.withColumn("price_rank", col("price_rank").cast("int"))


def segment_mix(trips: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Count trips per class for each value of each dimension."""
    return (
        trips.filter(is_cabin_class())
        .unpivot("flight_type", list(dimensions), "dimension", "segment")
        .dropna()
        .groupBy("dimension", "segment")
        .agg(*_class_count_columns())
    )


def age_group_mix(trips: DataFrame) -> DataFrame:
    """Compute the trip count and mean price by age group and class, including empty groups."""
    expected_groups = create_literal_table(
        trips.sparkSession,
        [
            (group, name, order)
            for order, group in enumerate(AGE_LABELS)
            for name in CABIN_CLASSES
        ],
        "age_group string, flight_type string, group_order int",
    )
    metrics = trips.groupBy("age_group", "flight_type").agg(
        count("*").alias("n_trips"), avg("price").alias("mean_price")
    )
    return fill_missing_groups(expected_groups, metrics, ["n_trips"])


def summarize_classes(trips: DataFrame) -> DataFrame:
    """Return the trip count, share, mean price and mean distance of each class, in cabin order."""

    def build_class_metrics(order: int, cabin_class: str) -> Column:
        in_class = col("flight_type") == cabin_class
        return struct(
            lit(cabin_class).alias("flight_type"),
            lit(order).alias("class_order"),
            count_if(in_class).alias("n_trips"),
            try_divide(100 * count_if(in_class), count_if(is_cabin_class())).alias(
                "share_pct"
            ),
            avg(when(in_class, col("price"))).alias("mean_price"),
            avg(when(in_class, col("distance"))).alias("mean_distance"),
        )

    classes = array(
        *(build_class_metrics(*entry) for entry in enumerate(CABIN_CLASSES, start=1))
    )
    return trips.agg(classes.alias("classes")).select(inline("classes"))


def monthly_series(totals: DataFrame) -> DataFrame:
    """Compute bookings and revenue per month.

    `totals` is the output of `aggregate_legs`, grouped by the raw date string, so dates are only
    parsed after that aggregation.
    """
    month = col("month_start")
    by_month = totals.groupBy(
        trunc(parse_booking_date("flight_date"), "month").alias("month_start")
    )
    monthly_totals = checkpoint(
        by_month.agg(
            F.sum("n_legs").alias("bookings"), F.sum("revenue").alias("revenue")
        )
    )
    return monthly_totals.filter(month.isNotNull()).select(
        month,
        F.year(month).alias("travel_year"),
        F.month(month).alias("travel_month"),
        month_label(month).alias("month_label"),
        "bookings",
        "revenue",
    )


def compute_yearly_class_shares(totals: DataFrame) -> DataFrame:
    """Compute each class's share of legs per year, including zero shares.

    `totals` is the output of `aggregate_legs`, grouped by date and class. Years have four digits,
    which bounds the size of both the collected yearly totals and each class's map of counts.
    """
    year = F.year(parse_booking_date("flight_date")).alias("travel_year")
    total_legs = F.sum("n_legs").alias("n_legs")
    counts = checkpoint(totals.groupBy(year, "flight_type").agg(total_legs)).dropna()
    yearly_totals = counts.groupBy("travel_year").agg(total_legs).collect()
    legs_by_year = create_map(*(lit(value) for row in yearly_totals for value in row))
    n_legs = zeroifnull(try_element_at("by_year", "travel_year"))
    return (
        counts.groupBy("flight_type")
        .agg(
            map_from_entries(collect_list(struct("travel_year", "n_legs"))).alias(
                "by_year"
            )
        )
        .select(
            "*",
            explode(legs_by_year.cast("map<int, bigint>")).alias(
                "travel_year", "year_legs"
            ),
        )
        .select(
            "travel_year",
            "flight_type",
            n_legs.alias("n_legs"),
            (n_legs / col("year_legs")).alias("share"),
        )
    )
