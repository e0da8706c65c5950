"""End-to-end exploratory data analysis job."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from cabinwise.operators import breakdowns, charts, travellers
from cabinwise.operators.trips import (
    build_traveller_stays,
    build_traveller_trips,
    join_trips_with_stays,
)
from cabinwise.plans import quality
from cabinwise.sources.tables import read_bookings, write_table
from cabinwise.workspace import (
    checkpoint,
    map_concurrently,
    resolve_output_dir,
    run_concurrently,
)

# Maps each headline metric section to (source table, label column, value column).
HEADLINES = {
    "class_legs": ("class_shares", "flight_type", "n_legs"),
    "agency_legs": ("agency_prices", "agency", "n_legs"),
    "month_legs": ("monthly_series", "month_label", "bookings"),
    "month_revenue": ("monthly_series", "month_label", "revenue"),
    "route_trips": ("top_routes", "route", "n_trips"),
    "company_mean_price": ("company_mix", "company", "mean_price"),
    "hotel_revenue": ("top_hotels", "hotel_name", "revenue"),
}


def booking_exploration_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the profiles, joined views and chart data, and return the headline metrics.

    Trips, leg aggregates and leg price frequencies are materialized once for reuse. The output
    tables are then written concurrently, each reading only the columns it needs.
    """
    output_dir = resolve_output_dir(spark, out_dir)
    users, flights, hotels = read_bookings(spark, data_dir).values()
    trips, leg_totals, price_frequencies = run_concurrently(
        spark,
        lambda: write_table(
            build_traveller_trips(flights, users), output_dir, "trips_with_users"
        ),
        lambda: checkpoint(
            breakdowns.aggregate_legs(flights, "flight_date", "flight_type", "agency")
        ),
        lambda: charts.compute_price_frequencies(flights),
    )
    table_builders = {
        "numeric_summary": lambda: quality.describe_numeric(spark, data_dir),
        "price_violins": lambda: charts.price_violins(price_frequencies),
        "class_boxes": lambda: charts.class_boxes(trips, ["age", "price"]),
        "age_densities": lambda: charts.compute_class_densities(trips, ["age"]),
        "price_histograms": lambda: charts.price_histograms(
            price_frequencies.rows, col("n")
        ),
        "column_profile": lambda: quality.profile_columns(spark, data_dir),
        "text_summary": lambda: quality.describe_text(spark, data_dir),
        "duplicate_rows": lambda: quality.duplicate_row_counts(spark, data_dir),
        "distinct_values": lambda: quality.distinct_value_profile(spark, data_dir),
        "hotels_with_users": lambda: build_traveller_stays(hotels, users),
        "trips_with_hotels": lambda: join_trips_with_stays(trips, hotels),
        "user_profile": lambda: travellers.build_user_profiles(users, flights, hotels),
        "class_shares": lambda: breakdowns.compute_value_shares(
            leg_totals, "flight_type", "n_legs"
        ),
        "agency_prices": lambda: breakdowns.agency_prices(leg_totals),
        "company_mix": lambda: breakdowns.company_mix(trips),
        "segment_mix": lambda: breakdowns.segment_mix(trips, ["gender", "agency"]),
        "age_group_mix": lambda: breakdowns.age_group_mix(trips),
        "monthly_series": lambda: breakdowns.monthly_series(leg_totals),
        "top_routes": lambda: breakdowns.get_top_routes(trips),
        "top_hotels": lambda: breakdowns.get_top_hotels_by_revenue(hotels),
        "hotel_cost_trend": lambda: charts.compute_stay_trend(hotels),
        "hotel_cost_scatter": lambda: charts.compute_stay_scatter(hotels),
        "fare_scatter": lambda: charts.fare_scatter(flights),
        "correlations": lambda: charts.compute_listwise_correlations(trips),
    }
    saved_tables = map_concurrently(
        spark,
        lambda name: write_table(table_builders[name](), output_dir, name),
        table_builders,
    )
    tables = dict(zip(table_builders, saved_tables))
    sections = [
        tables[table].select(
            lit(section).alias("section"),
            col(label_col).alias("label"),
            col(value_col).cast("double").alias("figure"),
        )
        for section, (table, label_col, value_col) in HEADLINES.items()
    ]
    return reduce(DataFrame.unionByName, sections)
