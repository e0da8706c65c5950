"""Jobs that aggregate distributions into small tables for plotting."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import log1p

from cabinwise.operators import charts
from cabinwise.operators.distributions import compute_histograms
from cabinwise.operators.quantiles import unpivot_measures
from cabinwise.plans.views import trips_with_users, unique_trips
from cabinwise.sources.tables import read_table
from cabinwise.workspace import checkpoint


def boxplots_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics for traveller age and trip price per class."""
    return charts.class_boxes(trips_with_users(spark, data_dir), ["age", "price"])


def densities_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact kernel density estimates of traveller age and trip distance per class."""
    return charts.compute_class_densities(
        trips_with_users(spark, data_dir), ["age", "distance"]
    )


def violin_price_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute violin plot data for prices per class: min, max, median and density curve."""
    return charts.price_violins(
        charts.compute_price_frequencies(read_table(spark, data_dir, "flights"))
    )


def price_histogram_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a price histogram per class, binned over that class's price range."""
    return charts.price_histograms(
        charts.select_class_prices(read_table(spark, data_dir, "flights"))
    )


def price_log_histograms(
    spark: SparkSession, data_dir: str, bins: int = 40
) -> DataFrame:
    """Compute trip price histograms before and after the log transform that reduces skewness."""
    prices = checkpoint(unique_trips(spark, data_dir).select("price"))
    samples = unpivot_measures(
        prices.withColumn("price_log", log1p("price")), ["price", "price_log"]
    )
    return compute_histograms(samples, ["measure"], bins).withColumnRenamed(
        "n", "n_trips"
    )


def distance_price_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 2D histogram of distance against price per class."""
    return charts.fare_scatter(read_table(spark, data_dir, "flights"))


def hotel_cost_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 2D histogram of nights against total cost for hotel stays."""
    return charts.compute_stay_scatter(read_table(spark, data_dir, "hotels"))


def hotel_cost_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a least-squares line of stay cost against nights and return points for plotting."""
    return charts.compute_stay_trend(read_table(spark, data_dir, "hotels"))
