"""Multiplicative ticket price model with factors for class, agency, date, cities and route.

Fits a Spark ML linear regression on log price. Zero prices and outliers are kept, but iterative
reweighting with Huber weights caps their influence at that of a fare that is about 10% off.
"""

from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.feature import CountVectorizerModel, SQLTransformer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, explode, greatest, lit, log1p

from cabinwise.workspace import checkpoint

CATEGORICAL_COLUMNS = (
    "flight_type",
    "agency",
    "travel_year",
    "travel_month",
    "origin",
    "destination",
)
NUMERIC_COLUMNS = ("distance", "flight_hours")

# Serialize each categorical value and the route to an unambiguous, null-safe string term.
_TERMS_SQL = ", ".join(
    f"concat('{columns}', to_json(struct({columns})))"
    for columns in (*CATEGORICAL_COLUMNS, "origin, destination")
)
_NUMERIC_EXPRESSIONS = {
    f"log_{name}": f"log1p(greatest({name}, 0))" for name in NUMERIC_COLUMNS
} | {f"no_{name}": f"double({name} <= 0)" for name in NUMERIC_COLUMNS}
ENCODING_SQL = f"""
    SELECT *, array({_TERMS_SQL}) AS terms,
           {', '.join(f'{value} AS {name}' for name, value in _NUMERIC_EXPRESSIONS.items())}
    FROM __THIS__"""
# Convert back to a price rounded to cents. The cap keeps it finite for extreme distances.
DECODING_SQL = (
    "SELECT *, round(expm1(least(prediction, 30)), 2) AS predicted_price FROM __THIS__"
)


@dataclass(frozen=True)
class FareSettings:
    """Fare model hyperparameters.

    The `max_terms` (at most 4,000) most frequent values and routes are one-hot encoded. A trip with
    a rarer or unseen value is priced from its other features. `penalty` is the L2 regularization
    strength relative to the sum of squared errors.
    """

    max_terms: int = 1500
    penalty: float = 0.1
    huber_bound: float = 0.1
    n_fits: int = 3


def _fit_encoder(trips: DataFrame, max_terms: int) -> PipelineModel:
    preprocessor = SQLTransformer(statement=ENCODING_SQL)
    by_term = (
        preprocessor.transform(trips)
        .select(explode("terms").alias("term"))
        .groupBy("term")
    )
    top_terms = (
        by_term.count().orderBy(desc("count"), "term").limit(max_terms).collect()
    )
    if not top_terms:
        raise ValueError("There are no usable trips to learn from.")
    vectorizer = CountVectorizerModel.from_vocabulary(
        [row.term for row in top_terms], "terms", "marks"
    )
    assembler = VectorAssembler(
        inputCols=["marks", *_NUMERIC_EXPRESSIONS], outputCol="features"
    )
    return PipelineModel([preprocessor, vectorizer, assembler])


def fit_fare_model(
    trips: DataFrame, settings: FareSettings = FareSettings()
) -> PipelineModel:
    """Fit a pipeline that encodes trips and adds a `predicted_price` column."""
    encoder = _fit_encoder(trips, settings.max_terms)
    train_df = checkpoint(
        encoder.transform(trips).select("features", log1p("price").alias("label"))
    )
    # Spark averages the loss over rows, so divide the penalty by the row count.
    regression = LinearRegression(
        solver="normal",
        weightCol="weight",
        regParam=settings.penalty / train_df.count(),
        standardization=False,
    )
    huber_delta = lit(settings.huber_bound)
    weight = huber_delta / greatest(
        F.abs(col("label") - col("prediction")), huber_delta
    )
    model = regression.fit(train_df.withColumn("weight", lit(1.0)))
    for _ in range(settings.n_fits - 1):
        reweighted_df = model.transform(train_df).select(
            *train_df.columns, weight.alias("weight")
        )
        model = regression.fit(reweighted_df)
    return PipelineModel(
        [*encoder.stages, model, SQLTransformer(statement=DECODING_SQL)]
    )
