"""Check probabilities against Spark's bundled Commons Math and estimates against exact values."""

import math

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from cabinwise.functions import probability
from cabinwise.operators import quantiles, significance
from cabinwise.operators.correlation import compute_correlations
from cabinwise.plans import drift, quality
from cabinwise.plans.views_sql import DATED_FLIGHTS
from tests.comparing import collect_records, run_sql


@pytest.fixture(params=["sample_dir", "awkward_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_t_and_f_survival_match_commons_math(spark):
    commons = spark._jvm.org.apache.commons.math3.distribution
    cases = [
        (x, dof)
        for x in (-4.0, -0.3, 0.0, 0.01, 1.0, 2.5, 6.0)
        for dof in (1.0, 7.5, 3e4)
    ]
    x, dof = col("x"), col("dof")
    survival_df = spark.createDataFrame(cases, "x double, dof double").select(
        x, dof, probability.t_survival(x, dof), probability.f_survival(x, lit(3), dof)
    )
    for x, dof, t_sf, f_sf in survival_df.collect():
        assert t_sf == pytest.approx(
            commons.TDistribution(dof).cumulativeProbability(-x), rel=1e-8
        )
        assert 1 - f_sf == pytest.approx(
            commons.FDistribution(3.0, dof).cumulativeProbability(x)
        )


def test_t_survival_converges_to_normal_for_large_dof(spark):
    (sf,) = spark.range(1).select(probability.t_survival(lit(2.0), lit(10**12))).first()
    assert sf == pytest.approx(math.erfc(2 / math.sqrt(2)) / 2, rel=1e-7)


def test_kolmogorov_survival_matches_series_expansion(spark):
    df = spark.createDataFrame(
        [(z,) for z in (0.05, 0.2, 0.6, 0.999, 1.0, 3.0)], "z double"
    )
    for z, sf in df.select("z", probability.kolmogorov_survival(col("z"))).collect():
        series = 2 * sum(
            (-1) ** (j - 1) * math.exp(-2 * j * j * z * z) for j in range(1, 2000)
        )
        assert sf == pytest.approx(series, rel=1e-10)


def test_welch_and_anova_match_reference_formulas(spark):
    a = np.array([3.0, 5.5, 9.0, 4.0])
    b = np.array([1.0, 1.5, 2.5, 2.0, 0.5, 2.2])
    df = spark.createDataFrame(
        [(True, x) for x in a.tolist()] + [(False, x) for x in [*b.tolist(), None]],
        "in_a boolean, x double",
    )
    groups = {"a": col("in_a"), "b": ~col("in_a")}
    welch = significance.t_test(df, "x", *groups.values(), welch=True).first()
    squared_se = np.array([a.var(ddof=1) / len(a), b.var(ddof=1) / len(b)])
    assert welch.t_statistic == pytest.approx(
        (a.mean() - b.mean()) / math.sqrt(squared_se.sum())
    )
    assert welch.dof == pytest.approx(
        squared_se.sum() ** 2 / (squared_se**2 / [3, 5]).sum()
    )

    pooled = significance.t_test(df, "x", *groups.values()).first()
    anova = significance.one_way_anova(df, "x", groups).first()
    assert anova.f_statistic == pytest.approx(pooled.t_statistic**2)
    assert anova.p_value == pytest.approx(2 * pooled.p_value)


def test_t_test_and_correlation_are_null_for_constant_values(spark):
    df = spark.range(0, 999, numPartitions=7).withColumn("x", lit(0.1))
    result = significance.t_test(df, "x", col("id") < 500, col("id") >= 500).first()
    assert (result.n_a, result.t_statistic, result.dof, result.reject_null) == (
        500,
        None,
        None,
        None,
    )
    assert compute_correlations(df, [("x", "id")]).first().correlation is None


def test_quartiles_are_exact_regardless_of_distribution(spark, many_partitions):
    rng = np.random.default_rng(0)
    groups = {
        "mostly one value": np.append(np.zeros(700), rng.normal(size=301)),
        "very wide": rng.lognormal(0, 40, 500) * rng.choice([-1, 1], 500),
        "very narrow": 1e6 + rng.random(502) * 1e-3,
        "two values": np.array([-3.0, 900.0]),
    }
    rows = [
        (name, value) for name, values in groups.items() for value in values.tolist()
    ]
    samples_df = spark.createDataFrame(rows, "name string, value double")
    summaries = quantiles.describe(samples_df, ["name"]).collect()
    assert len(summaries) == len(groups)
    for row in summaries:
        values = groups[row.name]
        expected = np.quantile(values, [0.25, 0.5, 0.75])
        assert [row.q1, row.q2, row.q3] == pytest.approx(expected, rel=1e-14, abs=0)
        assert row.std_dev == pytest.approx(values.std(ddof=1), rel=1e-5)


def test_approx_distinct_counts_are_within_five_percent(spark, data_dir):
    estimates = collect_records(quality.approx_distinct_counts(spark, data_dir))
    assert len(estimates) == 24
    count_sql = "SELECT count({column_name}) n, count(DISTINCT {column_name}) d FROM {table_name}"
    for row in estimates:
        (exact,) = run_sql(data_dir, count_sql.format(**row))
        assert row["est_distinct"] <= row["n_values"] == exact["n"]
        assert abs(row["est_distinct"] - exact["d"]) <= 0.05 * exact["d"]


def test_approx_quartiles_are_within_rank_error(spark, data_dir):
    flights = run_sql(data_dir, "FROM flights")
    estimates = quality.approx_flight_quantiles(spark, data_dir).collect()
    assert len(estimates) == (27 if flights else 0)
    for row in estimates:
        column = [
            leg[row.measure] for leg in flights if leg["flight_type"] == row.flight_type
        ]
        values = np.array([value for value in column if value is not None])
        rank = len(values) * row.pct / 100
        tolerance = 0.001 * len(values) + 1
        assert row.n_values == len(values)
        assert (values < row.estimate).sum() <= rank + tolerance
        assert (values <= row.estimate).sum() >= rank - tolerance


def test_binned_kde_approximates_exact_kde(spark, data_dir):
    years = run_sql(
        data_dir,
        f"""SELECT year(travel_date) AS year, list(price) AS prices FROM {DATED_FLIGHTS}
            WHERE travel_date IS NOT NULL AND price IS NOT NULL GROUP BY ALL""",
    )
    curves = (
        drift.price_density_by_year(spark, data_dir).toPandas().sort_values("point_no")
    )
    assert len(curves) == 1000 * len(years)
    for year in years:
        prices = np.array(year["prices"])
        curve = curves[curves.travel_year == year["year"]]
        x = np.linspace(
            prices.min() - np.ptp(prices) / 2, prices.max() + np.ptp(prices) / 2, 1000
        )
        bandwidth = prices.std(ddof=1) * len(prices) ** -0.2
        kernels = np.exp(-(((x[:, None] - prices) / bandwidth) ** 2) / 2) / math.sqrt(
            2 * math.pi
        )
        exact = kernels.mean(axis=1) / bandwidth
        assert set(curve.n_values) == {len(prices)}
        np.testing.assert_allclose(curve.x, x)
        np.testing.assert_allclose(
            curve.density, exact, rtol=0, atol=0.001 * exact.max()
        )
