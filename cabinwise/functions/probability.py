"""Tail probabilities of test statistics, and class probabilities from scores."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_position,
    exp,
    expm1,
    lit,
    log,
    log1p,
    sequence,
    transform,
    when,
)

# Probabilities and densities below this are reported as 0.
ZERO_TOLERANCE = 1e-12

# Quadrature nodes for a semi-infinite interval: distances e^-40 to e^5, 16 per power of e. On this
# log scale the trapezoidal rule converges exponentially for both narrow and wide peaks.
_NODES_PER_POWER = 16
_NODE_RANGE = (-40 * _NODES_PER_POWER, 5 * _NODES_PER_POWER)


def zero_if_negligible(value: Column) -> Column:
    return when(value < ZERO_TOLERANCE, 0.0).otherwise(value)


def f_survival(statistic: Column, dof_between: Column, dof_within: Column) -> Column:
    """Return the survival function of the F-distribution, P(F > statistic).

    Integrates the unnormalized density of ln F numerically. This avoids gamma functions,
    whose differences lose all precision at billions of degrees of freedom.
    """
    dof = dof_between + dof_within

    def integrate_tail(start: Column, direction: int) -> Column:
        def add_node(acc: Column, node: Column) -> Column:
            log_distance = node / _NODES_PER_POWER
            z = start + direction * exp(log_distance)
            log_density = (
                dof_between * z - dof * log1p(expm1(z) * dof_between / dof)
            ) / 2
            return acc + exp(log_density + log_distance)

        return aggregate(sequence(*map(lit, _NODE_RANGE)), lit(0.0), add_node)

    total_mass = integrate_tail(lit(0.0), 1) + integrate_tail(lit(0.0), -1)
    return (
        when(statistic <= 0, 1.0)
        .when(statistic < 1, 1 - integrate_tail(log(statistic), -1) / total_mass)
        .otherwise(integrate_tail(log(statistic), 1) / total_mass)
    )


def t_survival(statistic: Column, dof: Column) -> Column:
    """Return P(T > statistic) for Student's t, using the fact that T^2 follows F(1, dof)."""
    one_tailed_p = f_survival(statistic * statistic, lit(1.0), dof) / 2
    return F.abs((statistic < 0).cast("double") - one_tailed_p)


def kolmogorov_survival(z: Column) -> Column:
    """Return the survival function of the Kolmogorov distribution.

    The alternating series converges slowly near 0, so the equivalent theta series is used there.
    Five terms of either series are enough for double precision.
    """
    terms = range(1, 6)
    alternating = 2 * sum((-1) ** (j - 1) * exp(-2 * j * j * z * z) for j in terms)
    theta = sum(exp(-(((2 * j - 1) * math.pi) ** 2) / (8 * z * z)) for j in terms)
    return (
        when(z < 0.1, 1.0)
        .when(z < 1, 1 - math.sqrt(2 * math.pi) / z * theta)
        .otherwise(alternating)
    )


def softmax(scores: Column | str) -> Column:
    """Convert scores to probabilities, using score differences for numerical stability."""

    def to_probability(score: Column) -> Column:
        return 1 / aggregate(scores, lit(0.0), lambda acc, x: acc + exp(x - score))

    return transform(scores, to_probability)


def argmax(values: Column | str) -> Column:
    """Return the zero-based index of the first occurrence of an array's maximum."""
    return (array_position(values, array_max(values)) - 1).cast("int")
