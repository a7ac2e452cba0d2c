"""Minimum-covariance-determinant estimates for many groups at once, in SQL functions alone.

The estimate of a group is the mean and covariance of that share of its points whose covariance has
the smallest determinant, so the other points cannot distort it however far out they lie. It is
found by concentration steps (Rousseeuw and Van Driessen, 1999) from two fixed starts, and then
reweighted. The identity is added to every covariance, which keeps it invertible where a coordinate
is constant; give coordinates in units of the least spread that should count as normal.

A step sums the points' moments per narrow band of distance and keeps the nearest bands. All points
count, but only sums are shuffled, so a group can be of any size.
"""

import math
from itertools import combinations_with_replacement, count, product, takewhile

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    expr,
    floor,
    least,
    lit,
    log1p,
    octet_length,
    sqrt,
    struct,
)

from syntaxmill.llm.tables import NARROW_ROW_BYTES, broadcast_if_small, stage

BANDS_PER_LOG_UNIT = 128
REWEIGHTING_QUANTILE = 0.975
# A start has settled when a step lowers its log determinant by less than this.
TOLERANCE = 0.01


def chi_square_cdf(x: float, degrees: int) -> float:
    """The probability that a chi-square variable is at most `x`, which must be positive."""
    shapes = takewhile(lambda shape: shape < x + degrees + 100, count(degrees / 2))
    return sum(
        math.exp(a * math.log(x / 2) - x / 2 - math.lgamma(a + 1)) for a in shapes
    )


def chi_square_quantile(probability: float, degrees: int) -> float:
    """The value below which a chi-square variable stays with this probability."""
    low, high = 0.0, 200.0 + 4 * degrees
    while high - low > 1e-9:
        middle = (low + high) / 2
        too_high = chi_square_cdf(middle, degrees) > probability
        low, high = (low, middle) if too_high else (middle, high)
    return high


def _consistency_factor(share: float, p: int) -> float:
    """By how much the covariance of the innermost share of a normal sample is too small."""
    return share / chi_square_cdf(chi_square_quantile(share, p), p + 2)


def _moment_terms(p: int) -> dict[str, str]:
    """The terms whose sums give a mean and a covariance, by column name."""
    pairs = combinations_with_replacement(range(p), 2)
    return {
        "n": "1D",
        **{f"s_{i}": f"x[{i}]" for i in range(p)},
        **{f"s_{i}_{j}": f"x[{i}] * x[{j}]" for i, j in pairs},
    }


def _moment_sums(p: int) -> list[Column]:
    return [expr(f"sum({term}) AS {name}") for name, term in _moment_terms(p).items()]


def _estimate_from_moments(
    sums: DataFrame, p: int, scale: float, *carried: str
) -> DataFrame:
    """`mean`, `inverse` and `log_det` from summed moments, by Gauss-Jordan elimination."""
    mean = ", ".join(f"s_{i} / n" for i in range(p))
    cells = (sorted(cell) for cell in product(range(p), repeat=2))
    covariance = ", ".join(
        f"{scale}D * (s_{i}_{j} - s_{i} * s_{j} / n) / n + {int(i == j)}"
        for i, j in cells
    )
    pivot, across, down = (
        f"m.inverse[{cell}]"
        for cell in (f"k * {p + 1}", f"k * {p} + c % {p}", f"c - c % {p} + k")
    )
    inverted = f"""
        aggregate(
            sequence(0, {p - 1}),
            named_struct('inverse', array({covariance}), 'log_det', 0D),
            (m, k) -> named_struct(
                'inverse', transform(m.inverse, (value, c) -> CASE
                    WHEN c = k * {p + 1} THEN 1 / value
                    WHEN c DIV {p} = k THEN value / {pivot}
                    WHEN c % {p} = k THEN -value / {pivot}
                    ELSE value - {across} * {down} / {pivot} END),
                'log_det', m.log_det + ln({pivot})))"""
    return sums.selectExpr(
        "group", *carried, f"array({mean}) AS mean", f"inline(array({inverted}))"
    )


def _with_squared_distance(
    points: DataFrame, estimates: DataFrame, p: int, how: str = "inner"
) -> DataFrame:
    """Points beside their group's stored estimates, with the `squared` Mahalanobis distance."""
    row_bytes = (
        NARROW_ROW_BYTES + 8 * p * (p + 1) + octet_length(col("group").cast("string"))
    )
    terms = (
        f"{2 - (i == j)} * inverse[{i * p + j}] * (x[{i}] - mean[{i}]) * (x[{j}] - mean[{j}])"
        for i, j in combinations_with_replacement(range(p), 2)
    )
    joined = points.join(broadcast_if_small(estimates, row_bytes), "group", how)
    return joined.withColumn("squared", F.abs(expr(" + ".join(terms))))


def _starts(points: DataFrame, p: int, min_group_size: int) -> DataFrame:
    """Per group, the plain covariance around the mean, and a ball around the median."""
    median = array(*(F.median(col("x")[i]) for i in range(p))).alias("median")
    sums = (
        points.groupBy("group")
        .agg(*_moment_sums(p), median)
        .filter(col("n") >= min_group_size)
    )
    identity = ", ".join(f"{int(i == j)}D" for i, j in product(range(p), repeat=2))
    both = _estimate_from_moments(sums, p, 1.0, "median").selectExpr(
        "*", "explode(array(0, 1)) AS start"
    )
    return both.selectExpr(
        "group",
        "start",
        "IF(start = 0, mean, median) AS mean",
        f"IF(start = 0, inverse, array({identity})) AS inverse",
        "double('inf') AS log_det",
    )


def _concentration_step(
    points: DataFrame, estimates: DataFrame, p: int, support: float
) -> DataFrame:
    """Estimate again from the share of each group that is nearest under the present estimate."""
    trial = ["group", "start", "before"]
    bands = (
        _with_squared_distance(
            points, estimates.withColumnRenamed("log_det", "before"), p
        )
        .groupBy(*trial, floor(log1p("squared") * BANDS_PER_LOG_UNIT).alias("band"))
        .agg(*_moment_sums(p))
    )
    outwards = Window.partitionBy(*trial).orderBy("band")
    total = F.sum("n").over(
        outwards.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    nearer = F.sum("n").over(outwards.rowsBetween(Window.unboundedPreceding, 0)) - col(
        "n"
    )
    weight = least(lit(1.0), (ceil(total * support) - nearer) / col("n"))
    sums = (
        bands.withColumn("weight", weight)
        .filter("weight > 0")
        .groupBy(*trial)
        .agg(*(expr(f"sum(weight * {name}) AS {name}") for name in _moment_terms(p)))
    )
    stepped = _estimate_from_moments(
        sums, p, _consistency_factor(support, p), "start", "before"
    )
    settled = col("before") - col("log_det") < TOLERANCE
    return stepped.withColumn("settled", settled).drop("before")


def estimate_robust_covariance(
    points: DataFrame, p: int, support: float, min_group_size: int
) -> DataFrame:
    """`mean` and `inverse` covariance (row by row) of each `group` of at least `min_group_size`.

    `points` is a stored table in which `x` has `p` finite coordinates that lie on a grid, so that
    a median needs only their distinct values. `support` is the share of a group that is trusted.
    Every start is stepped until it settles, which it must, as no log determinant is negative.
    """
    if not 0.5 <= support < 1:
        raise ValueError("support must be at least 0.5 and less than 1")
    moving = stage(_starts(points, p, min_group_size))
    settled = None
    while settled is None or not moving.isEmpty():
        stepped = stage(_concentration_step(points, moving, p, support))
        moving = stepped.filter("NOT settled")
        done = stepped.filter("settled")
        settled = done if settled is None else settled.unionByName(done)
    best = F.min(struct("log_det", "start", "mean", "inverse")).alias("best")
    raw = stage(
        settled.groupBy("group").agg(best).select("group", "best.mean", "best.inverse")
    )
    inliers = _with_squared_distance(points, raw, p).filter(
        col("squared") <= chi_square_quantile(REWEIGHTING_QUANTILE, p)
    )
    sums = inliers.groupBy("group").agg(*_moment_sums(p))
    return stage(
        _estimate_from_moments(sums, p, _consistency_factor(REWEIGHTING_QUANTILE, p))
    )


def with_distance(points: DataFrame, estimates: DataFrame, p: int) -> DataFrame:
    """Add each point's Mahalanobis `distance`; null if it has no `x` or its group no estimate."""
    measured = _with_squared_distance(points, estimates, p, "left")
    return measured.select(*points.columns, sqrt("squared").alias("distance"))
