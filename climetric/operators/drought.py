"""Drought by the standardized precipitation index: three-month totals against the city's own record."""

from __future__ import annotations

import math
from statistics import NormalDist

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from climetric.functions.numbers import from_tenths, tenths


def _digamma(k: float) -> tuple[float, float]:
    """Digamma function and its derivative."""
    value = slope = 0.0
    while k < 10:
        value, slope, k = value - 1 / k, slope + 1 / k ** 2, k + 1
    r = 1 / k ** 2
    return (value + math.log(k) - 0.5 / k - r * (1 / 12 - r * (1 / 120 - r / 252)),
            slope + 1 / k + r / 2 + r / k * (1 / 6 - r * (1 / 30 - r / 42)))


def fit_gamma(values: np.ndarray) -> tuple[float, float]:
    """Shape and scale of the gamma distribution of greatest likelihood; at least two values must differ."""
    mean = values.mean()
    gap = -np.log1p((values - mean) / mean).mean()  # logarithm of the mean over the mean logarithm
    shape = (3 - gap + math.sqrt((gap - 3) ** 2 + 24 * gap)) / (12 * gap)
    for _ in range(20 if shape < 1e4 else 0):  # the first guess is exact enough for a narrow distribution
        value, slope = _digamma(shape)
        step = (math.log(shape) - value - gap) / (1 / shape - slope)
        shape = max(shape / 2, shape - step)
        if abs(step) < 1e-12 * shape:
            break
    return shape, mean / shape


def gamma_tails(shape: float, x: float) -> tuple[float, float]:
    """Share of a gamma distribution of scale 1 below and above ``x``."""
    if x <= 0:
        return 0.0, 1.0
    if shape >= 1e4:  # close to normal after a cube root
        z = ((x / shape) ** (1 / 3) - 1 + 1 / (9 * shape)) * 3 * math.sqrt(shape)
        return 0.5 * math.erfc(-z / math.sqrt(2)), 0.5 * math.erfc(z / math.sqrt(2))
    front = math.exp(shape * math.log(x) - x - math.lgamma(shape))
    if x < shape + 1:  # power series
        term = total = 1 / shape
        k = shape
        while term > total * 1e-16:
            k += 1
            term *= x / k
            total += term
        return front * total, 1 - front * total
    b, c, d = x + 1 - shape, 1e300, 1 / (x + 1 - shape)  # continued fraction
    value, k = d, 0
    while True:
        k += 1
        a, b = -k * (k - shape), b + 2
        d, c = 1 / (a * d + b), b + a / c
        value *= d * c
        if abs(d * c - 1) < 1e-15 or k > 100_000:
            return 1 - front * value, front * value


def precipitation_index(totals: np.ndarray) -> list[float | None]:
    """Standard normal quantile of each total among all of them, to two decimals.

    Zeros have a probability of their own, and the others follow a gamma distribution. Null with fewer
    than two different totals above zero.
    """
    wet = totals[totals > 0]
    if len(np.unique(wet)) < 2:
        return [None] * len(totals)
    (shape, scale), dry = fit_gamma(wet), 1 - len(wet) / len(totals)

    def index(total: float) -> float:
        below, above = gamma_tails(shape, total / scale)
        low, high = dry + (1 - dry) * below, (1 - dry) * above
        z = NormalDist().inv_cdf(max(low, 1e-300)) if low < 0.5 else -NormalDist().inv_cdf(max(high, 1e-300))
        return round(z, 2) + 0.0

    return [index(t) for t in totals.tolist()]


def drought_monitor(days: DataFrame) -> DataFrame:
    """Three-month precipitation of each city and month as a standardized index, and whether the month is part of a drought.

    ``days`` has one row per city and date. Months count if they and the two before have dates. A drought
    is a run of consecutive months below 0 of which one is at -1 or lower.
    """
    number = F.year("date") * 12 + F.month("date") - 1
    months = days.groupBy("city", number.alias("m")).agg(F.coalesce(F.sum(tenths(F.col("precipitation"))), F.lit(0)).alias("t"))
    three = Window.partitionBy("city").orderBy("m").rangeBetween(-2, 0)
    totals = months.select("city", "m", F.sum("t").over(three).alias("t"), F.count("m").over(three).alias("n")).where("n = 3")
    # a city's totals of one calendar month: one for each year of its record
    index = F.pandas_udf(lambda series: series.map(lambda t: precipitation_index(np.asarray(t, float))), "array<double>")
    series = totals.groupBy("city", (F.col("m") % 12).alias("_")).agg(F.collect_list(F.struct("m", "t")).alias("total"))
    each = series.withColumn("spi", index("total.t")).select("city", F.inline(F.arrays_zip("total", "spi"))).select("city", "total.*", "spi")
    dry = F.coalesce(F.col("spi") < 0, F.lit(False))
    run = F.col("m") - F.row_number().over(Window.partitionBy("city", "dry").orderBy("m"))
    runs = each.withColumn("dry", dry).withColumn("run", run)
    lowest = F.min("spi").over(Window.partitionBy("city", "dry", "run"))
    return runs.select("city", F.floor(F.col("m") / 12).cast("int").alias("year"), (F.col("m") % 12 + 1).cast("int").alias("month"),
                       from_tenths("t").alias("total_precipitation"), "spi", (F.col("dry") & (lowest <= -1)).alias("drought"))
