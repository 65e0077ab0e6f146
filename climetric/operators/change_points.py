"""When a city's temperature level shifted: the best division of its monthly anomalies into steady periods."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def best_segments(values: np.ndarray, least: int, penalty: float) -> np.ndarray:
    """Segment number, from 1, of each value of a series.

    The sum of squared differences from the segments' means, plus ``penalty`` for each segment, is the
    smallest possible with segments of ``least`` values or more. A shorter series is one segment.
    """
    n, x = len(values), values - values.mean()
    sums, squares = np.concatenate([[0], x.cumsum()]), np.concatenate([[0], (x * x).cumsum()])
    cost, last = np.full(n + 1, np.inf), np.zeros(n + 1, int)
    cost[0] = 0
    for end in range(least, n + 1):
        start = np.arange(end - least + 1)
        total = cost[start] + squares[end] - squares[start] - (sums[end] - sums[start]) ** 2 / (end - start) + penalty
        last[end] = total.argmin()
        cost[end] = total[last[end]]
    begins, end = np.zeros(n, int), n
    while end:
        end = last[end]
        begins[end] = 1
    return begins.cumsum()


def climate_change_points(anomalies: DataFrame, least: int = 12, penalty: float = 10.0) -> DataFrame:
    """Per city, the periods of steady temperature level, with the change from the period before.

    ``anomalies`` has ``city, date, anomaly``. The series has the mean anomaly of each calendar month
    that has dates, so one city's series is as long as its record has months.
    """
    segment = F.pandas_udf(lambda series: series.map(lambda v: best_segments(np.asarray(v, float), least, penalty)), "array<int>")
    months = (anomalies.where(F.col("date").isNotNull()).groupBy("city", F.trunc("date", "month").alias("month"))
              .agg(F.avg("anomaly").alias("value")))
    series = months.groupBy("city").agg(F.sort_array(F.collect_list(F.struct("month", "value"))).alias("series"))
    numbered = series.withColumn("segment", segment("series.value"))
    each = numbered.select("city", F.inline(F.arrays_zip("series", "segment"))).groupBy("city", "segment").agg(
        F.min("series.month").alias("start_month"), F.max("series.month").alias("end_month"),
        F.count("series").cast("int").alias("months"), F.avg("series.value").alias("mean_anomaly"))
    before = F.lag("mean_anomaly").over(Window.partitionBy("city").orderBy("segment"))
    return each.withColumn("change", F.col("mean_anomaly") - before)
