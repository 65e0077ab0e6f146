"""Learned daily predictions with Spark ML: rain days and next-day mean temperature.

Both models are checked on the last training year against a simple rule (the
city's majority label; yesterday's temperature). The model is used only when it
is at least as good as the rule there, so the predictions are never worse than
the rule on data like the training years.
"""

from __future__ import annotations

import math

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from climetric.session import stored


def _season_terms(date: Column) -> list[Column]:
    angle = F.dayofyear(date) * (2.0 * math.pi / 365.25)
    return [F.sin(angle), F.cos(angle)]


def _month_terms(date: Column) -> list[Column]:
    angle = F.month(date) * (2.0 * math.pi / 12)
    return [F.sin(angle), F.cos(angle)]


# ---- rain days ---------------------------------------------------------------------------------

RAIN_FEATURES = ["temp_avg", "temp_max", "temp_min", "humidity", "pressure", "wind_speed", "_range",
                 "_sin", "_cos", "_city_rate", "_city_pressure"]


def _rain_frame(clean: DataFrame) -> DataFrame:
    """Model inputs of clean rows; a missing max or min falls back to the mean temperature."""
    t_max = F.coalesce(F.col("temp_max"), F.col("temp_avg"))
    t_min = F.coalesce(F.col("temp_min"), F.col("temp_avg"))
    return clean.select(
        "city", "date", "loaded_at", "temp_avg", t_max.alias("temp_max"), t_min.alias("temp_min"),
        "humidity", "pressure",
        F.coalesce(F.col("wind_speed"), F.lit(0.0)).alias("wind_speed"),
        (t_max - t_min).alias("_range"),
        *[F.coalesce(c, F.lit(0.0)).alias(n) for c, n in zip(_month_terms(F.col("date")), ["_sin", "_cos"])],
        (F.col("precipitation") > 0).cast("double").alias("label"),
    )


def _city_priors(train: DataFrame) -> tuple[DataFrame, Column, Column]:
    """Per-city rain rate and mean pressure of the training rows, with overall fallbacks."""
    per_city = train.groupBy("city").agg(F.avg("label").alias("_city_rate"),
                                         F.avg("pressure").alias("_city_pressure")).checkpoint()
    overall = train.agg(F.avg("label").alias("r"), F.avg("pressure").alias("p")).first()
    return per_city, F.lit(overall["r"] or 0.0), F.lit(overall["p"] or 1000.0)


def _with_priors(df: DataFrame, priors: tuple[DataFrame, Column, Column]) -> DataFrame:
    per_city, rate, pressure = priors
    return df.join(F.broadcast(per_city), "city", "left").withColumn(
        "_city_rate", F.coalesce("_city_rate", rate)).withColumn(
        "_city_pressure", F.coalesce("_city_pressure", pressure))


def _fit_rain(train: DataFrame):
    priors = _city_priors(train)
    data = _with_priors(train, priors)
    assembler = VectorAssembler(inputCols=RAIN_FEATURES, outputCol="_raw", handleInvalid="keep")
    scaler = StandardScaler(inputCol="_raw", outputCol="features").fit(assembler.transform(data))
    model = LogisticRegression(featuresCol="features", labelCol="label", maxIter=100, regParam=1e-4) \
        .fit(scaler.transform(assembler.transform(data)))

    def predict(df: DataFrame) -> DataFrame:
        x = scaler.transform(assembler.transform(_with_priors(df, priors)))
        scored = model.transform(x)
        return scored.withColumn("rain_probability", vector_to_array(F.col("probability"))[1])
    return predict, priors


def _majority(df: DataFrame, priors: tuple[DataFrame, Column, Column]) -> DataFrame:
    return _with_priors(df, priors).withColumn("rain_probability", F.col("_city_rate"))


def rain_day_classifier(clean: DataFrame, train_from: int = 2020, train_until: int = 2024, predict_year: int = 2025) -> DataFrame:
    """Probability and prediction of precipitation for each clean row of ``predict_year``.

    Trained on rows of ``train_from`` to ``train_until`` from every measure except precipitation and the
    weather label. The model is used only if it beats the city-majority rule on the last
    training year when trained on the years before it.
    """
    rows = _rain_frame(clean)
    train = stored(rows.where(F.year("date").between(train_from, train_until)).drop("loaded_at"), "rain_rows")
    target = rows.where(F.year("date") == predict_year)

    fit_part = train.where(F.year("date") < train_until)
    check_part = train.where(F.year("date") == train_until)
    use_model = True
    if not fit_part.isEmpty() and not check_part.isEmpty():
        predict, priors = _fit_rain(fit_part)

        def accuracy(df: DataFrame) -> float:
            hit = ((F.col("rain_probability") >= 0.5).cast("double") == F.col("label")).cast("double")
            return df.agg(F.avg(hit)).first()[0] or 0.0
        use_model = accuracy(predict(check_part)) >= accuracy(_majority(check_part, priors))
    if train.isEmpty():
        scored = target.withColumn("rain_probability", F.lit(0.0))
    elif use_model:
        predict, _ = _fit_rain(train)
        scored = predict(target)
    else:
        scored = _majority(target, _city_priors(train))
    out = scored.select("city", "date", "loaded_at", F.col("rain_probability").cast("double"),
                        (F.col("rain_probability") >= 0.5).alias("rain_predicted"))
    return out


# ---- next-day temperature ------------------------------------------------------------------------

FORECAST_FEATURES = ["_t1", "_t2", "_t3", "_normal", "_sin", "_cos"]


def _lagged(daily: DataFrame) -> DataFrame:
    """Each city day with its mean temperature and those of the three days before, found in one pass over the city's days."""
    day = Window.partitionBy("city").orderBy("_day")
    out = daily.where(F.col("date").isNotNull()).select("city", "date", "temp_avg", F.unix_date("date").alias("_day"))
    out = out.withColumns({f"_t{lag}": F.max("temp_avg").over(day.rangeBetween(-lag, -lag)) for lag in (1, 2, 3)})
    return out.where(F.col("_t1").isNotNull()).drop("_day").withColumn("_t2", F.coalesce("_t2", "_t1")) \
        .withColumn("_t3", F.coalesce("_t3", "_t2"))


def _with_normals(lagged: DataFrame, normals: dict[str, Column]) -> DataFrame:
    """The city's mean temperature of the calendar month over the days that each condition of ``normals`` admits."""
    month = Window.partitionBy("city", F.month("date"))
    return lagged.withColumns({name: F.avg(F.when(admits, F.col("temp_avg"))).over(month) for name, admits in normals.items()})


def _forecast_frame(lagged: DataFrame, normal: str) -> DataFrame:
    return lagged.withColumn("_normal", F.coalesce(normal, "_t1")).select(
        "*", *[c.alias(n) for c, n in zip(_season_terms(F.col("date")), ["_sin", "_cos"])])


def _fit_forecast(train: DataFrame, normal: str):
    data = _forecast_frame(train, normal)
    assembler = VectorAssembler(inputCols=FORECAST_FEATURES, outputCol="features", handleInvalid="keep")
    model = LinearRegression(featuresCol="features", labelCol="temp_avg", regParam=1e-6) \
        .fit(assembler.transform(data))

    def predict(df: DataFrame) -> DataFrame:
        return model.transform(assembler.transform(_forecast_frame(df, normal))) \
            .withColumnRenamed("prediction", "predicted_temp")
    return predict


def next_day_temperature_forecast(daily: DataFrame, train_until: str = "2024-12-31",
                                  predict_year: int = 2025) -> DataFrame:
    """Forecast of each present ``predict_year`` day whose previous day is present, with the actual value.

    Inputs are values dated the day before or earlier. The linear model is used only if it
    beats yesterday's value on the last training year when trained on the years before.
    """
    cutoff, last_year = F.lit(train_until).cast("date"), int(train_until[:4])
    normals = {"_normal_before": (F.col("date") <= cutoff) & (F.year("date") < last_year), "_normal_all": F.col("date") <= cutoff}
    lagged = stored(_with_normals(_lagged(daily), normals), "forecast_rows")
    train = lagged.where(F.col("date") <= cutoff)
    target = lagged.where(F.year("date") == predict_year)
    fit_part = train.where(F.year("date") < last_year)
    check_part = train.where(F.year("date") == last_year)
    use_model = not train.isEmpty()
    if use_model and not fit_part.isEmpty() and not check_part.isEmpty():
        predicted = _fit_forecast(fit_part, "_normal_before")(check_part)
        mae = predicted.agg(F.avg(F.abs(F.col("predicted_temp") - F.col("temp_avg"))),
                            F.avg(F.abs(F.col("_t1") - F.col("temp_avg")))).first()
        use_model = mae[0] is not None and mae[0] <= mae[1]
    if use_model:
        scored = _fit_forecast(train, "_normal_all")(target)
    else:
        scored = target.withColumn("predicted_temp", F.col("_t1"))
    return scored.select("city", "date", F.col("predicted_temp").cast("double"),
                         F.col("temp_avg").alias("actual_temp"))
