"""Models over the readings: a per-state demand forecast, clusters of states by
load shape and a per-site anomaly score.

Training statistics are mergeable aggregates over the readings (moments per
state, per state and month, per site and weekday), so training scales with
the data like any aggregation; only the clustering step runs Spark MLlib on
the small per-state feature table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from voltaic.functions import expressions as E
from voltaic.functions import periods as P
from voltaic.sources.store import stored

RECENT_DAYS = 10


def state_daily_totals(readings: DataFrame) -> DataFrame:
    return (readings.groupBy("state", "reading_date")
            .agg(E.exact_sum("usage_mw").alias("_sum"))
            .select("state", "reading_date", E.to_double("_sum").alias("daily_mw")))


def demand_forecast(readings: DataFrame, horizon_days: int = 90,
                    train_end: dt.date | None = None) -> DataFrame:
    """Forecast each state's daily demand for ``horizon_days`` after its
    training history.

    Model per state: a least-squares linear trend of daily totals over time,
    times a month-of-year factor (mean ratio of actual to trend in that
    calendar month; 1 where the month was never seen). Trained on days up to
    ``train_end`` (default: all history); forecasts start the day after the
    state's last training day.
    """
    daily = state_daily_totals(readings)
    if train_end is not None:
        daily = daily.where(F.col("reading_date") <= F.lit(train_end))
    epoch = F.lit(dt.date(2000, 1, 1))
    t = F.datediff("reading_date", epoch).cast("double")
    daily = stored(daily.withColumn("t", t).withColumn("month_num", F.month("reading_date")), "daily_totals")
    trend = F.col("intercept_mw") + F.col("slope_mw_per_day") * F.col("t")

    def fit_trend(frame: DataFrame, target) -> DataFrame:
        fitted = (frame.groupBy("state")
                  .agg(F.covar_pop("t", target).alias("_cov"), F.var_pop("t").alias("_vt"),
                       F.avg("t").alias("_mt"), F.avg(target).alias("_my"),
                       F.max("reading_date").alias("last_day"), F.count(F.lit(1)).alias("train_days")))
        slope = F.coalesce(F.try_divide("_cov", "_vt"), F.lit(0.0))
        return fitted.select("state", "last_day", "train_days", slope.alias("slope_mw_per_day"),
                             (F.col("_my") - slope * F.col("_mt")).alias("intercept_mw"))

    def season_of(fit: DataFrame) -> DataFrame:
        return (daily.join(fit, "state").where(trend > 0)
                .groupBy("state", "month_num")
                .agg(F.avg(F.col("daily_mw") / trend).alias("season_factor")))

    # Fit the trend, estimate month factors, then refit the trend on the
    # deseasonalized values so the season does not bias the slope. A month of
    # zeros has factor 0 and stays as it is.
    first = fit_trend(daily, F.col("daily_mw"))
    deseasonalized = (daily.join(season_of(first), ["state", "month_num"], "left")
                      .withColumn("_adj", F.col("daily_mw") / F.coalesce(F.nullif("season_factor", F.lit(0.0)), F.lit(1.0))))
    fit = fit_trend(deseasonalized, F.col("_adj"))
    seasonal = season_of(fit)
    future = fit.select("state", "last_day", "train_days", "slope_mw_per_day", "intercept_mw",
                        F.explode(F.sequence(F.lit(1), F.lit(horizon_days))).alias("_h"))
    future = future.withColumn("forecast_date", F.date_add("last_day", F.col("_h"))) \
        .withColumn("t", F.datediff("forecast_date", epoch).cast("double"))
    out = future.join(seasonal, (future.state == seasonal.state)
                      & (F.month(future.forecast_date) == seasonal.month_num), "left")
    factor = F.coalesce(seasonal.season_factor, F.lit(1.0))
    return out.select(future.state, future.forecast_date, (trend * factor).alias("forecast_mw"),
                      future.slope_mw_per_day, future.intercept_mw, factor.alias("season_factor"),
                      future.train_days)


def forecast_backtest(readings: DataFrame, year: int = P.BASE_YEAR + 1) -> DataFrame:
    """Forecast each month of ``year`` from what was read before it, and compare.

    A day's forecast is the state's level times the usual weight of its weekday.
    The level lies between the mean day of the month before and that of its last
    ``RECENT_DAYS`` days. Weekday weights come from all states and months before,
    as sums that grow month by month, so every month has a model of its own and
    history is read once. The naive forecast is the mean day of the month before.
    """
    month = 12 * F.year("reading_date") + F.month("reading_date")
    days = stored(readings.groupBy("state", "reading_date").agg(E.exact_sum("usage_mw").alias("total"))
                  .select("state", "reading_date", "total", E.to_double("total").alias("actual"), month.alias("month"),
                          F.weekday("reading_date").alias("weekday")), "daily_totals")
    recent = F.datediff(F.last_day("reading_date"), "reading_date") < RECENT_DAYS
    levels = days.groupBy("state", "month").agg(F.avg("actual").alias("mean"), F.avg(F.when(recent, F.col("actual"))).alias("recent"))
    weights = (days.join(levels, ["state", "month"]).withColumn("share", F.try_divide("actual", "mean"))
               .groupBy("weekday", "month").agg(F.sum("share").alias("shares"), F.count("share").alias("n")))
    before = Window.partitionBy("weekday").orderBy("month").rangeBetween(Window.unboundedPreceding, -1)
    weights = weights.select("weekday", "month", F.coalesce(F.try_divide(F.sum("shares").over(before), F.sum("n").over(before)),
                                                            F.lit(1.0)).alias("weight"))
    previous = levels.select("state", (F.col("month") + 1).alias("month"), F.col("mean").alias("naive"),
                             ((F.col("mean") + F.coalesce("recent", "mean")) / 2).alias("level"))
    forecast = F.col("level") * F.col("weight")
    return (days.where(F.year("reading_date") == year).join(previous, ["state", "month"]).join(weights, ["weekday", "month"])
            .groupBy("state", E.month_start("reading_date").alias("_m"))
            .agg(F.count("*").alias("days"), E.to_double(F.sum("total")).alias("actual_mw"), F.sum(forecast).alias("forecast_mw"),
                 F.avg(F.abs(F.col("actual") - forecast)).alias("mae_mw"),
                 F.avg(F.abs(F.col("actual") - F.col("naive"))).alias("naive_mae_mw"))
            .select("state", E.year_month("_m").alias("year_month"), "days", "actual_mw", "forecast_mw", "mae_mw", "naive_mae_mw"))


def load_shape_features(readings: DataFrame, baseline: str = P.BASELINE,
                        trough: str = P.TROUGH) -> DataFrame:
    """Per state: twelve month-of-year indices (month mean over overall mean)
    and the trough-to-baseline ratio of monthly means; 1 where unknown."""
    monthly = (readings.groupBy("state", F.month("reading_date").alias("mn"))
               .agg(E.exact_sum("usage_mw").alias("s"), F.count(F.lit(1)).alias("n")))
    per_state = Window.partitionBy("state")
    indexed = monthly.select("state", "mn", F.try_divide(
        E.mean_of("s", "n"), E.mean_of(F.sum("s").over(per_state), F.sum("n").over(per_state))).alias("idx"))
    shape = indexed.groupBy("state").agg(*[
        F.coalesce(F.max(F.when(F.col("mn") == m, F.col("idx"))), F.lit(1.0)).alias(f"m{m:02d}")
        for m in range(1, 13)])
    in_b, in_t = P.in_month("reading_date", baseline), P.in_month("reading_date", trough)
    drop = (readings.where(in_b | in_t).groupBy("state")
            .agg(F.avg(F.when(in_b, F.col("usage_mw"))).alias("_b"),
                 F.avg(F.when(in_t, F.col("usage_mw"))).alias("_t"))
            .select("state", F.coalesce(F.try_divide("_t", "_b"), F.lit(1.0)).alias("trough_ratio")))
    return shape.join(drop, "state", "left").fillna(1.0, subset=["trough_ratio"])


def load_shape_clusters(readings: DataFrame, k: int = 4, seed: int = 7) -> DataFrame:
    """Cluster states by seasonal shape and disruption response (k-means)."""
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import VectorAssembler

    features = stored(load_shape_features(readings), "load_shapes")
    names = [f"m{m:02d}" for m in range(1, 13)] + ["trough_ratio"]
    vectors = VectorAssembler(inputCols=names, outputCol="features").transform(features)
    n_states = features.count()
    model = KMeans(k=max(1, min(k, n_states)), seed=seed, featuresCol="features",
                   predictionCol="cluster").fit(vectors)
    return model.transform(vectors).select("state", F.col("cluster").cast("int").alias("cluster"), *names)


def site_anomaly_scores(lines: DataFrame, registry: DataFrame | None = None, pull: float = 4.0) -> DataFrame:
    """Score every reading by its distance from the site's usual level.

    The level is the mean of the site's other readings on that weekday, drawn
    towards the mean of all its other readings as if ``pull`` of them fell on
    the weekday, which steadies sites with few days. The distance counts in
    standard deviations of the other readings, of at least 1% of the level. A
    reading never shapes its own pattern; a site's only reading scores 0.
    Repeats and restated values are readings too. Registry capacity, where
    known, adds usage as a share of it.
    """
    x, n, n_day = F.col("usage_mw"), F.col("_n"), F.col("_n_day")
    keyed = lines.select("site_id", "reading_date", "usage_mw", E.weekday_number("reading_date").alias("_day"))
    day = keyed.groupBy("site_id", "_day").agg(F.count("*").alias("_n_day"), F.avg(x).alias("_mean_day"))
    site = keyed.groupBy("site_id").agg(F.count("*").alias("_n"), F.avg(x).alias("_mean"), F.var_pop(x).alias("_var"))
    others = F.try_divide(n * F.col("_mean") - x, n - 1)
    level = (n_day * F.col("_mean_day") - x + pull * others) / (n_day - 1 + pull)
    variance = F.try_divide(n * F.col("_var") - (x - F.col("_mean")) ** 2 * F.try_divide(n, n - 1), n - 1)
    spread = F.greatest(F.sqrt(F.greatest(variance, F.lit(0.0))), 0.01 * F.abs(level), F.lit(1e-9))
    out = (keyed.join(day, ["site_id", "_day"]).join(site, "site_id")
           .select("site_id", "reading_date", "usage_mw", level.alias("expected_mw"),
                   (n - 1).alias("history_readings"),
                   F.coalesce(F.abs(x - level) / spread, F.lit(0.0)).alias("anomaly_score")))
    if registry is not None:
        capacity = registry.groupBy("site_id").agg(F.max("capacity_mw").alias("_capacity"))
        out = (out.join(capacity, "site_id", "left")
               .withColumn("capacity_share", F.try_divide(x, "_capacity")).drop("_capacity"))
    return out
