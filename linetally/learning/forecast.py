"""Next-day forecasts of hourly hits for high-traffic addresses.

Each forecast is the address's mean for that hour of day, shrunk towards its overall mean by the fraction of
between-hour variance attributable to day-to-day noise (James-Stein shrinkage). Regular traffic keeps its daily
seasonality, while noisy traffic gets a flat forecast. All models are fitted together from aggregated sums.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linetally.functions.clock import HOUR, time_bucket_index, time_bucket_start
from linetally.operators.counting import count_by_key

_HOURS_PER_DAY = 24


def forecast_next_day(
    hits: DataFrame, start: datetime, days: int = 6, min_hits: int = 100
) -> DataFrame:
    """Train on ``days`` days of hits and return the next day's hourly forecasts alongside the actual counts.

    Returns ``[ip, hour_start, actual, forecast]`` for addresses with at least ``min_hits`` hits in the training period.
    """
    if days < 2:
        raise ValueError("at least two days are needed to tell rhythm from noise")
    training_hours = days * _HOURS_PER_DAY
    hour = F.col("hour")
    cnt = F.col("cnt")
    hourly_mean = F.col("usual")
    level = F.col("level")
    training_count = F.when(hour < training_hours, cnt).otherwise(0).cast("double")
    hourly_counts = count_by_key(
        hits.withColumn("hour", time_bucket_index(F.col("ts"), HOUR, start)).filter(
            hour.between(0, training_hours + _HOURS_PER_DAY - 1)
        ),
        "ip",
        "hour",
    )
    seasonal_stats = hourly_counts.groupBy(
        "ip", F.pmod(hour, F.lit(_HOURS_PER_DAY)).alias("hour_of_day")
    ).agg(
        F.sum(training_count).alias("hits"),
        (F.sum(training_count) / days).alias("usual"),
        F.sum(training_count * training_count).alias("squares"),
        F.sum(F.when(hour >= training_hours, cnt)).alias("actual"),
    )
    overall_mean = F.sum(hourly_mean) / _HOURS_PER_DAY
    between_hour_variance = (
        F.sum(hourly_mean * hourly_mean) - _HOURS_PER_DAY * overall_mean * overall_mean
    ) / (_HOURS_PER_DAY - 1)
    noise_variance = F.sum(F.col("squares") - days * hourly_mean * hourly_mean) / (
        _HOURS_PER_DAY * (days - 1) * days
    )
    models = seasonal_stats.groupBy("ip").agg(
        F.sum("hits").alias("hits"),
        overall_mean.alias("level"),
        F.when(
            between_hour_variance > F.abs(noise_variance),
            1 - F.abs(noise_variance) / between_hour_variance,
        )
        .otherwise(0.0)
        .alias("trust"),
        F.map_from_entries(
            F.collect_list(F.struct("hour_of_day", F.struct(hourly_mean, "actual")))
        ).alias("hours"),
    )
    hour_stats = F.try_element_at("hours", F.col("hour_of_day").cast("bigint"))
    return (
        models.filter(F.col("hits") >= min_hits)
        .withColumn("hour_of_day", F.explode(F.lit(list(range(_HOURS_PER_DAY)))))
        .select(
            "ip",
            time_bucket_start(training_hours + F.col("hour_of_day"), HOUR, start).alias(
                "hour_start"
            ),
            F.coalesce(hour_stats["actual"], F.lit(0)).alias("actual"),
            (
                level
                + F.col("trust") * (F.coalesce(hour_stats["usual"], F.lit(0.0)) - level)
            ).alias("forecast"),
        )
    )
