"""Traffic reports by origin and time. Every function takes hits: rows with ``source_file``, ``ip`` and ``ts``."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linetally.functions.clock import HOUR, time_bucket_index, time_bucket_start
from linetally.functions.networks import networks_of
from linetally.operators.counting import count_by_key, count_by_source_key
from linetally.operators.ranking import count_histogram
from linetally.operators.skew import null_safe_join, salted_join

_TRAILING_HOURS = 24


def daily_counts(hits: DataFrame) -> DataFrame:
    """Count hits per day and IP, returning ``[day, ip, cnt]``."""
    return count_by_key(hits, F.col("ts").cast("date").alias("day"), "ip")


def top_ips_per_source(hits: DataFrame, levels: int = 10) -> DataFrame:
    """Return each file's top IPs by hit count, including ties, with their dense rank and share of the file's hits."""
    counts = count_by_source_key(hits, "ip")
    file_hits = F.sum(F.col("cnt") * F.col("keys")).over(
        Window.partitionBy("source_file")
    )
    top_ranks = (
        count_histogram(counts, ["source_file"])
        .withColumn("share", F.col("cnt") / file_hits)
        .filter(F.col("count_level") <= levels)
        .drop("keys")
    )
    return salted_join(counts, top_ranks, ["source_file", "cnt"])


def top_ips_daily_movement(hits: DataFrame, levels: int = 10) -> DataFrame:
    """Return each day's top IPs with their hit count and dense rank on the previous day."""

    def shift_to_next_day(df: DataFrame) -> DataFrame:
        renamed = df.withColumnsRenamed(
            {"cnt": "prev_cnt", "count_level": "prev_level"}
        )
        return renamed.withColumn("day", F.date_add("day", 1))

    counts = daily_counts(hits)
    # A day with n hits has at most about sqrt(2n) distinct counts, so they fit in one row.
    count_ranks = (
        counts.groupBy("day")
        .agg(F.sort_array(F.collect_set("cnt"), asc=False).alias("highest_first"))
        .select("day", F.posexplode("highest_first").alias("above", "cnt"))
        .select("day", "cnt", (F.col("above") + 1).alias("count_level"))
    )
    top_ips = salted_join(
        counts, count_ranks.filter(F.col("count_level") <= levels), ["day", "cnt"]
    )
    joined = null_safe_join(top_ips, shift_to_next_day(counts), ["day", "ip"], "left")
    return salted_join(
        joined, shift_to_next_day(count_ranks), ["day", "prev_cnt"], "left"
    ).fillna({"prev_cnt": 0})


def hourly_traffic(hits: DataFrame, start: datetime, hours: int) -> DataFrame:
    """Return a zero-filled hourly series of hits, distinct IPs, new IPs and trailing 24-hour distinct IPs.

    All counts are exact. Each active hour contributes its IP to the trailing count for 24 hours or until that IP's
    next active hour. This avoids double counting without replicating each IP into 24 windows.
    """
    hour = F.col("hour")
    ip_window = Window.partitionBy("ip").orderBy(hour)
    contribution_hours = F.least(
        F.lead(hour).over(ip_window) - hour, F.lit(_TRAILING_HOURS)
    )
    hourly_activity = (
        count_by_key(
            hits, "ip", time_bucket_index(F.col("ts"), HOUR, start).alias("hour")
        )
        .filter(hour < hours)
        .withColumns(
            {
                "is_new": F.lag(hour).over(ip_window).isNull(),
                "holds_for": contribution_hours,
            }
        )
        .groupBy(hour, "holds_for")
        .agg(
            F.sum("cnt").alias("hits"),
            F.count("*").alias("ips"),
            F.count_if("is_new").alias("new_ips"),
        )
    )
    contributions = hourly_activity.withColumn(
        "age", F.explode(F.sequence(F.lit(0), F.col("holds_for") - 1))
    ).select(
        (hour + F.col("age")).alias("hour"),
        *[
            F.when(F.col("age") == 0, F.col(name)).alias(name)
            for name in ("hits", "ips", "new_ips")
        ],
        F.col("ips").alias("ips_24h"),
    )
    hour_spine = hits.sparkSession.range(hours, numPartitions=1).toDF("hour")
    return (
        contributions.filter(hour.between(0, hours - 1))
        .unionByName(hour_spine, allowMissingColumns=True)
        .groupBy(time_bucket_start(hour, HOUR, start).alias("hour_start"))
        .agg(
            *[
                F.coalesce(F.sum(name), F.lit(0)).alias(name)
                for name in ("hits", "ips", "new_ips", "ips_24h")
            ]
        )
    )


def subnet_rollup(hits: DataFrame) -> DataFrame:
    """Roll up hits to /24, /16, /8 and /0 networks, including each network's top IP by hit count."""
    top_entry = F.min(F.struct(-F.col("cnt"), "ip"))
    return (
        count_by_key(hits, "ip")
        .withColumn("network", F.explode(networks_of(F.col("ip"))))
        .groupBy("network")
        .agg(
            F.sum("cnt").alias("hits"),
            F.count("*").alias("ips"),
            top_entry["ip"].alias("top_ip"),
            F.max("cnt").alias("top_cnt"),
        )
    )


def traffic_concentration(hits: DataFrame) -> DataFrame:
    """Compute, per day, the fewest IPs accounting for half of all hits, the median hits per IP and the Gini index.

    All three are computed exactly from the histogram of hit counts, which avoids sorting individual IPs.
    """
    cnt = F.col("cnt")
    keys = F.col("keys")
    day_hits = F.col("hits")
    ips = F.col("ips")
    busier_hits = F.col("busier_hits")
    busier_ips = F.col("busier_ips")
    day_window = Window.partitionBy("day")
    cumulative_window = day_window.orderBy(cnt.desc())
    histogram = count_histogram(daily_counts(hits), ["day"]).withColumns(
        {
            "hits": F.sum(cnt * keys).over(day_window),
            "ips": F.sum(keys).over(day_window),
            "busier_hits": F.sum(cnt * keys).over(cumulative_window) - cnt * keys,
            "busier_ips": F.sum(keys).over(cumulative_window) - keys,
        }
    )

    def get_count_at(position: Column) -> Column:
        return F.min(F.when(busier_ips < position, cnt))

    remaining_to_half = day_hits / 2 - busier_hits
    half_ips = F.min_by(
        busier_ips + F.ceil(remaining_to_half / cnt), F.when(remaining_to_half > 0, cnt)
    )
    median = (get_count_at(F.ceil(ips / 2)) + get_count_at(F.floor(ips / 2) + 1)) / 2
    # Sum of pairwise differences: add each count once per IP with fewer hits and subtract it once per IP with more.
    lower_count_ips = ips - busier_ips - keys
    pairwise_diff_sum = F.sum(
        (cnt * keys).cast("decimal(19,0)") * (lower_count_ips - busier_ips)
    ).cast("double")
    return histogram.groupBy("day", "hits", "ips").agg(
        half_ips.alias("half_ips"),
        median.alias("median_cnt"),
        (pairwise_diff_sum / ips / day_hits).alias("gini"),
    )
