"""Reports over the stored hourly count table.

The base of most reports is the stored rows with a non-null hour; rows that
repeat a key add up. Tags and countries compare exactly, and a null country is
a value of its own. Days are the first eight characters of the hour key.

Per-tag time series (trending, rolling sums, spikes, quantiles) are windowed
by tag after summing over countries. Such a group holds at most one row per
calendar hour, so it stays small however much data there is. Per-hour and
per-day rankings are unbounded groups and use :func:`tagtally.operators.ranking.top_k`.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tagtally.functions.hours import hour_key_from_number, hour_number
from tagtally.operators.ranking import top_k
from tagtally.sources import catalog


def _stored(spark: SparkSession, root: str) -> DataFrame:
    return catalog.load(spark, root, "stored_tag_counts")


def base_counts(stored: DataFrame) -> DataFrame:
    """Stored rows with an hour, one row per (hour, hashTag, country)."""
    return (
        stored.where(F.col("hour").isNotNull())
        .groupBy("hour", "hashTag", "country")
        .agg(F.sum("count").alias("count"))
    )


def hourly_tag_totals(stored: DataFrame) -> DataFrame:
    """Per (hour, hashTag): uses over all countries, plus the hour's calendar number."""
    return (
        stored.where(F.col("hour").isNotNull())
        .groupBy("hour", "hashTag")
        .agg(F.sum("count").alias("count"))
        .withColumn("hour_number", hour_number(F.col("hour")))
    )


def _day(column: str = "hour"):
    return F.substring(column, 1, 8)


def daily_tag_counts(spark: SparkSession, root: str) -> DataFrame:
    """Hourly counts rolled up to UTC days per tag and country."""
    return (
        _stored(spark, root)
        .where(F.col("hour").isNotNull())
        .groupBy(_day().alias("day"), "hashTag", "country")
        .agg(F.sum("count").alias("count"))
    )


def country_daily_totals(spark: SparkSession, root: str) -> DataFrame:
    """Uses and distinct tags per country and UTC day."""
    per_tag = (
        _stored(spark, root)
        .where(F.col("hour").isNotNull())
        .groupBy(_day().alias("day"), "country", "hashTag")
        .agg(F.sum("count").alias("uses"))
    )
    return per_tag.groupBy("day", "country").agg(
        F.sum("uses").alias("uses"), F.count(F.lit(1)).alias("tags")
    )


def top_tags_per_hour(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The ``k`` most used tags of each hour over all countries; ties by tag."""
    totals = hourly_tag_totals(_stored(spark, root)).drop("hour_number")
    ranked = top_k(totals, ["hour"], [F.col("count").desc(), F.col("hashTag").asc()], k)
    return ranked.select("hour", F.col("rank").cast("int").alias("rank"), "hashTag", "count")


def top_tags_per_country_day(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """The ``k`` most used tags of each country on each UTC day; ties by tag."""
    totals = (
        _stored(spark, root)
        .where(F.col("hour").isNotNull())
        .groupBy(_day().alias("day"), "country", "hashTag")
        .agg(F.sum("count").alias("count"))
    )
    ranked = top_k(totals, ["day", "country"], [F.col("count").desc(), F.col("hashTag").asc()], k)
    return ranked.select("day", "country", F.col("rank").cast("int").alias("rank"), "hashTag", "count")


def _per_tag(frame_start: int, frame_end: int) -> Window:
    return Window.partitionBy("hashTag").orderBy("hour_number").rangeBetween(frame_start, frame_end)


def trending_tags(spark: SparkSession, root: str, min_count: int = 50, factor: int = 3) -> DataFrame:
    """Tags whose hourly use reached ``min_count`` and ``factor`` times the previous hour's."""
    totals = hourly_tag_totals(_stored(spark, root))
    previous = F.coalesce(F.sum("count").over(_per_tag(-1, -1)), F.lit(0)).cast("bigint")
    return (
        totals.withColumn("previous_count", previous)
        .where((F.col("count") >= min_count) & (F.col("count") >= factor * F.col("previous_count")))
        .select("hour", "hashTag", "count", "previous_count")
    )


def tag_rolling_24h(spark: SparkSession, root: str) -> DataFrame:
    """Each tag's uses over the trailing 24 calendar hours, at each hour it was used."""
    totals = hourly_tag_totals(_stored(spark, root))
    return totals.select(
        "hour", "hashTag", F.sum("count").over(_per_tag(-23, 0)).cast("bigint").alias("count_24h")
    )


def tag_spike_alerts(spark: SparkSession, root: str, min_count: int = 20, sigmas: float = 3.0) -> DataFrame:
    """Hours where a tag's use exceeds its previous 24 hours' mean by ``sigmas`` deviations.

    Missing hours count as zero. Sums of squares are exact decimals, so huge
    counts do not lose the variance to rounding.
    """
    totals = hourly_tag_totals(_stored(spark, root))
    window = _per_tag(-24, -1)
    exact = F.col("count").cast("decimal(38,0)")
    s = F.coalesce(F.sum(exact).over(window), F.lit(0).cast("decimal(38,0)"))
    ss = F.coalesce(F.sum(exact * exact).over(window), F.lit(0).cast("decimal(38,0)"))
    stats = totals.select(
        "hour",
        "hashTag",
        "count",
        (s.cast("double") / 24).alias("baseline_mean"),
        F.sqrt(((ss * 24 - s * s).cast("double")) / (24 * 24)).alias("baseline_std"),
    )
    return stats.where(
        (F.col("count") >= min_count)
        & (F.col("count") > F.col("baseline_mean") + sigmas * F.col("baseline_std"))
    )


def tag_first_seen(spark: SparkSession, root: str) -> DataFrame:
    """First and last hour each tag appears with uses, in stored or upstream counts."""
    stored = _stored(spark, root).select("hour", "hashTag", "count")
    batches = catalog.load(spark, root, "tag_count_batches").select("hour", "hashTag", "count")
    seen = stored.unionByName(batches).where(F.col("hour").isNotNull() & (F.col("count") > 0))
    return seen.groupBy("hashTag").agg(F.min("hour").alias("first_hour"), F.max("hour").alias("last_hour"))


def tag_country_spread(spark: SparkSession, root: str) -> DataFrame:
    """Distinct countries using each tag, and its total uses."""
    per_country = (
        _stored(spark, root)
        .where(F.col("hour").isNotNull())
        .groupBy("hashTag", "country")
        .agg(F.sum("count").alias("uses"))
    )
    return per_country.groupBy("hashTag").agg(
        F.count("country").alias("countries"), F.sum("uses").alias("total")
    )


def country_tag_lift(spark: SparkSession, root: str) -> DataFrame:
    """How much more a country uses each tag than the tag's overall popularity predicts.

    ``expected`` splits the tag's total by the country's share of all uses;
    ``lift`` is ``count / expected``. The grand total is summed over one row per country.
    """
    counts = _stored(spark, root).groupBy("country", "hashTag").agg(F.sum("count").alias("count"))
    per_tag = counts.groupBy("hashTag").agg(F.sum("count").alias("tag_total"))
    per_country = (
        counts.groupBy(F.col("country").alias("of"))
        .agg(F.sum("count").alias("country_total"))
        .withColumn("total", F.sum("country_total").over(Window.partitionBy()))
    )
    expected = F.try_divide(F.col("country_total").cast("double") * F.col("tag_total"), F.col("total").cast("double"))
    return (
        counts.join(per_tag, "hashTag")
        .join(per_country, F.col("country").eqNullSafe(F.col("of")))
        .select("country", "hashTag", "count", expected.alias("expected"))
        .withColumn("lift", F.try_divide(F.col("count").cast("double"), F.col("expected")))
    )


def country_day_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Uses per (day, country), per day and overall, labelled by level."""
    base = _stored(spark, root).where(F.col("hour").isNotNull()).withColumn("day", _day())
    rolled = base.rollup("day", "country").agg(
        F.sum("count").alias("count"), F.grouping_id().alias("_level")
    )
    level = F.when(F.col("_level") == 0, "day_country").when(F.col("_level") == 1, "day").otherwise("all")
    return rolled.select(level.alias("level"), "day", "country", "count")


def partition_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per stored hour partition (null included): rows, distinct keys, total uses."""
    per_key = (
        _stored(spark, root)
        .groupBy("hour", "hashTag", "country")
        .agg(F.count(F.lit(1)).alias("rows"), F.sum("count").alias("total"))
    )
    summary = per_key.groupBy("hour").agg(
        F.sum("rows").alias("rows"), F.count(F.lit(1)).alias("keys"), F.sum("total").alias("total")
    )
    return summary.withColumn("repeated_keys", F.col("rows") - F.col("keys"))


def approx_hourly_count_quantiles(spark: SparkSession, root: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of each tag's hourly totals.

    ``percentile_approx`` merges mergeable quantile summaries, so a tag with
    many hours never needs its values in one place; its rank error is at
    most ``hours / accuracy``.
    """
    totals = hourly_tag_totals(_stored(spark, root))
    q = F.percentile_approx("count", [0.5, 0.9, 0.99], accuracy)
    return totals.groupBy("hashTag").agg(F.count(F.lit(1)).alias("hours"), q.alias("q")).select(
        "hashTag",
        "hours",
        F.col("q")[0].cast("bigint").alias("p50"),
        F.col("q")[1].cast("bigint").alias("p90"),
        F.col("q")[2].cast("bigint").alias("p99"),
    )


def tag_volume_forecast(
    spark: SparkSession, root: str, horizon: int = 24, days: int = 7, popular: int = 20
) -> DataFrame:
    """Forecast the next ``horizon`` hours of each popular tag.

    The model is a seasonal average: the forecast for an hour is the mean of
    the tag's totals at the same hour of day on each of the previous ``days``
    days, missing hours counting as zero. Popular tags are the ``popular``
    tags with the largest total over those days (a top-k report). The
    forecast starts after the last stored hour.
    """
    totals = hourly_tag_totals(_stored(spark, root)).where(F.col("hour_number").isNotNull())
    last = totals.agg(F.max("hour_number")).first()[0]
    if last is None:
        return spark.createDataFrame([], "hashTag string, hour string, forecast double")
    recent = totals.where(F.col("hour_number") > last - 24 * days)
    leaders = (
        recent.groupBy("hashTag")
        .agg(F.sum("count").alias("recent_total"))
        .orderBy(F.col("recent_total").desc(), F.col("hashTag").asc())
        .limit(popular)
    )
    wanted = (
        leaders.select("hashTag", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("step"))
        .select("hashTag", "step", F.explode(F.sequence(F.lit(1), F.lit(days))).alias("lag_days"))
        .select(
            "hashTag",
            (F.lit(last) + F.col("step")).alias("target"),
            (F.lit(last) + F.col("step") - 24 * F.col("lag_days")).alias("hour_number"),
        )
    )
    history = recent.select("hashTag", "hour_number", "count")
    joined = wanted.join(history, ["hashTag", "hour_number"], "left")
    return joined.groupBy("hashTag", "target").agg(
        (F.sum(F.coalesce("count", F.lit(0))) / days).alias("forecast")
    ).select("hashTag", hour_key_from_number(F.col("target")).alias("hour"), "forecast")


def hourly_volume_anomaly_model(spark: SparkSession, root: str) -> DataFrame:
    """Score each hour of each (tag, country) against its normal hourly use.

    Normal use is the mean and population deviation of the pair's hourly
    counts over its active span (first to last hour with rows), missing
    hours counting as zero. The score is the hour's z-score, null when the
    deviation is zero. A pair's group holds at most one row per hour.
    """
    counts = base_counts(_stored(spark, root)).withColumn("hour_number", hour_number(F.col("hour")))
    counts = counts.where(F.col("hour_number").isNotNull())
    pair = Window.partitionBy("hashTag", "country")
    exact = F.col("count").cast("decimal(38,0)")
    s = F.sum(exact).over(pair)
    ss = F.sum(exact * exact).over(pair)
    span = F.max("hour_number").over(pair) - F.min("hour_number").over(pair) + 1
    model = counts.select(
        "hour",
        "hashTag",
        "country",
        "count",
        (s.cast("double") / span).alias("mean"),
        F.sqrt((ss * span - s * s).cast("double") / (span * span)).alias("std"),
    )
    return model.withColumn(
        "z_score", F.when(F.col("std") > 0, (F.col("count") - F.col("mean")) / F.col("std"))
    )



def tag_level_shifts(spark: SparkSession, root: str, first_day: str = "20250301", last_day: str = "20250320") -> DataFrame:
    """For each tag, the day since which its daily use lies lastingly higher or lower."""
    return level_shifts(catalog.load(spark, root, "stored_tag_counts"), first_day, last_day)


def level_shifts(counts: DataFrame, first_day: str, last_day: str, min_days: int = 5) -> DataFrame:
    """The split of each tag's days into two levels that fits best, and how clear it is.

    A tag has one row per day, so its days fit in an array. Each part of a split has
    at least ``min_days`` days. ``clarity`` is the share of the daily differences
    that the two levels explain. Tags with the same use every day have no row.
    """
    start, end = (datetime.strptime(d, "%Y%m%d") for d in (first_day, last_day))
    days = [(start + timedelta(days=n)).strftime("%Y%m%d") for n in range((end - start).days + 1)]
    day = F.substring("hour", 1, 8)
    daily = (
        counts.where(day.isin(days))
        .groupBy("hashTag", day.alias("day"))
        .agg(F.sum("count").cast("double").alias("n"))
        .groupBy("hashTag")
        .agg(F.map_from_entries(F.collect_list(F.struct("day", "n"))).alias("by_day"))
        .select("hashTag", F.transform(F.array(*map(F.lit, days)), lambda d: F.coalesce(F.try_element_at("by_day", d), F.lit(0.0))).alias("uses"))
        .where(F.array_min("uses") != F.array_max("uses"))
    )

    def mean(part: Column) -> Column:
        return F.aggregate(part, F.lit(0.0), lambda total, n: total + n) / F.size(part)

    def error(part: Column, level: Column) -> Column:
        return F.aggregate(part, F.lit(0.0), lambda total, n: total + (n - level) * (n - level))

    def split(at: Column) -> Column:
        before, after = F.slice("uses", 1, at), F.slice("uses", at + 1, len(days))
        levels = F.struct(at.alias("at"), mean(before).alias("before"), mean(after).alias("after"))
        return F.transform(
            F.array(levels), lambda s: F.struct(s["at"].alias("at"), s["before"].alias("before"), s["after"].alias("after"), (error(before, s["before"]) + error(after, s["after"])).alias("error"))
        )[0]

    places = F.array(*[F.lit(n) for n in range(min_days, len(days) - min_days + 1)])
    splits = daily.select("hashTag", F.transform(places, split).alias("splits"), error(F.col("uses"), mean(F.col("uses"))).alias("whole"))
    least = F.array_min(F.transform("splits", lambda s: s["error"]))
    best = splits.withColumn("least", least).select(
        "hashTag", "whole", F.filter("splits", lambda s: s["error"] <= F.col("least") * (1 + 1e-9))[0].alias("best")
    )
    return best.select(
        "hashTag",
        F.get(F.array(*map(F.lit, days)), F.col("best.at")).alias("shift_day"),
        F.col("best.before").alias("level_before"),
        F.col("best.after").alias("level_after"),
        (1 - F.col("best.error") / F.col("whole")).alias("clarity"),
    )


# SQL (DuckDB) stating what each report returns, over views named
# after the input tables. Tests compare the reports with it.

_HOURLY_TOTALS = """
  SELECT hour, "hashTag", sum("count") AS c,
         CAST(epoch(try_strptime(hour, '%Y%m%d%H')) AS BIGINT) // 3600 AS hn
  FROM stored_tag_counts WHERE hour IS NOT NULL GROUP BY hour, "hashTag"
"""

DAILY_TAG_COUNTS_SQL = """
SELECT substr(hour, 1, 8) AS day, "hashTag", country, CAST(sum("count") AS BIGINT) AS "count"
FROM stored_tag_counts WHERE hour IS NOT NULL GROUP BY 1, 2, 3
"""

COUNTRY_DAILY_TOTALS_SQL = """
SELECT substr(hour, 1, 8) AS day, country, CAST(sum("count") AS BIGINT) AS uses,
       count(DISTINCT "hashTag") AS tags
FROM stored_tag_counts WHERE hour IS NOT NULL GROUP BY 1, 2
"""

TOP_TAGS_PER_HOUR_SQL = """
WITH t AS (SELECT hour, "hashTag", CAST(sum("count") AS BIGINT) AS "count"
           FROM stored_tag_counts WHERE hour IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY hour ORDER BY "count" DESC, "hashTag") AS rk FROM t)
SELECT hour, CAST(rk AS INTEGER) AS rank, "hashTag", "count" FROM r WHERE rk <= 10
"""

TOP_TAGS_PER_COUNTRY_DAY_SQL = """
WITH t AS (SELECT substr(hour, 1, 8) AS day, country, "hashTag", CAST(sum("count") AS BIGINT) AS "count"
           FROM stored_tag_counts WHERE hour IS NOT NULL GROUP BY 1, 2, 3),
r AS (SELECT *, row_number() OVER (PARTITION BY day, country ORDER BY "count" DESC, "hashTag") AS rk FROM t)
SELECT day, country, CAST(rk AS INTEGER) AS rank, "hashTag", "count" FROM r WHERE rk <= 5
"""

TRENDING_TAGS_SQL = f"""
WITH t AS ({_HOURLY_TOTALS})
SELECT a.hour, a."hashTag", CAST(a.c AS BIGINT) AS "count", CAST(coalesce(b.c, 0) AS BIGINT) AS previous_count
FROM t a LEFT JOIN t b ON a."hashTag" = b."hashTag" AND b.hn = a.hn - 1
WHERE a.c >= 50 AND a.c >= 3 * coalesce(b.c, 0)
"""

TAG_ROLLING_24H_SQL = f"""
WITH t AS ({_HOURLY_TOTALS})
SELECT a.hour, a."hashTag", CAST(sum(b.c) AS BIGINT) AS count_24h
FROM t a JOIN t b ON a."hashTag" = b."hashTag" AND b.hn BETWEEN a.hn - 23 AND a.hn
GROUP BY a.hour, a."hashTag"
"""

TAG_SPIKE_ALERTS_SQL = f"""
WITH t AS ({_HOURLY_TOTALS}),
s AS (SELECT a.hour, a."hashTag", a.c, coalesce(sum(b.c), 0) AS s1, coalesce(sum(b.c * b.c), 0) AS s2
      FROM t a LEFT JOIN t b ON a."hashTag" = b."hashTag" AND b.hn BETWEEN a.hn - 24 AND a.hn - 1
      GROUP BY a.hour, a."hashTag", a.c)
SELECT hour, "hashTag", CAST(c AS BIGINT) AS "count", s1 / 24.0 AS baseline_mean,
       sqrt(CAST(24 * s2 - s1 * s1 AS DOUBLE) / 576.0) AS baseline_std
FROM s WHERE c >= 20 AND c > s1 / 24.0 + 3 * sqrt(CAST(24 * s2 - s1 * s1 AS DOUBLE) / 576.0)
"""

TAG_FIRST_SEEN_SQL = """
SELECT "hashTag", min(hour) AS first_hour, max(hour) AS last_hour FROM (
  SELECT hour, "hashTag", "count" FROM stored_tag_counts
  UNION ALL SELECT hour, "hashTag", "count" FROM tag_count_batches)
WHERE hour IS NOT NULL AND "count" > 0 GROUP BY 1
"""

TAG_COUNTRY_SPREAD_SQL = """
SELECT "hashTag", count(DISTINCT country) AS countries, CAST(sum("count") AS BIGINT) AS total
FROM stored_tag_counts WHERE hour IS NOT NULL GROUP BY 1
"""

COUNTRY_DAY_ROLLUP_SQL = """
SELECT CASE grouping(day, country) WHEN 0 THEN 'day_country' WHEN 1 THEN 'day' ELSE 'all' END AS level,
       day, country, CAST(sum("count") AS BIGINT) AS "count"
FROM (SELECT substr(hour, 1, 8) AS day, country, "count" FROM stored_tag_counts WHERE hour IS NOT NULL)
GROUP BY ROLLUP (day, country)
"""

PARTITION_SUMMARY_SQL = """
WITH k AS (SELECT hour, "hashTag", country, count(*) AS n, sum("count") AS total
           FROM stored_tag_counts GROUP BY 1, 2, 3)
SELECT hour, CAST(sum(n) AS BIGINT) AS rows, count(*) AS keys, CAST(sum(total) AS BIGINT) AS total,
       CAST(sum(n) - count(*) AS BIGINT) AS repeated_keys
FROM k GROUP BY 1
"""

COUNTRY_TAG_LIFT_SQL = """
WITH c AS (SELECT country, "hashTag", CAST(sum("count") AS BIGINT) AS "count" FROM stored_tag_counts GROUP BY 1, 2),
e AS (SELECT *, CAST(sum("count") OVER (PARTITION BY country) AS DOUBLE) * sum("count") OVER (PARTITION BY "hashTag")
                / nullif(sum("count") OVER (), 0) AS expected FROM c)
SELECT country, "hashTag", "count", expected, "count" / nullif(expected, 0) AS lift FROM e
"""
