"""Physical-plan properties the jobs rely on at scale."""

from __future__ import annotations

from pyspark.sql import functions as F

from tagtally.operators.ranking import top_k
from tagtally.plans.table_jobs import count_table
from tagtally.sources.tables import read_partitions, write_table

COUNTS = "hour string, hashTag string, country string, count bigint"


def test_top_k_is_limited_before_the_shuffle(spark):
    df = spark.createDataFrame([(h % 3, f"t{h}", h) for h in range(200)], "g int, tag string, n int")
    ranked = top_k(df.groupBy("g", "tag").agg(F.sum("n").alias("n")), ["g"], [F.col("n").desc(), F.col("tag")], 5)
    ranked.collect()
    plan = ranked._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan and "Partial" in plan
    assert sorted((r.g, r.rank) for r in ranked.collect()) == [(g, k) for g in range(3) for k in range(1, 6)]


def test_only_touched_partitions_are_opened(spark, workdir):
    table = count_table(f"{workdir}/t")
    rows = [(f"20250301{h:02d}", "a", "US", h) for h in range(24)] + [(None, "a", None, 1)]
    write_table(spark.createDataFrame(rows, COUNTS), table)
    chosen = read_partitions(spark, table, ["2025030103", "2025030107", "2099010100"], include_null=True)
    plan = chosen._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [(hour" in plan
    assert sorted((r.hour, r["count"]) for r in chosen.collect() if r.hour) == [("2025030103", 3), ("2025030107", 7)]
    assert chosen.where(F.col("hour").isNull()).count() == 1
    assert read_partitions(spark, table, ["2099010100"], include_null=False).count() == 0
