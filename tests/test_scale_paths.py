"""The paths that only large inputs take, forced on small rows and checked against
the simple path: salted joins, multi-bucket ranks and range-partitioned numbering."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from accessrisk.operators.joins import dimension_join
from accessrisk.operators.ranking import exact_quantile, global_row_number, value_ranks


def test_salted_join_matches_broadcast(spark):
    facts = spark.range(0, 5000).select(F.col("id").alias("event_id"),
                                        F.when(F.col("id") % 3 == 0, F.lit("hot"))
                                        .otherwise(F.concat(F.lit("u"), (F.col("id") % 50).cast("string")))
                                        .alias("user_id"))
    dim = facts.groupBy("user_id").agg(F.count("*").alias("total_events")).withColumn("v", F.length("user_id"))
    a = dimension_join(facts, dim, ["user_id"], weight="total_events", budget_bytes=1 << 30)
    b = dimension_join(facts, dim, ["user_id"], weight="total_events", budget_bytes=0, partitions=16)
    assert sorted(a.collect()) == sorted(b.collect())
    assert b.count() == 5000
    # the hot key (a third of the rows) is spread over about a third of 16 partitions
    plan = b._jdf.queryExecution().optimizedPlan().toString()
    assert "_salt" in plan


def test_bucketed_ranks_match_single_bucket(spark):
    df = spark.range(0, 3000).select((F.col("id") % 97 / F.lit(7.0)).alias("x"))
    one = sorted(value_ranks(df, "x").collect())
    many = sorted(value_ranks(df, "x", rows_per_bucket=10).collect())
    assert one == many
    assert one[0].below == 0 and sum(r.n for r in one) == 3000


def test_exact_quantile_interpolates(spark):
    df = spark.createDataFrame([(float(v),) for v in [1, 2, 3, 4, 10]], "x double")
    assert exact_quantile(df, "x", 0.1) == pytest.approx(1.4)
    assert exact_quantile(df, "x", 0.9) == pytest.approx(7.6)


def test_global_row_number_matches_window(spark):
    df = spark.range(0, 2000).select((F.col("id") % 13).alias("a"), F.col("id").alias("b"))
    order = [F.col("a").desc(), F.col("b").asc()]
    got = global_row_number(df, order).select("a", "b", "rank")
    want = df.withColumn("rank", F.row_number().over(Window.orderBy(*order)))
    assert sorted(got.collect()) == sorted(want.collect())


def test_grouped_quantiles_multi_bucket_matches_numpy(spark):
    import numpy as np
    from accessrisk.operators.ranking import grouped_quantiles
    rng = np.random.default_rng(5)
    rows = [(str(g), float(v), float(w)) for g, v, w in
            zip(rng.integers(0, 3, 4000), rng.integers(0, 500, 4000), rng.normal(size=4000).round(3))]
    df = spark.createDataFrame(rows, "g string, a double, b double")
    got = grouped_quantiles(df, ["a", "b"], [0.0, 0.25, 0.5, 0.9, 1.0], group="g", rows_per_bucket=37)
    for r in got.collect():
        vals = np.array([x[1] if r.column_name == "a" else x[2] for x in rows if x[0] == r.g])
        assert abs(r.value - np.quantile(vals, r.prob)) < 1e-9
