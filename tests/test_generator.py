"""Generated readings depend only on (seed, id), not on partitioning."""

from pyspark.sql import functions as F

from voltaic.sources.generator import synthetic_readings


def test_same_rows_whatever_the_partitioning(spark):
    a = synthetic_readings(spark, 5000, vehicles=7, seed=11, hot_share=0.3, partitions=1)
    b = synthetic_readings(spark, 5000, vehicles=7, seed=11, hot_share=0.3, partitions=13)
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))


def test_hot_share_and_moments(spark):
    df = synthetic_readings(spark, 20000, vehicles=10, seed=1, hot_share=1 / 3)
    top = df.groupBy("vin").count().orderBy(F.desc("count")).first()
    assert abs(top["count"] / 20000 - 1 / 3) < 0.02
    m = df.agg(F.avg("total_voltage").alias("v"), F.stddev("total_voltage").alias("s")).first()
    assert abs(m["v"] - 321.23) < 0.5 and abs(m["s"] - 10) < 0.5
    assert df.select("seq").distinct().count() == 20000
