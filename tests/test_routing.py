"""Routing and partitioning laws on the real tables."""

from pyspark.sql import functions as F

from voltaic.operators import routing
from voltaic.sources import tables


def test_key_partition_keeps_each_vehicle_together(spark, odd):
    r = tables.readings(spark, odd)
    p = routing.key_partition(r, n=16)
    assert p.count() == r.count()
    spread = p.groupBy("vin").agg(F.countDistinct("partition_id").alias("k"))
    assert spread.where("k > 1").count() == 0
    assert p.agg(F.min("partition_id"), F.max("partition_id")).first() >= (0, 0)
    assert p.agg(F.max("partition_id")).first()[0] < 16
    nulls = p.where(F.col("vin").isNull()).select("partition_id").distinct().count()
    assert nulls <= 1


def test_vehicles_are_packed_evenly(spark, odd):
    r = tables.readings(spark, odd)
    largest = max(x["count"] for x in r.groupBy("vin").count().collect())
    for n in (4, 16):
        packed = routing.key_partition(r, n).withColumn("physical", F.spark_partition_id())
        assert packed.where("physical != partition_id").count() == 0
        sizes = [x["count"] for x in packed.groupBy("partition_id").count().collect()]
        assert max(sizes) <= max(largest, 1.5 * r.count() / n)
    assert routing.key_partition(r.limit(0)).count() == 0


def test_random_shuffle_is_repeatable_and_keeps_rows(spark, odd):
    r = tables.readings(spark, odd)
    a = routing.random_shuffle(r, n=12, seed=5)
    b = routing.random_shuffle(r, n=12, seed=5)
    assert a.count() == r.count()
    assert sorted((x.seq, x.partition_id) for x in a.select("seq", "partition_id").collect()) == \
        sorted((x.seq, x.partition_id) for x in b.select("seq", "partition_id").collect())
    assert a.select("partition_id").distinct().count() > 1


def test_split_routes_cover_each_used_row_once(spark, odd):
    r = tables.readings(spark, odd)
    routed = routing.threshold_split(r)
    assert routed.groupBy("seq").count().where("count > 1").count() == 0
    finite = r.where(F.col("total_voltage").isNotNull() & ~F.isnan("total_voltage")
                     & (F.abs("total_voltage") != float("inf")))
    assert routed.count() == finite.count()


def test_union_and_connect_with_the_same_vehicle_twice(spark, odd):
    r = tables.readings(spark, odd)
    one = r.where(F.col("vin") == "RIG0").count()
    assert routing.union_readings(r, "RIG0", "RIG0").count() == 2 * one
    labels = routing.connect_alarm_labels(r, "RIG0", "RIG0")
    assert labels.count() == 2 * one
    assert {x.label for x in labels.select("label").distinct().collect()} == {"high-voltage alarm", "normal"}
    chosen = routing.split_select(r, ["RIG0", "RIG0", "RIG7"])
    assert chosen.count() == r.where(F.col("vin").isin("RIG0", "RIG7")).count()
    assert chosen.where(F.col("tag") != F.col("vin")).count() == 0
