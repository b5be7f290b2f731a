"""Carriage returns and newlines at the end of a field, and tables stored as folders."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from voltaic.functions.numbers import parse_long
from voltaic.functions.text import split_fields
from voltaic.streaming import jobs


@pytest.mark.parametrize(("line", "fields"), [
    ("a,b,,\r", ["a", "b", "", "\r"]), (",,,\r", ["", "", "", "\r"]), ("a,b,,", ["a", "b"]), (",,,", []),
])
def test_fields_before_a_carriage_return_are_kept(spark, line, fields):
    df = spark.createDataFrame([(line,)], "value string")
    assert df.select(split_fields(F.col("value"))).first()[0] == fields


def test_number_followed_by_a_newline_is_no_number(spark):
    df = spark.createDataFrame([("12\n",), ("12\r",)], "value string")
    assert [r[0] for r in df.select(parse_long(F.col("value"))).collect()] == [None, 12]


def test_stream_reads_a_table_stored_as_a_folder(spark, sf0001):
    folder = tempfile.mkdtemp(prefix="voltaic-parts-")
    whole = spark.read.parquet(os.path.join(sf0001, "battery_readings.parquet"))
    whole.repartition(5).write.parquet(f"{folder}/battery_readings.parquet")
    found = [
        # The order of additions may change a mean's last digits.
        sorted(str([round(x, 6) if isinstance(x, float) else x for x in r]) for r in jobs.stream_group_count_avg(spark, f).collect())
        for f in (sf0001, folder)
    ]
    assert found[0]
    assert found[0] == found[1]


def test_failed_stream_raises(spark, sf0001):
    def fail(batch, batch_id):
        raise ValueError("no room")

    with pytest.raises(Exception, match="no room"):
        jobs.run_batches(jobs.readings_stream(spark, sf0001, jobs.READINGS_FILE), fail, tempfile.mkdtemp(prefix="voltaic-fail-"))
