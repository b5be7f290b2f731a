"""Physical plans keep the shape the operators are designed for."""

import contextlib
import io
import re

from voltaic.operators import rolling, routing
from voltaic.sources import tables


def plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def exchanges(text: str) -> int:
    return len(re.findall(r"^\(\d+\) Exchange", text, flags=re.M))


def test_filter_and_projection_reach_the_scan(spark, sf001):
    text = plan(routing.filter_vehicle(tables.readings(spark, sf001), "RIG7"))
    assert "EqualTo(vin,RIG7)" in text
    assert "ReadSchema: struct<seq:bigint,vin:string,total_voltage:double>" in text
    assert exchanges(text) == 0


def test_keyed_scan_with_hot_keys_shuffles_the_readings_once(spark, sf001):
    text = plan(rolling.running_totals(tables.readings(spark, sf001), chunk_rows=500))
    big = re.findall(r"hashpartitioning\(vin#\d+, _chunk#\d+L?, \d+\)", text)
    assert big, text
    assert "BroadcastHashJoin" in text and "SortMergeJoin" in text
