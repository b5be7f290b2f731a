"""Operators give the same rows when each vehicle's history is cut into many chunks.

Tiny chunk sizes force every running aggregate, look-back and watermark to cross chunk
boundaries, which is how they run when one vehicle holds a large share of the data.
"""

import pytest
from tests.models import lateness_firings, rise_alerts
from voltaic.operators import eventtime
from voltaic.sources import tables


def _rows(spark, folder):
    return [
        (r.seq, r.vin, r.ts_ms, r.total_voltage)
        for r in tables.readings(spark, folder).select("seq", "vin", "ts_ms", "total_voltage").collect()
    ]


@pytest.mark.parametrize("chunk_rows", [7, 1 << 22])
def test_lateness_firings_match_model(spark, sf0001, chunk_rows):
    got = eventtime.allowed_lateness_updates(tables.readings(spark, sf0001), chunk_rows=chunk_rows)
    actual = sorted(
        (r.vin, r.window_end_ms, r.trigger_seq, r.min_seq, r.min_voltage) for r in got.collect()
    )
    expected = sorted(lateness_firings(_rows(spark, sf0001)), key=lambda x: (x[0], x[1], x[2] is None, x[2] or 0))
    actual = sorted(actual, key=lambda x: (x[0], x[1], x[2] is None, x[2] or 0))
    assert actual == expected
