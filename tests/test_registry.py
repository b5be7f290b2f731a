"""The vehicle registry against a plain count over all sources."""

from voltaic.plans import lines_jobs, messages_jobs
from voltaic.sources import messages, tables


def test_registry_matches_a_plain_count(spark, odd):
    sources = [
        tables.readings(spark, odd), lines_jobs.file_readings(spark, odd), messages.message_readings(tables.messages(spark, odd), None),
        tables.load(spark, odd, "voltage_store").selectExpr("vin", "NULL AS ts_ms"),
        tables.load(spark, odd, "voltage_hash").selectExpr("field AS vin", "NULL AS ts_ms"),
    ]
    expected = {}
    for i, source in enumerate(sources):
        for vin, ts in source.select("vin", "ts_ms").where("vin IS NOT NULL").collect():
            vehicle = "".join(c.upper() if "a" <= c <= "z" else c for c in vin.strip(" \t\r\n﻿"))
            spellings, counts, times = expected.setdefault(vehicle, (set(), [0] * 5, []))
            spellings.add(vin)
            counts[i] += 1
            times += [] if ts is None else [ts]
    found = {r[0]: tuple(r)[1:] for r in messages_jobs.vehicle_registry(spark, odd).collect()}
    assert found == {v: (len(s), *c, max(t, default=None)) for v, (s, c, t) in expected.items()}
