"""User-supplied functions give the same rows as their built-in twins."""

import pandas as pd

from tests.compare import assert_same_rows, spark_rows
from voltaic.functions import user
from voltaic.sources import lines as L
from voltaic.sources import tables


def test_map_and_filter_match_builtins(spark, sf0001):
    lines = tables.lines(spark, sf0001)

    def java_length(s: pd.Series) -> pd.Series:
        return s.map(lambda x: len(x.encode("utf-16-le")) // 2).astype("int32")

    got = user.map_column(lines, "value", java_length, "int", "length").select("seq", "length")
    assert_same_rows(spark_rows(got), spark_rows(L.line_lengths(lines)))
    kept = user.filter_rows(lines, "value", lambda s: s.str.startswith("vin="))
    assert_same_rows(spark_rows(kept.select("seq", "value")), spark_rows(L.prefixed_lines(lines)))


def test_flat_map_matches_exploded_fields(spark, sf0001):
    lines = tables.lines(spark, sf0001)

    def fields(pdf: pd.DataFrame) -> pd.DataFrame:
        rows = []
        for seq, value in zip(pdf["seq"], pdf["value"]):
            parts = value.split(",")
            while parts and parts[-1] == "":
                parts.pop()
            if value == "":
                parts = [""]
            rows += [(seq, i, p) for i, p in enumerate(parts)]
        return pd.DataFrame(rows, columns=["seq", "pos", "field"]).astype({"pos": "int32"})

    got = user.flat_map(lines.select("seq", "value"), fields, "seq bigint, pos int, field string")
    assert_same_rows(spark_rows(got), spark_rows(L.exploded_fields(lines)))


def test_partition_mapper_runs_hooks_per_task(spark, sf0001):
    readings = L.accepted_readings(tables.lines(spark, sf0001)).select("seq", "vin").repartition(5)
    tagged = user.TaskIndexTagger().apply(readings, "seq bigint, task_index string, vin string")
    rows = tagged.collect()
    assert len(rows) == readings.count()
    assert {int(r.task_index) for r in rows} <= set(range(5))
