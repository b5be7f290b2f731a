"""What a task sorts doesn't grow with the table: larger tables get more tasks."""

import re

import pytest
from pyspark.sql import functions as F

from tests.test_plans import plan
from voltaic.streaming import carried


def continued(fold):
    """The operator of a stream, as it runs over one batch."""
    return lambda rows: fold.operator(fold.used(rows))


def fleet(spark, n=20_000):
    """Vehicles that charge at every second reading; one of them has a quarter of the rows."""
    return spark.range(n).selectExpr(
        "id AS seq", "IF(id % 8 < 2, 'busy', concat('V', id div 100)) AS vin", "id * 1000 AS ts_ms",
        "300D + id % 7 AS total_voltage", "1D AS total_current", "CAST(id % 2 AS smallint) AS charge_status", "id * 1000 AS arrival_ms")


CARRIED = {
    "stream_retract_changelog": carried.CHANGELOG,
    "stream_rolling_max_voltage": carried.ROLLING_MAX,
    "stream_voltage_jump_alert": carried.JUMP_ALERT,
    "stream_running_totals": carried.TOTALS,
}


@pytest.mark.parametrize("order", [["seq"], ["seq", "arrival_ms"]])
@pytest.mark.parametrize("name", CARRIED)
def test_no_task_sorts_a_batch_for_what_it_carries_on(spark, name, order):
    fold = CARRIED[name]
    found = fold.carry(fold.used(fleet(spark)), [F.col(c) for c in order])
    assert "Sort" not in plan(found)


@pytest.mark.parametrize("chunk_rows", [7, 1 << 17])
def test_count_windows_carry_on_from_rows_that_the_scan_returned(spark, chunk_rows):
    """No other pass over a batch looks for them, and they are few however many rows there are."""
    fold = carried.COUNT_WINDOW
    output = fold.operator(fold.used(fleet(spark, 2_000)), chunk_rows=chunk_rows)
    if chunk_rows > 2_000:
        assert output.where("_number IS NOT NULL").groupBy("vin").count().agg(F.max("count")).first()[0] == 10
    found = {}
    for r in fold.carry(output, [F.col("seq")]).collect():
        found.setdefault(r.vin, []).append((r.seq, r.total_voltage))
    expected = {}
    for r in fleet(spark, 2_000).orderBy("seq").collect():
        expected.setdefault(r.vin, []).append((r.seq, r.total_voltage))
    # An odd number of rows leaves the next one to complete a window of every second row.
    assert {v: sorted(rows) for v, rows in found.items()} == {v: rows[-(10 - len(rows) % 2):] for v, rows in expected.items()}


def test_carried_rows(spark):
    """One order value may come twice, and then the next column decides."""
    rows = spark.createDataFrame(
        [("a", 1, 5, 320.0, 1), ("a", 2, 3, 340.0, None), ("a", 2, 4, None, 3), ("a", 3, 1, 340.0, 4), ("b", 1, 9, 0.5, None)],
        "vin string, t long, seq long, total_voltage double, n long")
    order = [F.col("t"), F.col("seq")]
    at_two = rows.where("t < 3")
    assert sorted(carried.last_row(at_two, order).collect()) == [("a", 2, 4, None, 3), ("b", 1, 9, 0.5, None)]
    assert sorted(carried.summed_row("n", "total_voltage")(at_two, order).collect()) == [("a", 2, 4, 660.0, 4), ("b", 1, 9, 0.5, None)]
    assert sorted(carried.summed_row("n")(rows, order[:1]).collect()) == [("a", 3, 1, 340.0, 8), ("b", 1, 9, 0.5, None)]
    highest = carried.highest_row(rows.where("total_voltage IS NOT NULL"), order)
    assert sorted(highest.collect()) == [("a", 3, 1, 340.0, 4), ("b", 1, 9, 0.5, None)]
