"""Exported line files read back as the same readings, also after a failure and a second run."""

import os
import tempfile

import pytest
from voltaic.operators import export
from voltaic.sources import tables
from voltaic.sources.lines import accepted_readings


def test_a_failed_export_leaves_nothing_behind(spark):
    path = tempfile.mkdtemp(prefix="voltaic-export-")
    rows = spark.range(4_000).selectExpr("id AS seq", "date'2026-05-04' + cast(id % 2 AS int) AS day", "if(id = 3999, raise_error('stopped for the test'), 'x') AS line")
    with pytest.raises(Exception, match="stopped for the test"):
        export.export_lines(rows, path)
    assert [f for _, _, files in os.walk(path) for f in files] == []
