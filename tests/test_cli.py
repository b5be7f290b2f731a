"""The command-line runner writes a job's result to a new folder."""

import os
import tempfile

import pytest

from voltaic.__main__ import find_job
from voltaic.plans import readings_jobs
from voltaic.streaming import carried


def test_find_job_prefers_streaming_forms():
    assert find_job("voltage_jump_alert") is readings_jobs.voltage_jump_alert
    assert find_job("stream_running_totals") is carried.stream_running_totals
    with pytest.raises(SystemExit):
        find_job("no_such_job")


def test_job_result_written(spark, sf0001):
    out = os.path.join(tempfile.mkdtemp(prefix="voltaic-cli-"), "out")
    find_job("group_count_avg")(spark, sf0001).write.parquet(out)
    assert spark.read.parquet(out).count() == readings_jobs.group_count_avg(spark, sf0001).count()
