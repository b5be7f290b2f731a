"""Latest-value sinks: hash and table merges, the JDBC upsert and the Redis writer."""

import json
import os
import tempfile
import uuid

import pytest

from tests.compare import assert_same_rows, spark_rows
from voltaic import session
from voltaic.plans import readings_jobs
from voltaic.stored import VersionedTable


class FileHashClient:
    """A stand-in key-value client, made up for the test: appends HSETs to a file."""

    def __init__(self, path):
        self.path = path

    def pipeline(self):
        return self

    def hset(self, name, key, value):
        with open(self.path, "a", encoding="utf-8") as f:
            f.write(json.dumps([name, key, value]) + "\n")

    def execute(self):
        return []


@pytest.mark.parametrize("job", [readings_jobs.latest_value_hash, readings_jobs.jdbc_latest_voltage_upsert])
def test_stored_table_survives_a_broken_write_and_a_second_run(spark, odd, job, monkeypatch):
    once = spark_rows(job(spark, odd))
    folder = tempfile.mkdtemp(prefix="voltaic-stores-")
    spark.conf.set(session.STREAM_FOLDER, folder)
    write = VersionedTable.write

    def broken(self, df, version):
        if version == 1:  # files without the marker that completes a version
            df.limit(1).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{self.root}/v=1")
            raise OSError("stopped for the test")
        write(self, df, version)

    try:
        monkeypatch.setattr(VersionedTable, "write", broken)
        with pytest.raises(OSError, match="stopped"):
            job(spark, odd)
        monkeypatch.undo()
        store = VersionedTable(spark, f"{folder}/{job.__name__}/store")
        assert store.version() == 0
        for _ in range(2):
            assert_same_rows(spark_rows(job(spark, odd)), once)
            assert store.version() == 1
    finally:
        spark.conf.unset(session.STREAM_FOLDER)
