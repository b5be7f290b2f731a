"""Run one job over a folder of tables and write its result as Parquet.

    python -m voltaic JOB FOLDER OUTPUT [--master local[8]] [--streams FOLDER] [--every "1 second"]

``JOB`` is a job name as listed in the README (for example ``voltage_jump_alert`` or
``stream_rolling_max_voltage``).  A streaming job stops at the end of the available input.  With
``--every`` it goes on taking up new input at that interval until it is stopped, and with
``--streams`` it resumes from its folder there.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from voltaic import session
from voltaic.plans import lines_jobs, messages_jobs, readings_jobs
from voltaic.streaming import carried, event_windows, monitor, sessions, stateful, topic_jobs
from voltaic.streaming import jobs as stream_jobs

# Streaming forms come first where a batch function has the same name.
MODULES = [carried, event_windows, monitor, sessions, stateful, topic_jobs, stream_jobs, readings_jobs, lines_jobs, messages_jobs]


def find_job(name: str):
    for module in MODULES:
        fn = getattr(module, name, None)
        if callable(fn) and not name.startswith("_"):
            return fn
    raise SystemExit(f"unknown job {name!r}")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="voltaic", description=__doc__.splitlines()[0])
    parser.add_argument("job")
    parser.add_argument("folder", help="folder holding the tables as Parquet files")
    parser.add_argument("output", help="new folder for the result (must not exist)")
    parser.add_argument("--master", default=None, help="Spark master, e.g. local[8]")
    parser.add_argument("--streams", help="shared folder for the state of streaming jobs, from which they resume")
    parser.add_argument("--every", help="interval at which a streaming job takes up input, such as '1 second'")
    args = parser.parse_args(argv)
    builder = SparkSession.builder.appName(f"voltaic-{args.job}").config("spark.ui.enabled", "false")
    if args.master:
        builder = builder.master(args.master)
    spark = session.configure(builder.getOrCreate())
    for setting, value in ((session.STREAM_FOLDER, args.streams), (session.STREAM_EVERY, args.every)):
        if value:
            spark.conf.set(setting, value)
    find_job(args.job)(spark, args.folder).write.mode("errorifexists").parquet(args.output)
    spark.stop()


if __name__ == "__main__":
    main()
