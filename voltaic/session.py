"""Session settings the operators rely on, and the shared work folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job needs: UTC for epoch <-> date conversions, RocksDB for
# streaming state that may outgrow memory, and adaptive execution for skew.
REQUIRED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings the library relies on to an existing session."""
    for key, value in REQUIRED_CONF.items():
        try:
            spark.conf.set(key, value)
        except Exception:  # a static or locked setting: keep what the cluster chose
            pass
    ship_package(spark)
    return spark


def local_session(app: str = "voltaic", cores: int = 8, partitions: int = 8) -> SparkSession:
    """A local session for development and tests (UI off, no server ports)."""
    spark = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(partitions))
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    return configure(spark)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Read from the session (``spark.checkpoint.dir`` or the context's checkpoint
    directory).  When neither is set, a local run gets a fresh local folder; on a cluster
    that is an error, since executors would not see each other's files.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        root = tempfile.mkdtemp(prefix="voltaic-ckpt-")
        spark.conf.set("spark.checkpoint.dir", root)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into the shared checkpoint folder and cut its lineage.

    Used where an expensive input (parsed lines or messages) feeds several scans: later
    stages read the checkpointed rows instead of parsing again, and a lost executor
    does not force a re-parse.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def path_exists(spark: SparkSession, path: str) -> bool:
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder below the checkpoint root for one run of a job."""
    path = f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"
    if path.startswith("/") or path.startswith("file:"):
        os.makedirs(path.replace("file:", ""), exist_ok=True)
    return path


# Settings of a session that make its streaming jobs keep running and resume.
STREAM_FOLDER, STREAM_EVERY = "voltaic.streams.folder", "voltaic.streams.every"


def stream_dir(spark: SparkSession, job: str) -> str:
    """The folder that holds a streaming job's checkpoint, state and outputs.

    With the setting ``voltaic.streams.folder`` it is that job's folder below it, the same in
    every run, so the job goes on where it stopped.  Otherwise each run gets a new one.
    """
    root = spark.conf.get(STREAM_FOLDER, None)
    return f"{root.rstrip('/')}/{job}" if root else work_dir(spark, job)


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers (pandas UDFs, stateful streams).

    A zip of the package is added to the job once per Spark application, the same as
    passing it with ``--py-files``; clusters that install the package are unaffected.
    """
    try:
        context = spark.sparkContext
    except Exception:  # a remote (Connect) session ships code by its own means
        return
    app = context.applicationId
    if app in _SHIPPED:
        return
    import zipfile

    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    out = os.path.join(tempfile.mkdtemp(prefix="voltaic-py-"), "voltaic.zip")
    with zipfile.ZipFile(out, "w") as zf:
        for root, _dirs, files in os.walk(pkg_dir):
            for f in files:
                if f.endswith(".py"):
                    full = os.path.join(root, f)
                    zf.write(full, os.path.relpath(full, os.path.dirname(pkg_dir)))
    context.addPyFile(out)
    _SHIPPED.add(app)
