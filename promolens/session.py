"""Session helpers: sensible defaults and a shared folder for lineage cuts."""

from __future__ import annotations

import math
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs rely on. AQE re-plans joins and shuffle sizes at run time and
# splits skewed join partitions (one shared in-store account holds a large slice
# of the event log). UTC keeps hour arithmetic on timestamps stable.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Streams remember every event_id; this store keeps such state on disk, not in the heap.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str = "local[*]", app_name: str = "promolens",
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings and no web UI."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf["spark.ui.enabled"] = "false"
    conf["spark.driver.memory"] = "12g"
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for lineage cuts and job outputs.

    Read from ``spark.checkpoint.dir``. Only when the session has none (a local
    test session) a fresh folder is created and registered as the checkpoint dir.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        path = tempfile.mkdtemp(prefix="promolens-ckpt-")
        spark.conf.set("spark.checkpoint.dir", path)
        spark.sparkContext.setCheckpointDir(path)
    elif not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A new, unique folder under the shared dir for one run of a job."""
    return f"{shared_dir(spark)}/promolens/{job}/{uuid.uuid4().hex}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` reliably in the shared checkpoint folder.

    Used before iterative work (model fitting, repeated scans) so a lost
    executor recomputes from the checkpoint, not from the raw inputs.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def spread(df: DataFrame, key: str, rows: int = 50_000, parts: int = 16) -> DataFrame:
    """``df`` materialised in parts of about ``rows`` rows, dealt by ``key``, and in no fewer than ``parts``.

    For work that takes long for each row, or makes rows much wider: parts made by size alone
    leave a table of narrow rows to a single task, or give one task too much to hold.
    """
    stored = cut_lineage(df)
    return cut_lineage(stored.repartition(max(parts, math.ceil(stored.count() / rows)), key))
