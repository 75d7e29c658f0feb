"""Session helpers: building a local session and locating the shared work folder.

Jobs that write tables, checkpoints or models put them under the folder the cluster names in
``spark.checkpoint.dir``. On a local master with no such setting (tests, laptops) a private
folder is created once per process; on a cluster the setting is required.
"""

from __future__ import annotations

import os
import tempfile
import threading

from pyspark.sql import SparkSession

_LOCAL_ROOT: dict[str, str] = {}
_LOCK = threading.Lock()

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    # Arrow batches to Python workers (the HTML parse) are capped by size as well as rows,
    # so a run of very large pages cannot blow up one worker's memory
    "spark.sql.execution.arrow.maxBytesPerBatch": str(64 * 1024 * 1024),
    # streaming state (running counts, de-duplication keys) kept in RocksDB on local disk
    # instead of executor heap
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "strata") -> SparkSession:
    """A local session with the settings the library is tested under."""
    builder = SparkSession.builder.master(f"local[{cores}]").appName(app)
    for k, v in DEFAULT_CONF.items():
        builder = builder.config(k, v)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    builder = builder.config("spark.driver.memory", "16g")
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def work_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint dir). When neither is set
    and the master is local, a private folder is made and registered as the checkpoint dir.
    """
    conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    if conf_dir:
        _ensure_checkpoint_dir(spark, conf_dir)
        return conf_dir.rstrip("/")
    jsc = spark.sparkContext._jsc
    if spark.sparkContext.applicationId in _LOCAL_ROOT:
        return _LOCAL_ROOT[spark.sparkContext.applicationId]
    current = jsc.sc().getCheckpointDir()
    if current.isDefined():  # Spark adds a folder of its own for every application
        return str(current.get()).rstrip("/").rpartition("/")[0]
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
        )
    with _LOCK:
        key = spark.sparkContext.applicationId
        if key not in _LOCAL_ROOT:
            _LOCAL_ROOT[key] = tempfile.mkdtemp(prefix="strata-work-")
        root = _LOCAL_ROOT[key]
    spark.sparkContext.setCheckpointDir(os.path.join(root, "checkpoints"))
    return root


def _ensure_checkpoint_dir(spark: SparkSession, path: str) -> None:
    jsc = spark.sparkContext._jsc
    if not jsc.sc().getCheckpointDir().isDefined():
        spark.sparkContext.setCheckpointDir(path.rstrip("/") + "/checkpoints")


def job_dir(spark: SparkSession, *parts: str) -> str:
    """A stable folder for one job's outputs under the work root."""
    return "/".join([work_root(spark), "strata", *parts])


def input_key(*inputs: str) -> str:
    """A short stable name for a set of input locations, so stored tables built from
    different inputs never share a folder."""
    import hashlib

    digest = hashlib.sha1("\n".join(inputs).encode("utf-8")).hexdigest()
    return digest[:12]


def ship_by_value(module_name: str) -> None:
    """Have the functions of ``module_name`` pickled by value when sent to Python workers,
    so executors run them without this package being installed where they run."""
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[module_name])
