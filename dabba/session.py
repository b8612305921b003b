"""Spark session settings and the shared work folder.

Jobs that store tables (the ledger, report folders, cleaned copies, models,
streaming checkpoints) write under the folder the cluster names in
``spark.checkpoint.dir``.  Only a local-mode session without that setting gets
a fresh temporary folder of its own.
"""

from __future__ import annotations

import hashlib
import math
import pathlib
import tempfile
from functools import lru_cache

from pyspark.sql import SparkSession

# Settings every job relies on: adaptive execution re-plans joins from runtime
# sizes and splits skewed partitions; ANSI mode keeps arithmetic exact.  The
# streaming jobs keep exact per-key state (every session, every order), so the
# state store is RocksDB, which keeps it on executor disk instead of the heap.
RECOMMENDED_CONF: dict[str, str] = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def local_session(cores: int | str = "*", shuffle_partitions: int = 8, app: str = "dabba") -> SparkSession:
    """A local session with the recommended settings (for tests and single-machine runs)."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.driver.memory", "8g")
        .config("spark.sql.session.timeZone", "UTC")
    )
    for k, v in RECOMMENDED_CONF.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def work_root(spark: SparkSession) -> str:
    """The shared folder for stored tables: ``spark.checkpoint.dir``.

    That setting is fixed once a session runs.  A local-mode session without it
    gets a new temporary folder, remembered under ``dabba.work.dir`` and used
    for checkpoints too.  On a cluster the setting is required.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.conf.get("dabba.work.dir", None)
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local") or master.startswith("local-cluster"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    root = tempfile.mkdtemp(prefix="dabba-")
    spark.conf.set("dabba.work.dir", root)
    spark.sparkContext.setCheckpointDir(root)
    return root


@lru_cache(maxsize=1)
def code_version() -> str:
    """A short hash of this library's source, so stored progress is only resumed by the same code."""
    digest = hashlib.sha1()
    root = pathlib.Path(__file__).resolve().parent
    for path in sorted(root.rglob("*.py")):
        digest.update(str(path.relative_to(root)).encode())
        digest.update(path.read_bytes())
    return digest.hexdigest()[:10]


def work_dir(spark: SparkSession, job: str, *inputs: str) -> str:
    """A stable folder for ``job`` over the given inputs and this code, so a rerun finds its earlier progress."""
    key = hashlib.sha1("\x00".join((code_version(), *inputs)).encode()).hexdigest()[:12]
    return f"{work_root(spark)}/dabba/{job}/{key}"


def state_dir(spark: SparkSession, job: str, *inputs: str) -> str:
    """A folder for state that outlives code changes: stream checkpoints and incrementally kept tables."""
    return f"{work_root(spark)}/dabba/state/{job}/{hashlib.sha1(chr(0).join(inputs).encode()).hexdigest()[:12]}"


def size_shuffle_partitions(spark: SparkSession, folder: str, bytes_per_partition: int = 1 << 30,
                            most_per_core: int = 20) -> int:
    """Set ``spark.sql.shuffle.partitions`` from the size of the tables in ``folder`` and return it.

    One partition per ``bytes_per_partition`` of stored (compressed) input: the
    jobs project and pre-aggregate before every shuffle, so a shuffle carries
    far less than its input and a partition of this size fits an executor's
    memory.  At least two partitions per core keep every core busy, and at most
    ``most_per_core`` per core bounds the map-output bookkeeping of a very large
    input.  Adaptive execution then coalesces small partitions and splits
    skewed ones at run time.
    """
    from dabba.sources import storage
    from dabba.sources.tables import TABLE_NAMES, table_path

    cores = max(spark.sparkContext.defaultParallelism, 1)
    stored = sum(storage.total_bytes(spark, table_path(folder, name)) for name in TABLE_NAMES)
    wanted = math.ceil(stored / bytes_per_partition)
    partitions = min(max(wanted, 2 * cores), most_per_core * cores)
    spark.conf.set("spark.sql.shuffle.partitions", str(partitions))
    return partitions
