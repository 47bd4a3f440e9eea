"""Session settings and the shared work folder.

Jobs that cut lineage or publish tables write under the folder that the
cluster names in ``spark.checkpoint.dir``. It is read from the session; only a
local session without one gets a fresh folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs rely on: UTC wall-clock timestamps and adaptive execution,
# which coalesces small shuffle partitions and splits skewed join partitions.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "sanaflow", extra: dict | None = None,
                  driver_memory: str = "16g") -> SparkSession:
    """A session with the recommended settings (local runs hold all work in the driver)."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    if master.startswith("local"):
        conf["spark.driver.memory"] = driver_memory
    conf.update(extra or {})
    for k, v in conf.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """Shared folder for checkpoints and published tables.

    Uses ``spark.checkpoint.dir`` (or the context's checkpoint folder). A local
    session without one gets a fresh folder; a cluster session must name one.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        root = tempfile.mkdtemp(prefix="sanaflow-")
        sc.setCheckpointDir(root)
        return sc.getCheckpointDir() or root
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root


def work_dir(spark: SparkSession, job: str, run_id: str | None = None) -> str:
    """A folder for one run of ``job`` under the shared checkpoint root."""
    root = checkpoint_root(spark)
    run_id = run_id or uuid.uuid4().hex[:12]
    return _join(root, "sanaflow", job, run_id)


def store_dir(spark: SparkSession, name: str) -> str:
    """A long-lived folder (model registry, snapshots) under the shared root."""
    return _join(checkpoint_root(spark), "sanaflow", "store", name)


def _join(*parts: str) -> str:
    head, *rest = parts
    head = head.rstrip("/")
    return "/".join([head] + [p.strip("/") for p in rest])


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and restart its plan.

    Reliable checkpoints survive executor loss, unlike cached blocks.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
