"""Session-level helpers: where jobs keep their zones and checkpoints."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

ROOT_CONF = "spark.lendscore.root"


def _checkpoint_dir(spark: SparkSession) -> str | None:
    value = spark.conf.get("spark.checkpoint.dir", None)
    if value:
        return value
    try:
        return spark.sparkContext.getCheckpointDir()
    except Exception:
        return None


def shared_root(spark: SparkSession) -> str:
    """The shared folder that jobs write their zones under.

    ``spark.lendscore.root`` wins when set; otherwise the cluster's
    ``spark.checkpoint.dir`` is used.  Only a local-mode session without
    either gets a fresh folder of its own (a single machine has no shared
    storage to name); a cluster session without them is an error.
    """
    root = spark.conf.get(ROOT_CONF, None)
    if root:
        return root.rstrip("/")
    ckpt = _checkpoint_dir(spark)
    if ckpt:
        return ckpt.rstrip("/") + "/lendscore"
    master = spark.conf.get("spark.master", "")
    if master.startswith("local"):
        local = tempfile.mkdtemp(prefix="lendscore-")
        spark.sparkContext.setCheckpointDir(local + "/checkpoints")
        return local
    raise ValueError(
        "set spark.checkpoint.dir (or spark.lendscore.root) to a shared folder"
    )


def work_path(spark: SparkSession, *parts: str) -> str:
    """A path under the shared root, e.g. ``work_path(spark, 'zones', 'raw')``."""
    return "/".join([shared_root(spark), *parts])


def fresh_path(spark: SparkSession, *parts: str) -> str:
    """A new, unused path under the shared root, for one run's scratch output."""
    return work_path(spark, *parts, uuid.uuid4().hex)
