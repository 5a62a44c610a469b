"""Session settings and shared storage locations."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import SparkSession

# Settings every job relies on: UTC wall-clock semantics for timestamp_ntz
# parsing, adaptive execution for skew and partition sizing.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
}


def build_session(master: str | None = None, app_name: str = "tillroll", **conf: str) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs assume."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def ensure_utc(spark: SparkSession) -> None:
    """Invoice times are zone-less; parse and bucket them on a UTC session clock."""
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def shared_root(spark: SparkSession) -> str:
    """The cluster-wide folder for stored tables and lineage cuts.

    It is ``spark.checkpoint.dir``.  Only a session without a cluster may leave
    that unset; a folder inside ``spark.sql.warehouse.dir`` is then used.
    """
    root = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        root = f"{warehouse.rstrip('/')}/_tillroll_shared"
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root


def code_digest() -> str:
    """Digest of this library's source, so stored results of older code are never reused."""
    package = os.path.dirname(os.path.abspath(__file__))
    h = hashlib.sha256()
    for folder, _, files in sorted(os.walk(package)):
        for name in sorted(files):
            if name.endswith(".py"):
                with open(os.path.join(folder, name), "rb") as fh:
                    h.update(name.encode("utf-8"))
                    h.update(fh.read())
    return h.hexdigest()[:16]


def job_root(spark: SparkSession, job: str, source: str) -> str:
    """A stable folder for one job over one input, so a rerun replaces its tables."""
    digest = hashlib.sha1(source.rstrip("/").encode("utf-8")).hexdigest()[:12]
    return os.path.join(shared_root(spark), "tillroll", job, digest)
