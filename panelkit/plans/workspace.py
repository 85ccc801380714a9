"""Shared locations for job outputs, checkpoints and models.

Everything a job writes goes below the session's ``spark.checkpoint.dir``, a folder the whole cluster
shares. Where the setting is absent, a local session takes a fresh temporary folder and sets it as the
checkpoint directory; on a cluster that folder would be private to one machine, so the job fails instead.
"""

from __future__ import annotations

import hashlib
import hmac
import tempfile

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder; a local session without one gets a new temporary folder."""
    base = spark.conf.get(CHECKPOINT_CONF, None) or spark.sparkContext.getCheckpointDir()
    if not base:
        if not spark.sparkContext.master.startswith("local") or spark.sparkContext.master.startswith("local-cluster"):
            raise ValueError(f"set {CHECKPOINT_CONF} to a folder that the whole cluster shares")
        base = tempfile.mkdtemp(prefix="panelkit-")
        spark.conf.set(CHECKPOINT_CONF, base)
        spark.sparkContext.setCheckpointDir(base)
    elif spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(base)
    return base.rstrip("/")


def job_dir(spark: SparkSession, job: str, *params: object) -> str:
    """A stable folder for ``job`` and its parameters below the shared folder.

    The folder name carries a digest of the parameters, so a rerun with the same inputs finds its own
    earlier output and checkpoints, and a run with other inputs never mixes with it.
    """
    digest = hashlib.sha256("\x1f".join(map(str, params)).encode("utf-8")).hexdigest()[:16]
    return f"{shared_dir(spark)}/panelkit/{job}/{digest}"


def secret_tag(secret: str) -> str:
    """A one-way tag of the key for folder names, so outputs under different keys never mix."""
    return hmac.new(secret.encode("utf-8"), b"panelkit-folder-tag", hashlib.blake2b).hexdigest()[:16]
