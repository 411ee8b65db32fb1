"""Session settings and the shared work folder."""

from __future__ import annotations

import os
import re
import tempfile
import uuid
from functools import lru_cache

from pyspark.sql import SparkSession

# Settings the stages are tuned for: adaptive execution re-plans joins and
# shuffle widths from measured sizes, splits skewed partitions and keeps
# timestamps independent of the machine's zone.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}


def build_session(master: str = "local[*]", app_name: str = "panelkit", shuffle_partitions: int = 8,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """A session with the recommended settings; for local runs and tests."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(RECOMMENDED_CONF)
    conf.update({"spark.sql.shuffle.partitions": str(shuffle_partitions), "spark.ui.enabled": "false",
                 "spark.ui.showConsoleProgress": "false"})
    conf.update(extra or {})
    for k, v in conf.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


@lru_cache(maxsize=1)
def _local_folder() -> str:
    return tempfile.mkdtemp(prefix="panelkit-")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs that store state or cut lineage write below it. Where it is unset, a local
    session gets a scratch folder; on a cluster it must be set, because no other
    machine would see such a folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root
    if re.fullmatch(r"local(\[.*\])?", spark.conf.get("spark.master")):
        return _local_folder()
    raise RuntimeError("spark.checkpoint.dir is not set; name a shared folder for job state")


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder path under the checkpoint root for one run of one job."""
    return os.path.join(checkpoint_root(spark), "panelkit", f"{purpose}-{uuid.uuid4().hex[:12]}")
