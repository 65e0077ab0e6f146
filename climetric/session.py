"""Session settings and the shared working folder.

Jobs that write intermediate or published data put it under the folder the
cluster names in ``spark.checkpoint.dir``, which every executor can reach.
"""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs are tuned for: adaptive execution (runtime coalescing, skew
# splitting and broadcast switching), UTC session time and Arrow transfer.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[*]", app: str = "climetric", shuffle_partitions: int = 8,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """A session with the recommended settings; on a cluster pass the cluster master."""
    builder = SparkSession.builder.master(master).appName(app)
    conf = dict(RECOMMENDED_CONF, **{"spark.sql.shuffle.partitions": str(shuffle_partitions)})
    conf.update(extra or {})
    for k, v in conf.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The checkpoint folder of this application, shared by the driver and all executors."""
    found = spark.sparkContext.getCheckpointDir()
    if not found:
        configured = spark.conf.get("spark.checkpoint.dir", None)
        if not configured:
            raise RuntimeError("spark.checkpoint.dir is not set; point it at a folder every executor can reach")
        spark.sparkContext.setCheckpointDir(configured)
        found = spark.sparkContext.getCheckpointDir()
    return found.rstrip("/")


def run_id() -> str:
    """A sortable, unique name for one run of a job (UTC time plus a random suffix)."""
    return datetime.now(timezone.utc).strftime("%Y%m%d%H%M%S%f") + "-" + uuid.uuid4().hex[:8]


def job_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` inside the shared folder."""
    return f"{shared_dir(spark)}/{job}/{run_id()}"


def stored(df: DataFrame, job: str) -> DataFrame:
    """``df`` written once to the shared folder and read back, for jobs that go over it several times."""
    path = f"{job_dir(df.sparkSession, job)}/rows"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
