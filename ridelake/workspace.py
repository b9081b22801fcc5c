"""Where jobs put the tables, lake folders and checkpoints they create.

Every job run gets its own folder, so a run never touches what another run wrote.
The root is, in order of preference:

1. the session setting ``spark.ridelake.workRoot``;
2. the cluster's shared checkpoint folder, ``spark.checkpoint.dir``;
3. the session's warehouse folder, ``spark.sql.warehouse.dir``.

When the session has no checkpoint folder yet, one is set below the root, so
``DataFrame.checkpoint()`` can cut long lineages on shared storage.
"""

from __future__ import annotations

import datetime as _dt
import re
import uuid

from pyspark.sql import DataFrame, SparkSession

WORK_ROOT_CONF = "spark.ridelake.workRoot"


def _conf(spark: SparkSession, key: str) -> str | None:
    value = spark.conf.get(key, None)
    if value:
        return value
    value = spark.sparkContext.getConf().get(key, None)
    return value or None


def work_root(spark: SparkSession) -> str:
    """The shared folder under which job runs keep their outputs."""
    root = _conf(spark, WORK_ROOT_CONF)
    if root:
        return root.rstrip("/")
    checkpoint = _conf(spark, "spark.checkpoint.dir")
    if checkpoint:
        return checkpoint.rstrip("/") + "/ridelake"
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/ridelake"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, setting one under the work root if unset."""
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    folder = work_root(spark) + "/checkpoints"
    spark.sparkContext.setCheckpointDir(folder)
    return spark.sparkContext.getCheckpointDir()


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the shared checkpoint folder (reliable, survives executor loss)."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


class Workspace:
    """A fresh folder and catalog database for one run of one job."""

    def __init__(self, spark: SparkSession, root: str, database: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.database = database

    @classmethod
    def for_run(cls, spark: SparkSession, job: str) -> "Workspace":
        stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%d%H%M%S")
        run_id = f"{stamp}_{uuid.uuid4().hex[:10]}"
        safe_job = re.sub(r"[^0-9a-zA-Z_]", "_", job)
        root = f"{work_root(spark)}/runs/{safe_job}/{run_id}"
        database = f"rl_{safe_job}_{run_id}".lower()
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{root}/db'")
        ensure_checkpoint_dir(spark)
        return cls(spark, root, database)

    def path(self, *parts: str) -> str:
        return "/".join([self.root, *[p.strip("/") for p in parts]])

    def table(self, name: str) -> str:
        return f"`{self.database}`.`{name}`"
