"""Session settings and the shared folder that jobs write their layers to.

Jobs never write to a machine-local temporary folder: every table they
publish, and every checkpoint they cut lineage with, lies under the shared
folder the cluster names in ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC timestamps and adaptive execution
# (runtime coalescing of shuffle partitions and splitting of skewed join
# partitions).  Joins are broadcast only on sizes measured at run time by
# adaptive execution, never on a planner estimate from file sizes.
# Month-partition overwrites are chosen per write.
SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "10MB",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
}


def build_session(
    master: str | None = None,
    app_name: str = "ledgerlake",
    shuffle_partitions: int | None = None,
    checkpoint_dir: str | None = None,
    extra: dict[str, str] | None = None,
) -> SparkSession:
    """Build or reuse a session with the settings the jobs expect.

    ``master`` and ``shuffle_partitions`` are set only when given, so that a
    cluster's own settings hold.  ``checkpoint_dir`` is only applied when the session has none, as in tests
    and local runs; on a cluster the shared folder comes from its settings.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**SESSION_SETTINGS, **(extra or {})}.items():
        builder = builder.config(k, v)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    for k, v in SESSION_SETTINGS.items():
        if k.startswith("spark.sql."):
            spark.conf.set(k, v)
    if checkpoint_dir and shared_folder(spark, required=False) is None:
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark


def shared_folder(spark: SparkSession, required: bool = True) -> str | None:
    """The shared folder named by ``spark.checkpoint.dir`` (or set on the context).

    When ``required`` and the session names none, an error says so: a folder
    that only one machine sees would lose data on a cluster."""
    sc = spark.sparkContext
    folder = sc.getCheckpointDir()
    if not folder:
        folder = sc.getConf().get("spark.checkpoint.dir", None)
        if not folder and required:
            raise ValueError("set spark.checkpoint.dir to a folder that the whole cluster shares")
        if folder:
            sc.setCheckpointDir(folder)
            folder = sc.getCheckpointDir()
    return folder


def new_run_root(spark: SparkSession, name: str = "run") -> str:
    """A fresh folder under the shared folder for the tables of one run."""
    return f"{shared_folder(spark).rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"
