"""Session settings for the jobs, and the shared folder for lineage cuts.

The caller owns the `SparkSession`; `create_session` is a convenience for the
command-line job and local runs. The settings that matter at scale are the
adaptive ones: AQE re-plans joins from runtime sizes, coalesces small shuffle
partitions and splits skewed join partitions.
"""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

RECOMMENDED_CONF: dict[str, str] = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.filterPushdown": "true",
    # Top-k queries keep their limit before the shuffle for k up to this value.
    "spark.sql.optimizer.windowGroupLimitThreshold": "100000",
    "spark.ui.enabled": "false",
}


def create_session(
    app_name: str = "reelstat",
    master: str | None = None,
    shuffle_partitions: int | None = None,
    extra_conf: dict[str, str] | None = None,
) -> SparkSession:
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(RECOMMENDED_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder that the cluster names in `spark.checkpoint.dir`.

    Jobs that cut lineage or keep intermediate tables write below it, never to
    a machine-local temporary folder. A local-mode session without the setting
    (a single machine, as in tests) gets a fresh folder of its own; on a
    cluster the setting is required.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        _set_context_dir(spark, configured)
        return configured
    current = spark.sparkContext._jsc.sc().getCheckpointDir()
    if current.isDefined():
        return current.get()
    if spark.sparkContext.master.startswith("local"):
        local_dir = tempfile.mkdtemp(prefix="reelstat-checkpoint-")
        spark.sparkContext.setCheckpointDir(local_dir)
        return local_dir
    raise RuntimeError(
        "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
    )


def _set_context_dir(spark: SparkSession, folder: str) -> None:
    if not spark.sparkContext._jsc.sc().getCheckpointDir().isDefined():
        spark.sparkContext.setCheckpointDir(folder)


def shuffle_partitions(spark: SparkSession) -> int:
    return max(1, int(spark.conf.get("spark.sql.shuffle.partitions", "200")))
