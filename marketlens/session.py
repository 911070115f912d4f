"""Session helpers: a tuned local session and the shared checkpoint folder."""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

# Settings that the analyses are tuned for.  AQE re-plans joins from runtime sizes,
# coalesces small shuffle partitions and splits skewed ones.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

# Additional settings for large clusters, on top of RECOMMENDED_CONF.  Shuffles start with many
# partitions and AQE coalesces them to about the advisory size; scans split files at the same
# size; a skewed partition (one hot item, the main city, a heavy player) is split when it is
# several times larger than the median.  Broadcasts are left to Spark's size estimate, which
# only the fixed-size dimension tables stay under.
CLUSTER_CONF = {
    "spark.sql.shuffle.partitions": "8000",
    "spark.sql.adaptive.coalescePartitions.parallelismFirst": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "512m",
    "spark.sql.autoBroadcastJoinThreshold": "64m",
}


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "marketlens") -> SparkSession:
    """A local session with the recommended settings, for tests and small runs."""
    builder = SparkSession.builder.master(f"local[{cores}]").appName(app)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    builder = builder.config("spark.driver.memory", "8g")
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, set from ``spark.checkpoint.dir``.

    On a cluster the folder must be configured, since it has to be visible to every
    executor.  Only a local session without one gets a fresh temporary folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured and sc.master.startswith("local"):
        configured = tempfile.mkdtemp(prefix="marketlens-checkpoint-")
    if not configured:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
        )
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def materialize(df):
    """Cut the lineage of ``df`` by a reliable checkpoint into the shared folder.

    Used where a plan is consumed more than once and must give the same rows each
    time (partition ids, generated ids), and to avoid rescanning large inputs.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def output_dir(spark: SparkSession, name: str) -> str:
    """Folder for the tables a job writes: ``spark.marketlens.output.dir`` or the warehouse.

    Like the checkpoint folder it must be shared by every executor on a cluster.
    """
    conf = spark.conf
    root = conf.get("spark.marketlens.output.dir", None) or (
        conf.get("spark.sql.warehouse.dir").rstrip("/") + "/marketlens"
    )
    return f"{root.rstrip('/')}/{name}"
