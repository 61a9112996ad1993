"""Session-level helpers: shared scratch folders and tables that cut the lineage."""

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this setting must name storage every executor can reach; the
    library never invents a machine-local folder there.  Only a local-mode
    session without the setting gets a fresh temporary folder, which is then
    recorded in the session so later calls share it.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        spark.sparkContext.setCheckpointDir(root)
        return root.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; set it to a shared folder (for example "
            "on HDFS or an object store) before running jobs that cut lineage or keep state"
        )
    root = tempfile.mkdtemp(prefix="worklens-checkpoints-")
    spark.conf.set("spark.checkpoint.dir", root)
    spark.sparkContext.setCheckpointDir(root)
    return root


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unused folder path under the shared checkpoint root."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def checkpointed(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and cut its lineage."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df: DataFrame, name: str, group_rows: int | None = None) -> DataFrame:
    """Write ``df`` as a compressed Parquet table in the shared checkpoint folder
    and read it back: cuts the lineage, and survives the loss of any executor.

    A task holds a whole row group while it writes or reads one, of 100 rows at least.  For
    rows of megabytes each, ``group_rows`` sets how many rows a group has at most.
    """
    path = scratch_path(df.sparkSession, name)
    writer = df.write.option("compression", "zstd")
    if group_rows:
        writer = writer.option("parquet.block.row.count.limit", group_rows)
    writer.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def ship_by_value(module) -> None:
    """Send the Python code of ``module`` with each task that uses it, so the
    executors need not have this package installed."""
    from pyspark import cloudpickle
    cloudpickle.register_pickle_by_value(module)
