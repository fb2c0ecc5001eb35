"""Session helpers: a tuned SparkSession and the shared work folder.

Jobs that must cut lineage or write intermediate tables use the folder named
by ``spark.checkpoint.dir``. On a cluster that setting must name a folder that
every executor shares; only a local session may go without it.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def build_session(master: str = "local[*]", app_name: str = "quarry",
                  shuffle_partitions: int = 8, **extra: str) -> SparkSession:
    """Return a SparkSession with adaptive execution and UTC time.

    ``shuffle_partitions`` should be sized to the cluster: on a large cluster
    pick it so that one shuffle partition holds 100-200 MB; adaptive
    execution then coalesces small partitions and splits skewed ones.
    """
    builder = (
        SparkSession.builder.master(master).appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    for key, value in extra.items():
        builder = builder.config(key.replace("__", "."), value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    Reads the context's checkpoint folder or ``spark.checkpoint.dir``. A local
    session with neither gets a fresh temporary folder. Any other session
    raises an error: a machine-local folder would lose the data of executors
    on other machines.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        if not is_local(sc.master):
            raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
        configured = tempfile.mkdtemp(prefix="quarry-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def is_local(master: str) -> bool:
    """Whether the session's tasks run inside the driver's own process."""
    return master == "local" or master.startswith("local[")


def run_dir(spark: SparkSession, job: str) -> str:
    """A new, unused folder under the shared folder for one run of ``job``."""
    return f"{shared_dir(spark).rstrip('/')}/runs/{job}/{uuid.uuid4().hex}"


def table_path(folder: str, name: str) -> str:
    """Path of table ``name`` stored as ``<folder>/<name>.parquet``."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one Parquet table of an input folder."""
    return spark.read.parquet(table_path(folder, name))


def checkpointed(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared folder and cut its lineage.

    Used where one result feeds several outputs (a written copy and the
    returned frame), so the work runs once and re-runs of lost tasks read
    the saved copy.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def partitions_for(spark: SparkSession, rows: int, each: int) -> int:
    """Partitions for ``rows`` rows with about ``each`` in one at most, and one per core at least."""
    return max(spark.sparkContext.defaultParallelism, rows // each + 1)


def saved(df: DataFrame, job: str) -> DataFrame:
    """``df`` written as Parquet to a new run folder and read back, so that later steps read only the columns they use."""
    path = run_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
