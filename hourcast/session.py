"""Session settings the jobs rely on, and a reliable place for intermediate tables."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

UTC = "UTC"


def use_utc(spark: SparkSession) -> None:
    """Run timestamp expressions in UTC.

    Hour buckets, ISO weeks and text formats of instants are all defined in UTC;
    wall-clock conversions name their zone explicitly.
    """
    spark.conf.set("spark.sql.session.timeZone", UTC)


def read_small_parts(spark: SparkSession) -> None:
    """Let a task read 16 MB of a table's files at most.

    Export rows grow about fifteenfold when they are read, and the task that sends them on
    can hold all rows of its part in memory until it spills.
    """
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16m")


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and intermediate tables.

    Uses ``spark.checkpoint.dir`` when the session names one.  Otherwise falls back to
    a folder under the session's warehouse directory and registers it as the
    checkpoint directory, so that ``DataFrame.checkpoint`` works too.
    """
    conf = spark.sparkContext.getConf()
    root = conf.get("spark.checkpoint.dir", None) or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        if warehouse.startswith(("file:", "/")) and not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        root = warehouse.rstrip("/") + "/_hourcast_checkpoints"
        spark.sparkContext.setCheckpointDir(root)
    elif spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared folder."""
    return f"{shared_dir(spark)}/hourcast/{job}/{uuid.uuid4().hex}"


def materialize(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet to ``path`` and read it back.

    Cuts the lineage of a table that several later stages read, and keeps it safe from
    lost executors: the read-back table lives in shared storage, not in executor memory.
    """
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make ``hourcast`` importable in Python workers (once per application).

    Pandas UDFs refer to functions of this package; executors receive it as a zip via
    ``addPyFile``, as with ``--py-files``.
    """
    import os
    import tempfile
    import zipfile

    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED:
        return
    root = os.path.dirname(os.path.abspath(__file__))
    folder = tempfile.mkdtemp(prefix="hourcast-pkg-")
    path = os.path.join(folder, "hourcast.zip")
    with zipfile.ZipFile(path, "w") as z:
        for base, _, files in os.walk(root):
            for f in files:
                if f.endswith(".py") or f.endswith(".sql"):
                    full = os.path.join(base, f)
                    z.write(full, os.path.join("hourcast", os.path.relpath(full, root)))
    sc.addPyFile(path)
    _SHIPPED.add(app)
