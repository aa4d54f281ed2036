"""Session helpers: table loading and the shared work folder."""

from __future__ import annotations

import os
import tempfile
import uuid
import zipfile

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, data_dir: str, name: str, row_id: bool = False) -> DataFrame:
    """Read the Parquet table ``name`` from ``data_dir``.

    With ``row_id`` the frame gains ``_row_id``, a hash of each row's own values.
    It does not depend on how the table is stored or partitioned, so seeded splits
    that use it are repeatable. Identical rows share it and are interchangeable.
    """
    df = spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")
    if row_id:
        from pyspark.sql import functions as F

        df = df.withColumn("_row_id", F.xxhash64(*df.columns))
    return df


def content_mark(df: DataFrame) -> tuple:
    """Row count and sum of row hashes: the same for the same rows, however they are stored."""
    from pyspark.sql import functions as F

    return tuple(df.agg(F.count(F.lit(1)), F.sum(F.xxhash64(*df.columns).cast("decimal(20,0)"))).first())


def work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder for one job's written tables, under ``spark.checkpoint.dir``.

    The checkpoint folder is the cluster's shared storage for cut lineage. When a
    session has none, the warehouse folder's ``_checkpoints`` is used and set.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        base = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_checkpoints"
        spark.sparkContext.setCheckpointDir(base)
    return f"{base.rstrip('/')}/tessera/{purpose}-{uuid.uuid4().hex}"


_SHIPPED: set = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by the session's Python workers, once per application.

    Spark serves the zipped source to the executors itself, so this works whatever
    storage the tables and the work folder are in.
    """
    app = spark.sparkContext.applicationId
    if app in _SHIPPED:
        return
    root = os.path.dirname(os.path.abspath(__file__))
    archive = os.path.join(tempfile.mkdtemp(prefix="tessera-"), "tessera.zip")
    with zipfile.ZipFile(archive, "w") as zf:
        for folder, _, names in os.walk(root):
            for name in names:
                if name.endswith((".py", ".sql")):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.join("tessera", os.path.relpath(full, root)))
    spark.sparkContext.addPyFile(archive)
    _SHIPPED.add(app)


def read_wide_arrays(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet table whose rows hold very large arrays (such as 150,528-value images).

    The vectorized reader fills 4,096-row column batches, which for such rows
    means gigabytes per batch; nested columns are switched to the row reader,
    which streams one row at a time. The setting stays on the session.
    """
    spark.conf.set("spark.sql.parquet.enableNestedColumnVectorizedReader", "false")
    return spark.read.parquet(path)
