"""Where jobs write, and how a written table is replaced as a whole.

Jobs write plain Parquet under the shared folder named by ``spark.checkpoint.dir``.
Every write of a table is a folder of its own, and readers take the latest one that
Spark has marked as complete, so a table is never seen half-written and a run that
stopped is simply run again.  Nothing is deleted: old folders stay until an operator's
retention policy removes them.
"""

from __future__ import annotations

import hashlib
import time
import uuid

from pyspark.sql import DataFrame, SparkSession

from pricelens.session import workspace


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a job, unique per run."""
    stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime())
    return f"{workspace(spark)}/pricelens/{job}/{stamp}-{uuid.uuid4().hex[:8]}"


def place_of(spark: SparkSession, job: str, source: str) -> str:
    """The fixed folder of a job's tables for one source of data: every run writes there."""
    return f"{workspace(spark)}/pricelens/{job}/{hashlib.sha256(source.encode()).hexdigest()[:12]}"


def filesystem(spark: SparkSession, path: str):
    """(Hadoop FileSystem, Path) for a path, for listings."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def complete_writes(spark: SparkSession, table_dir: str) -> list[str]:
    """Names of the folders under ``table_dir`` that were written to their end, in order."""
    fs, table = filesystem(spark, table_dir)
    if not fs.exists(table):
        return []
    names = sorted(status.getPath().getName() for status in fs.listStatus(table))
    return [name for name in names if fs.exists(filesystem(spark, f"{table_dir}/{name}/_SUCCESS")[1])]


def publish(df: DataFrame, table_dir: str) -> str:
    """Write ``df`` as the table at ``table_dir``; it replaces what was there once it is complete."""
    path = f"{table_dir}/written-{time.time_ns():020d}"
    df.write.parquet(path)
    return path


def is_published(spark: SparkSession, table_dir: str) -> bool:
    return bool(complete_writes(spark, table_dir))


def read_current(spark: SparkSession, table_dir: str) -> DataFrame:
    names = complete_writes(spark, table_dir)
    if not names:
        raise FileNotFoundError(f"nothing published under {table_dir}")
    return spark.read.parquet(f"{table_dir}/{names[-1]}")
