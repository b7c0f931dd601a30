"""Where jobs keep the tables, checkpoints and staging copies they write.

Jobs write under the shared folder the cluster names in
``spark.checkpoint.dir``, never under a machine-local temporary folder, so that
any executor and a restarted driver see the same files. Each run takes a fresh
sub-folder, so concurrent runs never touch each other's files.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import count

from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``, else one in the warehouse folder.

    The warehouse (``spark.sql.warehouse.dir``) is shared by the cluster as well,
    so every session, local or not, takes the same way.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/_runs"
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make sure ``DataFrame.checkpoint()`` has a reliable (shared) folder to write to."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(shared_root(spark))


def new_run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared root."""
    return f"{shared_root(spark)}/{job}-{uuid.uuid4().hex[:12]}"


def new_name(prefix: str) -> str:
    """A fresh catalog name (database or view) for one run."""
    return f"{prefix}_{uuid.uuid4().hex[:10]}"


def owner_only_folder(spark: SparkSession, path: str) -> str:
    """Create a folder that only its owner can enter, so nothing written inside is ever open to others."""
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    folder = hadoop.Path(path)
    fs = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    hadoop.FileSystem.mkdirs(fs, folder, hadoop.permission.FsPermission.createImmutable(0o700))
    return path


def restrict_to_owner(spark: SparkSession, path: str) -> None:
    """Make a folder this job wrote readable by its owner only (rwx------ on folders, rw------- on files)."""
    jvm = spark.sparkContext._jvm
    hadoop = jvm.org.apache.hadoop
    root = hadoop.fs.Path(path)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    folder_mode = hadoop.fs.permission.FsPermission.createImmutable(0o700)
    file_mode = hadoop.fs.permission.FsPermission.createImmutable(0o600)
    fs.setPermission(root, folder_mode)
    files = fs.listFiles(root, True)
    while files.hasNext():
        fs.setPermission(files.next().getPath(), file_mode)


def stored(table: DataFrame, job: str) -> DataFrame:
    """Write a table once to a fresh run folder and return a reader of it.

    Cuts the lineage: later steps read the files instead of computing the table
    again, and the files outlive any executor.
    """
    spark = table.sparkSession
    folder = new_run_folder(spark, job)
    table.write.parquet(folder)
    return spark.read.schema(table.schema).parquet(folder)


def subfolders(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders and files in a folder; none if it doesn't exist."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    names = [f.getPath().getName() for f in fs.listStatus(folder)] if fs.exists(folder) else []
    return [n for n in names if not n.startswith(("_", "."))]


def delete_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that the calling job made in this run."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


@contextmanager
def passing_tables(spark: SparkSession, job: str) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """A function that stores a table and reads it back, for tables that only one job needs.

    Their folder, which only its owner can enter, is deleted when the job ends, failed or not,
    so no copy of personal data outlives it.
    """
    folder, number = owner_only_folder(spark, new_run_folder(spark, job)), count()

    def keep(table: DataFrame) -> DataFrame:
        path = f"{folder}/{next(number)}"
        table.write.parquet(path)
        return spark.read.schema(table.schema).parquet(path)

    try:
        yield keep
    finally:
        delete_folder(spark, folder)
