"""What a stream remembers between micro-batches, in one folder per day (or hour).

A micro-batch reads only the groups it touches, in their latest version, and writes
them anew, so its cost doesn't grow with the age of the stream and no row is ever too
late. Versions bear the number of the batch that wrote them. A repeated batch reads
the version before its own and replaces what its first try wrote.
"""

from __future__ import annotations

from collections import defaultdict
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql import types as T

from takeover_watch.workspace import delete_folder, subfolders

#: Folder name of the group whose value is NULL or empty.
NO_GROUP = "none"


class GroupedState:
    """Rows with a fixed schema, kept by the text value of ``group``."""

    def __init__(self, path: str, schema: str) -> None:
        self.path = path
        self.schema = T.StructType.fromDDL(schema)
        self._written: dict[str, list[int]] = defaultdict(list)

    def _versions(self, spark: SparkSession, groups: set[str]) -> dict[str, list[int]]:
        """Stored versions by folder of each of these groups; special characters of a name are stored as %XX."""
        return {f"{self.path}/{name}": [int(v.removeprefix("batch=")) for v in subfolders(spark, f"{self.path}/{name}")]
                for name in subfolders(spark, self.path) if unquote(name.removeprefix("group=")) in groups}

    def before(self, spark: SparkSession, batch_id: int, groups: set[str]) -> DataFrame:
        """The rows of these groups as batches before ``batch_id`` left them."""
        latest = {folder: max((v for v in versions if v < batch_id), default=None)
                  for folder, versions in self._versions(spark, groups).items()}
        paths = [f"{folder}/batch={v}" for folder, v in latest.items() if v is not None]
        return spark.read.schema(self.schema).parquet(*paths) if paths else spark.createDataFrame([], self.schema)

    def current(self, spark: SparkSession) -> DataFrame:
        """The latest rows of all groups."""
        groups = {unquote(name.removeprefix("group=")) for name in subfolders(spark, self.path)}
        return self.before(spark, 2 ** 62, groups)

    def replace(self, rows: DataFrame, batch_id: int, group: Column, groups: set[str]) -> DataFrame:
        """Write these whole groups as the version of ``batch_id`` and return them as stored.

        Older versions that this run wrote and no repeated batch can need are deleted.
        """
        spark = rows.sparkSession
        (rows.withColumns({"group": group_name(group), "batch": F.lit(batch_id)}).hint("rebalance", "group")
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("group", "batch").parquet(self.path))
        for folder in self._versions(spark, groups):
            mine = self._written[folder]
            if batch_id not in mine:
                mine.append(batch_id)
            while len(mine) > 2:
                delete_folder(spark, f"{folder}/batch={mine.pop(0)}")
        return self.before(spark, batch_id + 1, groups)


def group_name(value: Column) -> Column:
    """The folder value of a group: its text, or a fixed word for NULL and empty text."""
    return F.when(value != "", value).otherwise(NO_GROUP)
