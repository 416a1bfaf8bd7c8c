"""Table versions under one root folder, published through an append-only log.

Every write goes to a new folder, so readers of the previous version are
never disturbed and a target is never overwritten while it is read. A
version becomes visible only when its entry is appended to the log, which
happens after Spark has committed all of its files; a job that stops midway
leaves an unlisted folder that readers ignore.
"""

from __future__ import annotations

import json
import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

LOG_SCHEMA = T.StructType([
    T.StructField("table", T.StringType()),
    T.StructField("version", T.LongType()),
    T.StructField("path", T.StringType()),
    T.StructField("committed_at", T.TimestampType()),
    T.StructField("meta", T.StringType()),
])


class TableStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.log_path = f"{self.root}/_log"
        self._entries: list[dict] | None = None

    def folder(self, table: str) -> str:
        """Where the versions of a table lie, each in a folder of its own."""
        return f"{self.root}/{table}"

    def log(self) -> DataFrame:
        try:
            return self.spark.read.schema(LOG_SCHEMA).parquet(self.log_path)
        except Exception as exc:
            if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
                return self.spark.createDataFrame([], LOG_SCHEMA)
            raise

    def entries(self, table: str) -> list[dict]:
        """Committed versions of a table, oldest first.

        The log (a few rows per version) is read once per store object and
        then kept up to date by this object's own commits.
        """
        if self._entries is None:
            rows = self.log().collect()
            self._entries = [{**r.asDict(), "meta": json.loads(r["meta"] or "{}")} for r in rows]
        return sorted((e for e in self._entries if e["table"] == table), key=lambda e: e["version"])

    def latest(self, table: str) -> dict | None:
        entries = self.entries(table)
        return entries[-1] if entries else None

    def commit(self, table: str, df: DataFrame, partition_by: list[str] | None = None,
               version: int | None = None, **meta) -> str:
        """Write df as the next version of table and publish it; return its path."""
        entry = self.write(table, df, partition_by, version, **meta)
        self.publish_all([entry])
        return entry["path"]

    def write(self, table: str, df: DataFrame, partition_by: list[str] | None = None,
              version: int | None = None, **meta) -> dict:
        """Write df as the next version of table; readers see it once its entry, the result, is published."""
        if version is None:
            last = self.latest(table)
            version = 1 if last is None else last["version"] + 1
        path = f"{self.folder(table)}/version={version:06d}-{uuid.uuid4().hex[:8]}"
        if partition_by:
            # Rebalance on the partition columns: few files per folder, and
            # adaptive execution splits a folder holding most of the rows.
            df = df.hint("rebalance", *partition_by)
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        return {"table": table, "version": version, "path": path, "meta": meta}

    def commit_states(self, table: str, df: DataFrame, states: list[dict]) -> None:
        """Write all states that a table went through at once and publish each as a version.

        Next to the table's columns, df has the first state that holds a row
        (``since``) and the first that no longer does (``until``, NULL if none),
        so a row is stored once however many states hold it. ``states`` has the
        log's notes on every version, oldest first, with its number ``state``.
        """
        first = self.write(table, df)
        self.publish_all([{**first, "version": first["version"] + i, "meta": meta} for i, meta in enumerate(states)])

    def publish(self, table: str, version: int, path: str, **meta) -> None:
        self.publish_all([{"table": table, "version": version, "path": path, "meta": meta}])

    def publish_all(self, entries: list[dict]) -> None:
        """Publish written versions of several tables together: readers see all of them or none."""
        at = datetime.now(timezone.utc).replace(tzinfo=None)
        rows = [(e["table"], e["version"], e["path"], at, json.dumps(e["meta"])) for e in entries]
        self.spark.createDataFrame(rows, LOG_SCHEMA).coalesce(1).write.mode("append").parquet(self.log_path)
        if self._entries is not None:
            self._entries += [{**e, "committed_at": at} for e in entries]

    def read(self, table: str, version: int | None = None) -> DataFrame | None:
        entries = self.entries(table)
        if version is not None:
            entries = [e for e in entries if e["version"] == version]
        if not entries:
            return None
        df, state = self.spark.read.parquet(entries[-1]["path"]), entries[-1]["meta"].get("state")
        if state is None:
            return df
        return df.filter((F.col("since") <= state) & (F.col("until").isNull() | (F.col("until") > state))).drop("since", "until")


def refuse_same_path(source: str, target: str) -> None:
    """Overwriting a Parquet path while reading it destroys the data."""
    if source.rstrip("/") == target.rstrip("/"):
        raise ValueError(f"target {target!r} is the source being read")
