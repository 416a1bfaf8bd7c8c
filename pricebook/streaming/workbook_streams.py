"""Continuous loads: workbooks land as a stream and complete runs are applied.

Each landing record is one workbooks row plus ``run_files``, the number of
files its run holds, so the job can tell when a run is complete. Arrivals are
kept in a state folder keyed by micro-batch id (rewriting a batch after a
retry replaces it), and every applied run is listed in the table log with the
version it produced. A restart from the stream checkpoint therefore neither
drops nor repeats a file, and the result does not depend on how records are
split into micro-batches.

Runs are assessed alone, with the rules of the batch loads. The catalog and the
promotions are applied in batch_id order: when a run arrives after a later
run was applied, the table is rebuilt from the last version that precedes
it, so the final state equals the batch load whatever the arrival order.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pricebook import schemas as S
from pricebook.operators import catalog as C
from pricebook.operators import promotions as P
from pricebook.operators import sheets as SH
from pricebook.plans.loads import LoadInputs
from pricebook.plans.replay import history_with_parts
from pricebook.plans.versions import TableStore
from pricebook.session import stored
from pricebook.sources.tables import conform

LANDING_SCHEMA = T.StructType(S.WORKBOOKS_SCHEMA.fields + [T.StructField("run_files", T.IntegerType())])
#: Most id ranges by which a batch's sheet rows are found.
MOST_RANGES = 16


class _RunTracker:
    """Arrivals and applied runs of one continuous load, kept under ``state_dir``."""

    def __init__(self, spark: SparkSession, state_dir: str):
        self.spark = spark
        self.state_dir = state_dir.rstrip("/")
        self.store = TableStore(spark, f"{self.state_dir}/tables")
        self.arrivals_path = f"{self.state_dir}/arrivals"

    def record(self, batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{self.arrivals_path}/batch={batch_id}")

    def arrivals(self) -> DataFrame:
        return (self.spark.read.schema(LANDING_SCHEMA).option("basePath", self.arrivals_path)
                .parquet(f"{self.arrivals_path}/batch=*")
                .select(*LANDING_SCHEMA.fieldNames()).dropDuplicates(["workbook_id"]))

    def complete_runs(self, kind: str) -> list[int]:
        """batch_ids of runs of a kind whose files have all arrived."""
        a = self.arrivals()
        runs = (a.groupBy("batch_id").agg(F.count(F.lit(1)).alias("n"), F.max("run_files").alias("want"),
                                          F.max(F.when(F.col("kind") == kind, 1)).alias("has_kind"))
                .filter((F.col("n") >= F.col("want")) & F.col("has_kind").isNotNull())
                .select("batch_id").orderBy("batch_id").collect())
        return [r["batch_id"] for r in runs]

    def workbooks(self, runs: list[int]) -> DataFrame:
        return self.arrivals().filter(F.col("batch_id").isin(runs)).select(*S.WORKBOOKS_SCHEMA.fieldNames())


def id_ranges(ids: list[int], most: int = MOST_RANGES) -> list[tuple[int, int]]:
    """At most ``most`` ranges that hold all ids, cut where the ids lie furthest apart."""
    ids = sorted(set(ids))
    gaps = sorted(range(1, len(ids)), key=lambda i: ids[i - 1] - ids[i])[:most - 1]
    starts = [0, *sorted(gaps)] if ids else []
    return [(ids[a], ids[b - 1]) for a, b in zip(starts, [*starts[1:], len(ids)])]


def _rows_of(sheet_rows: DataFrame, workbooks: DataFrame) -> DataFrame:
    """The sheet rows of some workbooks, stored in parts of about equal size.

    The scan skips row groups outside a few id ranges: a run's price and
    promotion files may have ids far apart, with most other workbooks between
    them. The rows found may lie in one or two row groups, so they are
    dealt out anew; else one task would type most of them.
    """
    ids = [r["workbook_id"] for r in workbooks.filter("workbook_id IS NOT NULL").select("workbook_id").collect()]
    near = reduce(or_, [F.col("workbook_id").between(low, high) for low, high in id_ranges(ids)], F.lit(False))
    rows = sheet_rows.filter(near & F.col("workbook_id").isin(ids))
    return stored(rows.repartition("workbook_id", "row_num"), "sheet_rows")


def _start(spark: SparkSession, landing_dir: str, state_dir: str, handler, max_files: int) -> None:
    stream = (spark.readStream.schema(LANDING_SCHEMA).option("maxFilesPerTrigger", max_files)
              .parquet(landing_dir))
    query = (stream.writeStream.foreachBatch(handler)
             .option("checkpointLocation", f"{state_dir.rstrip('/')}/checkpoint")
             .trigger(availableNow=True).start())
    query.awaitTermination()


def stream_history(spark: SparkSession, landing_dir: str, sheet_rows: DataFrame, history: DataFrame,
                   state_dir: str, max_files: int = 1) -> DataFrame:
    """Append accepted price files of complete runs to the history as they land."""
    tracker = _RunTracker(spark, state_dir)

    def handle(batch: DataFrame, batch_id: int) -> None:
        tracker.record(batch, batch_id)
        done = {b for e in tracker.store.entries("price_history_part") for b in e["meta"].get("runs", [])}
        todo = [r for r in tracker.complete_runs(SH.PRICE) if r not in done]
        if not todo:
            return
        workbooks = tracker.workbooks(todo)
        inputs = LoadInputs(spark, workbooks, _rows_of(sheet_rows, workbooks))
        rows = inputs.price_rows().select(*[F.col(f"`{c}`") for c in S.HISTORY_COLUMNS])
        version = len(tracker.store.entries("price_history_part")) + 1
        if rows.limit(1).count():
            tracker.store.commit("price_history_part", rows, partition_by=["price_date"], version=version, runs=todo)
        else:
            tracker.store.publish("price_history_part", version, "", runs=todo)

    _start(spark, landing_dir, state_dir, handle, max_files)
    return history_with_parts(spark, history, tracker.store)


def _ordered_apply(tracker: _RunTracker, table: str, kind: str, base: DataFrame, types: dict, apply) -> None:
    """Apply complete runs not yet in ``table`` in batch_id order, rebuilding after a late run."""
    entries = tracker.store.entries(table)
    # An entry names the version it started from and the runs applied to that.
    held: dict[int | None, set[int]] = {None: set()}
    for e in entries:
        held[e["version"]] = held[e["meta"]["start"]] | set(e["meta"]["runs"])
    applied = held[entries[-1]["version"]] if entries else set()
    todo = [r for r in tracker.complete_runs(kind) if r not in applied]
    if not todo:
        return
    # Newest version that holds exactly the applied runs before the earliest new run.
    before = {b for b in applied if b < min(todo)}
    keep = next((e for e in reversed(entries) if held[e["version"]] == before), None)
    start = conform(tracker.spark.read.parquet(keep["path"]), types) if keep else base
    # Every applied run missing from the start version is applied again, in order.
    runs = sorted(set(todo) | (applied - before if keep else applied))
    result = apply(start, tracker.workbooks(runs))
    version = (entries[-1]["version"] + 1) if entries else 1
    tracker.store.commit(table, result, version=version, start=keep and keep["version"], runs=runs)


def stream_catalog(spark: SparkSession, landing_dir: str, sheet_rows: DataFrame, catalog: DataFrame,
                   state_dir: str, max_files: int = 1) -> DataFrame:
    """Upsert price runs into the catalog as they complete, in batch_id order."""
    tracker = _RunTracker(spark, state_dir)

    def apply(start: DataFrame, workbooks: DataFrame) -> DataFrame:
        return C.upsert_catalog(start, LoadInputs(spark, workbooks, _rows_of(sheet_rows, workbooks)).price_rows())

    def handle(batch: DataFrame, batch_id: int) -> None:
        tracker.record(batch, batch_id)
        _ordered_apply(tracker, "product_catalog", SH.PRICE, conform(catalog, S.CATALOG_TYPES),
                       S.CATALOG_TYPES, apply)

    _start(spark, landing_dir, state_dir, handle, max_files)
    latest = tracker.store.read("product_catalog")
    return conform(latest if latest is not None else catalog, S.CATALOG_TYPES)


def stream_promotions(spark: SparkSession, landing_dir: str, sheet_rows: DataFrame, promotions: DataFrame,
                      state_dir: str, max_files: int = 1) -> DataFrame:
    """Merge promotion runs file by file as they complete, in (batch_id, arg_pos) order."""
    tracker = _RunTracker(spark, state_dir)

    def apply(start: DataFrame, workbooks: DataFrame) -> DataFrame:
        rows = LoadInputs(spark, workbooks, _rows_of(sheet_rows, workbooks)).promo_rows()
        return P.upsert_promotions(start, rows)[0]

    def handle(batch: DataFrame, batch_id: int) -> None:
        tracker.record(batch, batch_id)
        _ordered_apply(tracker, "promotions", SH.PROMO, conform(promotions, S.PROMO_TYPES),
                       S.PROMO_TYPES, apply)

    _start(spark, landing_dir, state_dir, handle, max_files)
    latest = tracker.store.read("promotions")
    return conform(latest if latest is not None else promotions, S.PROMO_TYPES)
