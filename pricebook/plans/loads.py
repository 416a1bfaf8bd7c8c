"""The load jobs: price history, catalog, promotions and savings.

Every job assesses all runs first (which files apply), then merges the rows of
all accepted files in one pass, in load order (batch_id, arg_pos, row_num).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricebook import schemas as S
from pricebook.functions.ordering import totals_before
from pricebook.operators import acceptance as A
from pricebook.operators import catalog as C
from pricebook.operators import promotions as P
from pricebook.operators import sheets as SH
from pricebook.plans.guards import broadcast_if_small
from pricebook.plans.versions import TableStore
from pricebook.session import checkpoint_root, scratch_path, stored
from pricebook.sources.tables import Tables, conform, read_tables

ORDER_COLS = ["workbook_id", "batch_id", "arg_pos", "file_seq", "row_num"]
#: Typed rows in one stored file. A task that reads them takes whole files, of which each
#: counts as 4 MB at least (spark.sql.files.openCostInBytes), so about 30 files. What it has
#: to sort thus stays bounded however many rows there are and however well they compress.
ROWS_PER_FILE = 25_000


class LoadInputs:
    """Verdicts of all runs and the typed rows of accepted files.

    The sheet rows are typed once and stored. A pass over them judges the files:
    how many rows there are and whether a cell fails. Its verdicts (one row per
    file) are stored too. The loads then read the typed rows of accepted
    files, so no sheet cell is parsed again and no typed table is held in memory.

    ``withdrawn`` may be set to files (workbook_id) whose rows the loads leave
    out, while every file keeps the verdict that it has with them.
    """

    def __init__(self, spark: SparkSession, workbooks: DataFrame, sheet_rows: DataFrame,
                 province: str = S.PROVINCE):
        checkpoint_root(spark)
        self.spark = spark
        self.province = province
        # Stored, not cached: a cached table keeps every shuffle partition, however few files there are.
        manifest = stored(SH.file_manifest(workbooks, sheet_rows), "manifest")
        self.n_files = manifest.count()
        price = SH.type_price_rows(SH.price_projection(manifest, sheet_rows, manifest_rows=self.n_files))
        promo = SH.type_promo_rows(
            SH.promo_projection(manifest, sheet_rows, province=province, manifest_rows=self.n_files))
        self.price_typed, self.promo_typed = (
            stored(typed.drop("failed"), name, maxRecordsPerFile=ROWS_PER_FILE)
            for typed, name in ((price, "price_rows"), (promo, "promo_rows")))
        stats = A.typing_stats(self.price_typed, self.promo_typed)
        self.verdicts = stored(A.run_verdicts(manifest, stats), "verdicts")
        self.withdrawn: DataFrame | None = None
        self._files: dict[str, DataFrame] = {}

    def _accepted(self, typed: DataFrame, kind: str) -> DataFrame:
        if kind not in self._files:
            files = self.verdicts.filter(F.col("accepted") & (F.col("kind") == kind)).select(
                "workbook_id", "batch_id", "arg_pos", "file_seq", "last_row")
            if self.withdrawn is not None:
                files = files.join(self.withdrawn, "workbook_id", "left_anti")
            if kind == SH.PROMO:
                files = totals_before(files, "file_seq", "last_row", P.ROWS_BEFORE)
            self._files[kind] = broadcast_if_small(files.drop("last_row"), rows=self.n_files)
        return typed.join(self._files[kind], "workbook_id")

    def price_rows(self) -> DataFrame:
        """Typed rows of accepted price files with province and load order."""
        rows = self._accepted(self.price_typed, SH.PRICE)
        return rows.select(*ORDER_COLS, *[F.col(f"`{c}`") for c in S.HISTORY_COLUMNS],
                           F.lit(self.province).alias("province"))

    def promo_rows(self, layout: str = "current") -> DataFrame:
        """Typed rows of accepted promotion files, in the current or legacy layout."""
        rows = self._accepted(self.promo_typed, SH.PROMO)
        if layout == "current":
            return rows.select(*ORDER_COLS, P.ROWS_BEFORE, *S.PROMO_KEY, *S.PROMO_VALUES)
        # Same cells and parsers; the legacy layout names the saving lto and the base price wholesale.
        return rows.select(*ORDER_COLS, P.ROWS_BEFORE, *S.LEGACY_PROMO_KEY, F.col("price_diff").alias("lto"),
                           F.col("new_price").alias("wholesale"))

    def parsed_counts(self) -> DataFrame:
        """Kept data rows per accepted file (0 for a file with only a header).

        Counted in the same pass that assessed the runs, so no rows are read again.
        """
        return self.verdicts.filter("accepted").select("workbook_id", "kind", "parsed")


def empty(spark: SparkSession, schema) -> DataFrame:
    return spark.createDataFrame([], schema)


# --- pure transforms over given tables --------------------------------------

def history_rows(inputs: LoadInputs) -> DataFrame:
    return inputs.price_rows().select(*[F.col(f"`{c}`") for c in S.HISTORY_COLUMNS])


def append_history(history: DataFrame, rows: DataFrame) -> DataFrame:
    """Bag union: nothing is deduplicated."""
    return conform(history, S.HISTORY_TYPES).unionByName(conform(rows, S.HISTORY_TYPES))


def load_counts(inputs: LoadInputs, promo_counts: DataFrame) -> DataFrame:
    """Per accepted file: parsed, appended, upserted, inserted, updated."""
    parsed = inputs.parsed_counts().join(promo_counts, "workbook_id", "left")
    is_price = F.col("kind") == SH.PRICE
    return parsed.select(
        "workbook_id", "kind", "parsed",
        F.when(is_price, F.col("parsed")).alias("appended"),
        F.when(is_price, F.col("parsed")).alias("upserted"),
        F.when(~is_price, F.coalesce("inserted", F.lit(0))).cast("long").alias("inserted"),
        F.when(~is_price, F.coalesce("updated", F.lit(0))).cast("long").alias("updated"),
    )


# --- jobs over a data folder ------------------------------------------------

def load_inputs(spark: SparkSession, base_dir: str, kind: str | None = None) -> tuple[Tables, LoadInputs]:
    """The stored tables and the assessed runs; with a kind, only runs that hold a file of it."""
    t = read_tables(spark, base_dir)
    workbooks = t.workbooks
    if kind:
        workbooks = workbooks.join(workbooks.filter(F.col("kind") == kind).select("batch_id").distinct(), "batch_id", "left_semi")
    return t, LoadInputs(spark, workbooks, t.sheet_rows)


def _store(spark: SparkSession, name: str, store: TableStore | None) -> TableStore:
    return store or TableStore(spark, scratch_path(spark, name))


def history_load(spark: SparkSession, base_dir: str, store: TableStore | None = None) -> DataFrame:
    """Append every accepted price-sheet row to the history (no deduplication).

    New rows are written as their own part, partitioned by price_date; the
    stored history is read in place, so only new rows are written.
    """
    t, inputs = load_inputs(spark, base_dir, kind=SH.PRICE)
    store = _store(spark, "history_load", store)
    new_rows = history_rows(inputs)
    counts = inputs.parsed_counts().filter(F.col("kind") == SH.PRICE)
    appended = counts.agg(F.sum("parsed")).first()[0] or 0
    parts = []
    if appended:
        parts.append(store.commit("price_history_part", new_rows, partition_by=["price_date"],
                                  rows=int(appended)))
    store.commit("load_counts", counts.withColumnRenamed("parsed", "appended"))
    result = conform(t.price_history, S.HISTORY_TYPES)
    for p in parts:
        result = result.unionByName(conform(spark.read.parquet(p), S.HISTORY_TYPES))
    return result


def catalog_load(spark: SparkSession, base_dir: str, store: TableStore | None = None) -> DataFrame:
    """Upsert every accepted price file into the stored catalog; publish the new version."""
    t, inputs = load_inputs(spark, base_dir, kind=SH.PRICE)
    store = _store(spark, "catalog_load", store)
    catalog = C.upsert_catalog(t.product_catalog, inputs.price_rows())
    store.commit("product_catalog", catalog)
    store.commit("load_counts", load_counts(inputs, _no_promo_counts(spark)).filter(F.col("kind") == SH.PRICE))
    return store.read("product_catalog")


def _no_promo_counts(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], "workbook_id bigint, inserted bigint, updated bigint")


def promo_load(spark: SparkSession, base_dir: str, store: TableStore | None = None) -> DataFrame:
    """Merge every accepted promotion file into the stored promotions, file by file."""
    t, inputs = load_inputs(spark, base_dir, kind=SH.PROMO)
    store = _store(spark, "promo_load", store)
    table, counts = P.upsert_promotions(t.promotions, inputs.promo_rows())
    store.commit("promotions", table)
    store.commit("load_counts", load_counts(inputs, counts).filter(F.col("kind") == SH.PROMO))
    return store.read("promotions")


def promo_load_legacy(spark: SparkSession, base_dir: str, store: TableStore | None = None) -> DataFrame:
    """As promo_load, into the legacy table: no province, key (cspcid, date_from, date_to)."""
    t, inputs = load_inputs(spark, base_dir, kind=SH.PROMO)
    store = _store(spark, "promo_load_legacy", store)
    table, counts = P.upsert_promotions(t.legacy_promotions, inputs.promo_rows("legacy"),
                                        key=S.LEGACY_PROMO_KEY, values=S.LEGACY_PROMO_VALUES)
    store.commit("legacy_promotions", table)
    store.commit("load_counts", load_counts(inputs, counts).filter(F.col("kind") == SH.PROMO))
    return store.read("legacy_promotions")


def lto_populate(spark: SparkSession, base_dir: str, store: TableStore | None = None) -> DataFrame:
    """Set each catalog row's saving from the promotion in force on its price date."""
    t = read_tables(spark, base_dir)
    store = _store(spark, "lto_populate", store)
    applied = P.apply_promotions(t.product_catalog, t.promotions).cache()
    matched = applied.filter("matched").count()
    store.commit("product_catalog", applied.drop("matched"), matched=int(matched))
    applied.unpersist()
    return store.read("product_catalog")


def catalog_with_savings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Latest wholesale price and the saving in force per product, from empty tables.

    Loads every run of price and promotion workbooks into an empty catalog and
    an empty promotions table, applies the promotions, and keeps rows whose
    item and UPC are both present. Starting from an empty catalog, those rows
    have unique keys, so the savings are attached in one pass over them; the
    whole job after the run verdicts is a single lazy plan.
    """
    t, inputs = load_inputs(spark, base_dir)
    catalog = C.upsert_catalog(empty(spark, S.CATALOG_SCHEMA), inputs.price_rows())
    keyed = catalog.filter(F.col("cspcid").isNotNull() & F.col("pid").isNotNull())
    promos, _ = P.upsert_promotions(empty(spark, S.PROMO_SCHEMA), inputs.promo_rows(), id_base=F.lit(1))
    applied = P.apply_promotions_by_key(keyed, promos)
    return applied.select("cspcid", "pid", "price_date", "wholesale", "lto")


def price_refresh_run(spark: SparkSession, base_dir: str, store: TableStore | None = None) -> DataFrame:
    """History append, catalog and promotion upserts from all runs, then savings.

    All three loads share one assessment of the runs, so a file is applied by
    every load of its kind or by none. Promotions are applied only after both
    upserts are published.
    """
    t, inputs = load_inputs(spark, base_dir)
    store = _store(spark, "price_refresh_run", store)
    new_rows = history_rows(inputs)
    if inputs.parsed_counts().filter((F.col("kind") == SH.PRICE) & (F.col("parsed") > 0)).limit(1).count():
        store.commit("price_history_part", new_rows, partition_by=["price_date"])
    store.commit("product_catalog", C.upsert_catalog(t.product_catalog, inputs.price_rows()))
    promos, counts = P.upsert_promotions(t.promotions, inputs.promo_rows())
    store.commit("promotions", promos)
    store.commit("load_counts", load_counts(inputs, counts))
    catalog = conform(store.read("product_catalog"), S.CATALOG_TYPES)
    applied = P.apply_promotions(catalog, conform(store.read("promotions"), S.PROMO_TYPES))
    store.commit("product_catalog", applied.drop("matched"))
    return store.read("product_catalog")


# --- single steps of the loads, over all accepted files ------------------------

def history_append(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bag union of the stored history and the typed rows of accepted files."""
    return history_load(spark, base_dir)


def catalog_upsert(spark: SparkSession, base_dir: str) -> DataFrame:
    t, inputs = load_inputs(spark, base_dir, kind=SH.PRICE)
    return C.upsert_catalog(t.product_catalog, inputs.price_rows())


def promo_update_matched(spark: SparkSession, base_dir: str) -> DataFrame:
    t, inputs = load_inputs(spark, base_dir, kind=SH.PROMO)
    return P.update_matched(t.promotions, inputs.promo_rows())


def promo_insert_missing(spark: SparkSession, base_dir: str) -> DataFrame:
    t, inputs = load_inputs(spark, base_dir, kind=SH.PROMO)
    return P.insert_missing(t.promotions, inputs.promo_rows())


def promo_upsert(spark: SparkSession, base_dir: str) -> DataFrame:
    t, inputs = load_inputs(spark, base_dir, kind=SH.PROMO)
    return P.upsert_promotions(t.promotions, inputs.promo_rows())[0]


def promo_upsert_legacy(spark: SparkSession, base_dir: str) -> DataFrame:
    t, inputs = load_inputs(spark, base_dir, kind=SH.PROMO)
    return P.upsert_promotions(t.legacy_promotions, inputs.promo_rows("legacy"),
                               key=S.LEGACY_PROMO_KEY, values=S.LEGACY_PROMO_VALUES)[0]


def load_counts_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per accepted workbook: rows parsed, appended, upserted, inserted, updated."""
    t, inputs = load_inputs(spark, base_dir)
    _, counts = P.upsert_promotions(t.promotions, inputs.promo_rows())
    return load_counts(inputs, counts)


def catalog_load_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per load run, the summed row counts of its accepted files; a run without any has zeros."""
    names = ["parsed", "appended", "upserted", "inserted", "updated"]
    workbooks = read_tables(spark, base_dir).workbooks.select("workbook_id", "batch_id")
    counts = workbooks.join(load_counts_report(spark, base_dir), "workbook_id", "left")
    return counts.groupBy("batch_id").agg(*[F.coalesce(F.sum(n), F.lit(0)).cast("long").alias(n) for n in names])


def promo_load_legacy_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per accepted promotion file, the rows its merge into the legacy table inserted and updated."""
    t, inputs = load_inputs(spark, base_dir, kind=SH.PROMO)
    _, counts = P.upsert_promotions(t.legacy_promotions, inputs.promo_rows("legacy"),
                                    key=S.LEGACY_PROMO_KEY, values=S.LEGACY_PROMO_VALUES)
    return load_counts(inputs, counts).filter(F.col("kind") == SH.PROMO).select("workbook_id", "inserted", "updated")


def net_price_list(spark: SparkSession, base_dir: str, list_date: str = "2026-05-01") -> DataFrame:
    """Each product's latest wholesale price up to a day, the saving in force on that day and the price after it."""
    t, inputs = load_inputs(spark, base_dir)
    day = F.lit(list_date).cast("date")
    prices = append_history(t.price_history, history_rows(inputs)).filter(
        F.col("cspcid").isNotNull() & F.col("pid").isNotNull() & (F.col("price_date") <= day))
    latest = prices.groupBy("cspcid", "pid", "price_date").agg(F.max("wholesale").alias("wholesale")).groupBy("cspcid", "pid").agg(
        F.max("price_date").alias("price_date"), F.max_by("wholesale", "price_date").alias("wholesale"))
    promotions, _ = P.upsert_promotions(t.promotions, inputs.promo_rows())
    savings = P.savings_on(promotions, day).filter(F.col("province") == S.PROVINCE).select("cspcid", F.col("price_diff").alias("saving"))
    net = F.col("wholesale") - F.coalesce("saving", F.lit(0).cast(S.MONEY))
    return latest.join(savings, "cspcid", "left").select(
        "cspcid", "pid", "price_date", "wholesale", "saving", net.cast("decimal(13,5)").alias("net_price"))


def promo_price_mismatches(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored promotions whose base price is no list price of the item when they start."""
    t, inputs = load_inputs(spark, base_dir)
    return base_price_mismatches(t.promotions, append_history(t.price_history, history_rows(inputs)))


def base_price_mismatches(promotions: DataFrame, history: DataFrame) -> DataFrame:
    """Promotions with the number and range of the item's list prices, where none equals their base price.

    A UPC's list price holds from its list date until the next one; where a
    date lists it more than once, the largest price counts.
    """
    item = ["cspcid", "pid"]
    daily = (history.filter(F.col("cspcid").isNotNull() & F.col("pid").isNotNull() & F.col("wholesale").isNotNull())
             .groupBy(*item, "price_date").agg(F.max("wholesale").alias("wholesale")))
    listed = daily.withColumn("until", F.lead("price_date").over(Window.partitionBy(*item).orderBy("price_date")))
    promos = promotions.filter((F.col("province") == S.PROVINCE) & F.col("date_from").isNotNull() & F.col("new_price").isNotNull())
    promos = promos.select("id", "cspcid", F.col("date_from").alias("_day"), "new_price")
    # Until the next list, or without an end.
    held = listed.select("cspcid", "wholesale", F.col("price_date").alias("date_from"),
                         F.coalesce(F.date_sub("until", 1), F.lit("9999-12-31").cast("date")).alias("date_to"))
    in_force = P.windows_covering(promos, held, keys=("cspcid",), day="_day")
    return (in_force.groupBy("id", "cspcid", F.col("_day").alias("date_from"), "new_price")
            .agg(F.count("*").alias("n_upcs"), F.min("wholesale").alias("lowest_price"), F.max("wholesale").alias("highest_price"),
                 F.bool_or(F.col("wholesale") == F.col("new_price")).alias("agrees"))
            .filter(~F.col("agrees")).drop("agrees"))


def catalog_as_of_run(spark: SparkSession, base_dir: str, cutoff: int | None = None) -> DataFrame:
    """The catalog as catalog_load leaves it when only runs up to ``cutoff`` exist.

    By default the cutoff is the lower median of the price runs' batch ids.
    """
    t = read_tables(spark, base_dir)
    if cutoff is None:
        runs = t.workbooks.filter(F.col("kind") == SH.PRICE).select("batch_id").distinct()
        cutoff = runs.agg(F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY batch_id)")).first()[0]
        cutoff = None if cutoff is None else int(cutoff)
    workbooks = t.workbooks.filter(F.col("batch_id") <= F.lit(cutoff)) if cutoff is not None \
        else t.workbooks.limit(0)
    inputs = LoadInputs(spark, workbooks, t.sheet_rows)
    return C.upsert_catalog(t.product_catalog, inputs.price_rows())


def catalog_diff(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per product and column, what a catalog load changes in the stored catalog.

    Stored rows are compared with their own updated values (a key stored
    twice gives each row's changes); new keys list their non-NULL values.
    Values are text: dates yyyy-MM-dd, decimals with five places.
    """
    t, inputs = load_inputs(spark, base_dir, kind=SH.PRICE)
    cols = S.CATALOG_UPSERT_COLUMNS
    folded = C.fold_incoming(inputs.price_rows())
    stored = t.product_catalog.filter(F.col("cspcid").isNotNull() & F.col("pid").isNotNull()).withColumn("_stored", F.lit(True))
    both = stored.join(folded, S.CATALOG_KEY, "right").select(
        *S.CATALOG_KEY,
        *[F.struct(F.col(f"`{c}`").cast("string").alias("o"), C.new_value(c).cast("string").alias("n")).alias(c) for c in cols])
    cells = F.explode(F.array(*[F.struct(F.lit(c).alias("column"), F.col(f"`{c}`.o").alias("old_value"),
                                         F.col(f"`{c}`.n").alias("new_value")) for c in cols]))
    return (both.select(*S.CATALOG_KEY, cells.alias("d"))
            .select(*S.CATALOG_KEY, "d.column", "d.old_value", "d.new_value")
            .filter(~F.col("old_value").eqNullSafe(F.col("new_value"))))


def catalog_provenance(spark: SparkSession, base_dir: str) -> DataFrame:
    """The workbook and sheet row behind every catalog value that a catalog load sets."""
    t, inputs = load_inputs(spark, base_dir, kind=SH.PRICE)
    return C.value_sources(t.product_catalog, inputs.price_rows())


def null_key_growth(spark: SparkSession, base_dir: str) -> DataFrame:
    """Catalog rows with an empty item or UPC before and after a full load, per description."""
    t, inputs = load_inputs(spark, base_dir, kind=SH.PRICE)
    def null_key(df):
        return df.filter(F.col("cspcid").isNull() | F.col("pid").isNull()).select("description")
    stored = null_key(t.product_catalog).select("description", F.lit(1).alias("s"), F.lit(1).alias("a"))
    added = null_key(inputs.price_rows()).select("description", F.lit(0).alias("s"), F.lit(1).alias("a"))
    return (stored.unionByName(added).groupBy("description")
            .agg(F.sum("s").cast("long").alias("n_stored"), F.sum("a").cast("long").alias("n_after")))
