"""Take wrongly loaded workbooks back out of all tables.

A value that a workbook overwrote lies in the tables before the load and in the
other workbooks, so the tables are merged again from those.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from pricebook import schemas as S
from pricebook.operators import catalog as C
from pricebook.operators import promotions as P
from pricebook.plans.loads import LoadInputs, history_rows
from pricebook.plans.sheet_queries import late_files
from pricebook.plans.versions import TableStore
from pricebook.session import scratch_path, stored
from pricebook.sources.tables import conform, read_tables


def workbook_withdrawal(spark: SparkSession, base_dir: str, withdrawn: Iterable[int] | None = None,
                        store: TableStore | None = None) -> DataFrame:
    """The catalog with its savings as a full refresh gives it without the rows of the withdrawn files.

    base_dir holds the tables from before the refresh; store is the one that
    the refresh wrote to. By default the files that came late are withdrawn,
    since they overwrote newer values. Every file keeps its verdict, so a
    rejected file stays out; withdrawing one, or an unknown id, changes nothing.
    History, promotions and catalog become current together.
    """
    t = read_tables(spark, base_dir)
    store = store or TableStore(spark, scratch_path(spark, "workbook_withdrawal"))
    inputs = LoadInputs(spark, t.workbooks, t.sheet_rows)
    inputs.withdrawn = late_files(inputs.verdicts).select("workbook_id") if withdrawn is None else \
        spark.createDataFrame([(int(i),) for i in withdrawn], "workbook_id bigint")

    # The history is appended in parts; this part takes the place of the refresh's.
    rows = history_rows(inputs)
    history = store.write("price_history_part", rows, partition_by=["price_date"] if rows.limit(1).count() else None)
    promotions = store.write("promotions", P.upsert_promotions(t.promotions, inputs.promo_rows())[0])
    catalog = stored(conform(C.upsert_catalog(t.product_catalog, inputs.price_rows()), S.CATALOG_TYPES), "catalog_without_savings")
    applied = P.apply_promotions(catalog, conform(spark.read.parquet(promotions["path"]), S.PROMO_TYPES))
    store.publish_all([history, promotions, store.write("product_catalog", applied.drop("matched"))])
    return store.read("product_catalog")
