"""Move the tables of the older loaders into the current layout.

The older loaders kept promotions without a province and wrote another province
code into the catalog, so their savings matched no current promotion.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricebook import schemas as S
from pricebook.operators import promotions as P
from pricebook.plans.versions import TableStore
from pricebook.session import scratch_path, stored
from pricebook.sources.tables import conform, read_tables


def without_counterpart(legacy: DataFrame, promotions: DataFrame) -> DataFrame:
    """Legacy promotions whose item and dates no promotion of the province has; NULL equals NULL."""
    current = promotions.filter(F.col("province") == S.PROVINCE).select(*S.LEGACY_PROMO_KEY).distinct().alias("c")
    same = [F.col(f"l.{k}").eqNullSafe(F.col(f"c.{k}")) for k in S.LEGACY_PROMO_KEY]
    return legacy.alias("l").join(current, same, "left_anti")


def add_legacy_promotions(promotions: DataFrame, legacy: DataFrame) -> DataFrame:
    """promotions, and the legacy ones that have no counterpart, repeats included.

    Their ids follow the largest present one, in steps of the legacy ids.
    """
    lowest = legacy.agg(F.min("id")).first()[0] or 0
    added = without_counterpart(legacy, promotions).select(
        (P.next_id_base(promotions) + F.col("id") - F.lit(lowest)).alias("id"), F.lit(S.PROVINCE).alias("province"), *S.LEGACY_PROMO_KEY,
        F.col("wholesale").alias("new_price"), F.col("lto").alias("price_diff"))
    return conform(promotions, S.PROMO_TYPES).unionByName(conform(added, S.PROMO_TYPES))


def current_province(catalog: DataFrame) -> DataFrame:
    """catalog with the older loader's province code replaced; other codes stay."""
    code = F.when(F.col("province") == S.OLD_PROVINCE, S.PROVINCE).otherwise(F.col("province"))
    return catalog.withColumn("province", code)


def legacy_migration(spark: SparkSession, base_dir: str, store: TableStore | None = None) -> DataFrame:
    """Migrate promotions and catalog, set the savings that follow, and publish both tables together.

    Their log entries hold the number of promotions added and of catalog rows
    with a promotion in force. Run again on its own result, it changes nothing.
    """
    t = read_tables(spark, base_dir)
    store = store or TableStore(spark, scratch_path(spark, "legacy_migration"))
    promotions = store.write("promotions", add_legacy_promotions(t.promotions, t.legacy_promotions))
    written = conform(spark.read.parquet(promotions["path"]), S.PROMO_TYPES)
    left = without_counterpart(t.legacy_promotions, written).count()
    if left:
        raise RuntimeError(f"{left} legacy promotions have no counterpart after the migration")
    promotions["meta"]["added"] = written.count() - t.promotions.count()
    applied = stored(P.apply_promotions(current_province(t.product_catalog), written), "migrated_catalog")
    catalog = store.write("product_catalog", applied.drop("matched"), matched=applied.filter("matched").count())
    store.publish_all([promotions, catalog])
    return store.read("product_catalog")
