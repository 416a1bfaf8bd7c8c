"""Migration of legacy tables, withdrawal of workbooks, and versions of products."""

from collections import Counter
from datetime import date

from pyspark.sql import functions as F

from pricebook import schemas as S
from pricebook.plans import loads as L
from pricebook.plans import migration, withdrawal
from pricebook.plans.history_queries import versions_of_products
from pricebook.plans.versions import TableStore
from pricebook.session import scratch_path
from pricebook.sources.tables import read_tables


def bag(df):
    return Counter(map(tuple, df.select(*[F.col(f"`{c}`") for c in S.CATALOG_COLUMNS]).collect()))


def test_a_second_migration_changes_nothing(spark, odd_dir):
    t = read_tables(spark, odd_dir)
    once = migration.add_legacy_promotions(t.promotions, t.legacy_promotions)
    assert once.count() > t.promotions.count()
    assert once.select("id").distinct().count() == once.count()
    assert migration.without_counterpart(t.legacy_promotions, once).count() == 0


def test_withdrawing_everything_leaves_the_tables_before_the_refresh(spark, odd_dir):
    t = read_tables(spark, odd_dir)
    ids = [r[0] for r in t.workbooks.select("workbook_id").collect()]
    store = TableStore(spark, scratch_path(spark, "withdrawal-test"))
    assert bag(withdrawal.workbook_withdrawal(spark, odd_dir, ids, store)) == bag(L.lto_populate(spark, odd_dir))
    assert store.read("price_history_part").count() == 0
    assert store.read("promotions").count() == t.promotions.count()


def test_withdrawn_files_count_as_files_without_rows(spark, odd_dir):
    """Rejected and unknown files change nothing; an accepted one is as if it held its header only."""
    t = read_tables(spark, odd_dir)
    inputs = L.LoadInputs(spark, t.workbooks, t.sheet_rows)
    rejected = [r[0] for r in inputs.verdicts.filter("not accepted").select("workbook_id").collect()]
    kept = [r[0] for r in inputs.verdicts.filter("accepted and parsed > 0").orderBy("workbook_id").select("workbook_id").collect()]
    out = kept[::3]
    folder = scratch_path(spark, "without-rows")
    for name in ("workbooks", "product_catalog", "promotions", "price_history", "legacy_promotions"):
        getattr(t, name).write.parquet(f"{folder}/{name}.parquet")
    t.sheet_rows.filter(~F.col("workbook_id").isin(out) | (F.col("row_num") == 1)).write.parquet(f"{folder}/sheet_rows.parquet")
    got = withdrawal.workbook_withdrawal(spark, odd_dir, [*out, *rejected, -1])
    assert bag(got) == bag(L.price_refresh_run(spark, folder))


def test_versions_follow_the_listed_attributes(spark):
    def row(day, description, size=None, pid="1"):
        return (date(2024, 1, day), "a", pid, description, size, *[None] * 8)

    rows = [row(1, "red"), row(1, "blue"), row(3, ""), row(5, None, 7), row(9, "red"), row(9, "red"), row(4, "other", pid=None)]
    got = versions_of_products(spark.createDataFrame(rows, S.HISTORY_SCHEMA)).orderBy("valid_from").select(
        "valid_from", "valid_to", "last_listed", "description", "size_id").collect()
    assert [tuple(r) for r in got] == [(date(2024, 1, 1), date(2024, 1, 4), date(2024, 1, 3), "red", None),
                                       (date(2024, 1, 5), None, date(2024, 1, 9), "red", 7)]
