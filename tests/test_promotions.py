import random
from collections import Counter
from datetime import date
from decimal import Decimal

from pricebook import schemas as S
from pricebook.functions.ordering import totals_before
from pricebook.operators import promotions as P
from pricebook.plans.promo_queries import overlapping_windows
from tests.models import promotions_file_by_file, winner

D1, D2 = date(2025, 1, 1), date(2025, 3, 31)
ROW_SCHEMA = ("workbook_id long, batch_id long, arg_pos int, row_num int, "
              "cspcid string, date_from date, date_to date, lto decimal(12,5), wholesale decimal(12,5)")


def _legacy(spark, stored, files):
    target = spark.createDataFrame(stored, S.LEGACY_PROMO_SCHEMA)
    rows = []
    for f, file_rows in enumerate(files):
        for n, r in enumerate(file_rows):
            rows.append((100 + f, 1 + f // 2, 1 + f % 2, n + 2, *r))
    return target, spark.createDataFrame(rows, ROW_SCHEMA)


def _values(df):
    return sorted((r.lto, r.wholesale) for r in df.collect())


def test_insert_update_then_nulls_keep_values_legacy_layout(spark):
    key = ("TEST_UPSERT_001", D1, D2)
    target, rows = _legacy(spark, [], [[(*key, Decimal("1.50"), Decimal("10.00"))]])
    table, _ = P.upsert_promotions(target, rows, S.LEGACY_PROMO_KEY, S.LEGACY_PROMO_VALUES)
    table = table.cache()
    assert _values(table) == [(Decimal("1.50000"), Decimal("10.00000"))]
    stored = [tuple(r) for r in table.collect()]
    target, rows = _legacy(spark, stored, [[(*key, Decimal("2.99"), Decimal("12.50"))]])
    table, counts = P.upsert_promotions(target, rows, S.LEGACY_PROMO_KEY, S.LEGACY_PROMO_VALUES)
    stored = [tuple(r) for r in table.collect()]
    assert _values(table) == [(Decimal("2.99000"), Decimal("12.50000"))]
    assert [(r.inserted, r.updated) for r in counts.collect()] == [(0, 1)]
    target, rows = _legacy(spark, stored, [[(*key, None, None)]])
    table, _ = P.upsert_promotions(target, rows, S.LEGACY_PROMO_KEY, S.LEGACY_PROMO_VALUES)
    assert _values(table) == [(Decimal("2.99000"), Decimal("12.50000"))]


def test_upsert_cases_with_counts(spark):
    k = ("7", D1, D2)
    d = Decimal
    cases = [
        ([(1, *k, d(10), d(1))], [[(*k, None, d(2))]], [(d(10), d(2))], (0, 1)),
        ([(1, *k, d(10), d(1))], [[(*k, d(10), d(1))]], [(d(10), d(1))], (0, 1)),
        ([], [[(*k, d(1), d(1)), (*k, d(1), d(1))]], [(d(1), d(1)), (d(1), d(1))], (2, 0)),
        ([(1, *k, d(10), d(1))], [[(*k, d(11), d(2)), (*k, d(12), None)]], [(d(12), d(1))], (0, 1)),
        ([(1, *k, d(10), d(1)), (2, *k, d(10), d(1))], [[(*k, d(11), d(2))]], [(d(11), d(2))] * 2, (0, 2)),
        ([(1, "7", D1, None, d(10), d(1))], [[("7", D1, None, d(10), d(1))]], [(d(10), d(1))] * 2, (1, 0)),
    ]
    for stored, files, expected, counts in cases:
        target, rows = _legacy(spark, stored, files)
        table, c = P.upsert_promotions(target, rows, S.LEGACY_PROMO_KEY, S.LEGACY_PROMO_VALUES)
        assert _values(table) == sorted(expected)
        assert [(r.inserted, r.updated) for r in c.collect()] == [counts]


def test_one_pass_equals_file_by_file_on_random_rows(spark):
    rng = random.Random(5)
    keys = [("1", D1, D2), ("1", D1, D1), ("2", D1, D2), ("2", None, D2), (None, D1, D2), ("1 ", D1, D2)]
    vals = [None, Decimal("1"), Decimal("2.5"), Decimal("0")]

    def rand():
        return (*rng.choice(keys), rng.choice(vals), rng.choice(vals))

    for trial in range(6):
        stored = [(i, *rand()) for i in range(rng.randrange(0, 6))]
        files = [[rand() for _ in range(rng.randrange(0, 6))] for _ in range(5)]
        target, rows = _legacy(spark, stored, files)
        table, counts = P.upsert_promotions(target, rows, S.LEGACY_PROMO_KEY, S.LEGACY_PROMO_VALUES)
        names = ["id", *S.LEGACY_PROMO_KEY, *S.LEGACY_PROMO_VALUES]
        model_counts = []
        model = promotions_file_by_file([dict(zip(names, r)) for r in stored],
                                        [[dict(zip(names[1:], r)) for r in f] for f in files],
                                        S.LEGACY_PROMO_KEY, S.LEGACY_PROMO_VALUES, model_counts)
        got = Counter(tuple(r)[1:] for r in table.collect())
        assert got == Counter(tuple(r[c] for c in names[1:]) for r in model)
        per_file = {r.workbook_id: (r.inserted, r.updated) for r in counts.collect()}
        for f, expected in enumerate(model_counts):
            assert per_file.get(100 + f, (0, 0)) == expected
        ids = [r.id for r in table.collect()]
        assert len(ids) == len(set(ids))


def _catalog(spark, rows):
    return spark.createDataFrame([tuple(r.get(c) for c in S.CATALOG_COLUMNS) for r in rows], S.CATALOG_SCHEMA)


def test_apply_promotions_edges(spark):
    start, end = date(2026, 6, 1), date(2026, 6, 30)
    promos = spark.createDataFrame([
        (1, "SK", "1", start, end, Decimal("9"), Decimal("1.5")),
        (2, "SK", "2", start, end, Decimal("9"), None),
        (3, "SK", "3", start, end, Decimal("9"), Decimal("1.5")),
        (4, "SK", "3", date(2026, 6, 15), end, Decimal("9"), Decimal("2.0")),
    ], S.PROMO_SCHEMA)
    base = {c: None for c in S.CATALOG_COLUMNS}
    cases = [("SK", "1", start, Decimal("1.5")), ("SK", "1", end, Decimal("1.5")),
             ("SK", "1", date(2026, 5, 31), Decimal("9")), ("SK", "1", date(2026, 7, 1), Decimal("9")),
             ("SK", "2", date(2026, 6, 10), None), ("SASK", "1", date(2026, 6, 10), Decimal("9")),
             ("SK", "3", date(2026, 6, 20), Decimal("2.0")), ("SK", None, date(2026, 6, 20), Decimal("9"))]
    cat = _catalog(spark, [{**base, "province": p, "cspcid": c, "pid": str(i), "price_date": d, "lto": Decimal("9")}
                           for i, (p, c, d, _) in enumerate(cases)])
    got = {r.pid: r.lto for r in P.apply_promotions(cat, promos).collect()}
    assert [got[str(i)] for i in range(len(cases))] == [e for *_, e in cases]


def test_interval_join_matches_brute_force(spark, sf0001):
    from pricebook.sources.tables import read_tables
    t = read_tables(spark, sf0001)
    promos = [r.asDict() for r in t.promotions.collect()]
    cat = [r.asDict() for r in t.product_catalog.collect()]
    got = Counter((r.cspcid, r.pid, r.price_date, r.lto, r.matched)
                  for r in P.apply_promotions(t.product_catalog, t.promotions).collect())
    exp = Counter()
    for c in cat:
        ws = [p for p in promos if None not in (p["province"], p["cspcid"], p["date_from"], p["date_to"], c["price_date"])
              and p["province"] == c["province"] and p["cspcid"] == c["cspcid"]
              and p["date_from"] <= c["price_date"] <= p["date_to"]]
        lto = winner(ws)["price_diff"] if ws else c["lto"]
        exp[(c["cspcid"], c["pid"], c["price_date"], lto, bool(ws))] += 1
    assert got == exp


def test_plan_is_equi_join_not_nested_loop(spark, sf0001):
    from pricebook.sources.tables import read_tables
    t = read_tables(spark, sf0001)
    plan = P.apply_promotions(t.product_catalog, t.promotions)._jdf.queryExecution().executedPlan().toString()
    assert "NestedLoop" not in plan and "Cartesian" not in plan


def test_one_pass_savings_equal_the_general_join_on_unique_keys(spark, odd_dir):
    from pricebook.sources.tables import read_tables
    t = read_tables(spark, odd_dir)
    cat = t.product_catalog.filter("cspcid is not null and pid is not null").dropDuplicates(["cspcid", "pid"])
    general = Counter(tuple(r) for r in P.apply_promotions(cat, t.promotions).collect())
    by_key = Counter(tuple(r) for r in P.apply_promotions_by_key(cat, t.promotions).collect())
    assert by_key == general


def test_windows_without_a_real_end_equal_brute_force(spark):
    rng = random.Random(5)
    days = [date(1900, 1, 1), date(1999, 12, 31), date(2024, 2, 29), date(2025, 1, 1), date(2031, 7, 4), date(9999, 12, 31)]
    day = lambda: rng.choice(days) if rng.random() < 0.4 else date.fromordinal(rng.randint(730000, 745000))
    promos = []
    for i in range(400):
        a, b = sorted((day(), day()))
        promos.append((i, "SK", str(i % 3), a, rng.choice([b, b, date(9999, 12, 31), None]), None, Decimal(rng.randint(1, 99))))
    points = [("SK", str(i % 4), day()) for i in range(300)]
    table = spark.createDataFrame(promos, S.PROMO_SCHEMA)
    found = P.windows_covering(spark.createDataFrame(points, "province string, cspcid string, price_date date"), table)
    assert Counter((r["cspcid"], r["price_date"], r["id"]) for r in found.collect()) == Counter(
        (item, d, p[0]) for _, item, d in points for p in promos if p[2] == item and p[4] and p[3] <= d <= p[4])
    pairs = Counter((r["id_a"], r["id_b"]) for r in overlapping_windows(table).collect())
    assert pairs == Counter((p[0], q[0]) for p in promos for q in promos if p[0] < q[0] and p[2] == q[2] and p[4] and q[4]
                            and p[3] <= q[4] and q[3] <= p[4])


def test_totals_before_across_blocks(spark):
    keys = [-5000, -1, 0, 7, 4095, 4096, 90_000]
    rows = totals_before(spark.createDataFrame([(k, i + 1) for i, k in enumerate(keys)], "k long, v long"), "k", "v", "t")
    assert [r["t"] for r in rows.orderBy("k").collect()] == [0, 1, 3, 6, 10, 15, 21]
