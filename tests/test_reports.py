"""Reports over stored promotions and history, checked against plain-Python brute force."""

from collections import Counter, defaultdict
from datetime import date, timedelta

from pricebook.plans import history_queries as H
from pricebook.plans import promo_queries as PQ
from pricebook.sources.tables import read_tables
from tests.models import winner


def _valid(promos):
    return [p for p in promos if None not in (p["province"], p["cspcid"], p["date_from"], p["date_to"])
            and p["date_from"] <= p["date_to"]]


def _promos(spark, base_dir):
    return [r.asDict() for r in read_tables(spark, base_dir).promotions.collect()]


def test_window_islands(spark, odd_dir):
    by_item = defaultdict(list)
    for p in _valid(_promos(spark, odd_dir)):
        by_item[(p["province"], p["cspcid"])].append((p["date_from"], p["date_to"]))
    exp = Counter()
    for item, ws in by_item.items():
        ws.sort()
        cur_from, cur_to, n = None, None, 0
        for f, t in ws:
            if cur_to is not None and f <= cur_to + timedelta(days=1):
                cur_to, n = max(cur_to, t), n + 1
            else:
                if cur_to is not None:
                    exp[(*item, cur_from, cur_to, n)] += 1
                cur_from, cur_to, n = f, t, 1
        exp[(*item, cur_from, cur_to, n)] += 1
    got = Counter(tuple(r) for r in PQ.promo_window_islands(spark, odd_dir).collect())
    assert got == exp


def test_overlapping_pairs(spark, sf0001):
    ps = _valid(_promos(spark, sf0001))
    exp = set()
    for a in ps:
        for b in ps:
            if a["id"] < b["id"] and a["province"] == b["province"] and a["cspcid"] == b["cspcid"] \
                    and a["date_from"] <= b["date_to"] and b["date_from"] <= a["date_to"]:
                exp.add((a["id"], b["id"], a["province"], a["cspcid"], max(a["date_from"], b["date_from"]),
                         min(a["date_to"], b["date_to"])))
    got = [tuple(r) for r in PQ.promo_overlaps(spark, sf0001).collect()]
    assert len(got) == len(set(got)) and set(got) == exp


def test_daily_calendar_and_single_day(spark, odd_dir):
    ps = _valid(_promos(spark, odd_dir))
    days = defaultdict(list)
    for p in ps:
        d = p["date_from"]
        while d <= p["date_to"]:
            days[(p["province"], p["cspcid"], d)].append(p)
            d += timedelta(days=1)
    exp = {k: (winner(ws)["price_diff"], winner(ws)["new_price"], len(ws)) for k, ws in days.items()}
    got = {(r.province, r.cspcid, r.day): (r.price_diff, r.new_price, r.n_windows)
           for r in PQ.daily_savings_calendar(spark, odd_dir).collect()}
    assert got == exp
    on = date(2024, 6, 15)
    single = {(r.province, r.cspcid): r.price_diff for r in PQ.savings_in_force_on(spark, odd_dir).collect()}
    assert single == {(k[0], k[1]): v[0] for k, v in exp.items() if k[2] == on}


def test_price_changes_and_as_of(spark, odd_dir):
    h = [r.asDict() for r in read_tables(spark, odd_dir).price_history.collect()]
    price = defaultdict(dict)
    for r in h:
        if r["cspcid"] is not None and r["pid"] is not None and r["wholesale"] is not None:
            k = (r["cspcid"], r["pid"])
            price[k][r["price_date"]] = max(price[k].get(r["price_date"], r["wholesale"]), r["wholesale"])
    exp = set()
    for k, by_day in price.items():
        ds = sorted(by_day)
        for a, b in zip(ds, ds[1:]):
            if by_day[a] != by_day[b]:
                exp.add((*k, b, by_day[a], by_day[b]))
    got = {(r.cspcid, r.pid, r.price_date, r.old_price, r.new_price) for r in H.price_changes(spark, odd_dir).collect()}
    assert got == exp
    cutoff = date(2018, 7, 1)
    latest = {}
    for r in h:
        if r["cspcid"] is None or r["pid"] is None or r["price_date"] > cutoff:
            continue
        k = (r["cspcid"], r["pid"])
        latest[k] = max(latest.get(k, r["price_date"]), r["price_date"])
    got = {(r.cspcid, r.pid): r.price_date for r in H.price_as_of(spark, odd_dir).collect()}
    assert got == latest


def test_history_dedup_counts(spark, odd_dir):
    h = read_tables(spark, odd_dir).price_history.collect()
    exp = Counter(tuple(r) for r in h)
    got = {tuple(r)[:-1]: r.n for r in H.history_dedup(spark, odd_dir).collect()}
    assert got == dict(exp)


def test_quantiles_are_data_values_within_rank_error(spark, sf001):
    h = [r for r in read_tables(spark, sf001).price_history.collect() if r.wholesale is not None]
    by_group = defaultdict(list)
    for r in h:
        by_group[r.group].append(float(r.wholesale))
    for r in H.approx_wholesale_quantiles(spark, sf001).collect():
        vals = sorted(by_group[r.group])
        assert r.n_rows == len(vals)
        for q, v in ((0.5, r.p50), (0.9, r.p90)):
            ranks = [i / len(vals) for i, x in enumerate(vals, 1) if x == v]
            assert ranks and min(abs(x - q) for x in ranks) <= 0.01 + 1 / len(vals)


def test_load_run_summary_agrees_with_verdicts(spark, odd_dir):
    from pricebook.plans import sheet_queries as SQ

    files = SQ.multi_file_load(spark, odd_dir).collect()
    runs = defaultdict(list)
    for f in files:
        runs[f.batch_id].append(f)
    got = {r.batch_id: r for r in SQ.load_run_summary(spark, odd_dir).collect()}
    assert set(got) == set(runs)
    for b, fs in runs.items():
        stops = sorted((f.arg_pos, f.reason) for f in fs if f.reason and f.reason != "after_failure")
        assert got[b].n_files == len(fs) and got[b].n_accepted == sum(f.accepted for f in fs)
        assert (got[b].stopped_at, got[b].stop_reason) == (stops[0] if stops else (None, None))


def test_savings_changes_are_the_changed_rows(spark, odd_dir):
    t = read_tables(spark, odd_dir)
    promos = [p.asDict() for p in t.promotions.collect()]
    exp = Counter()
    for c in t.product_catalog.collect():
        ws = [p for p in promos if None not in (p["province"], p["cspcid"], p["date_from"], p["date_to"], c.price_date)
              and p["province"] == c.province and p["cspcid"] == c.cspcid
              and p["date_from"] <= c.price_date <= p["date_to"]]
        new = winner(ws)["price_diff"] if ws else c.lto
        if new != c.lto:
            exp[(c.cspcid, c.pid, c.province, c.price_date, c.lto, new)] += 1
    got = Counter(tuple(r) for r in PQ.savings_changes(spark, odd_dir).collect())
    assert got == exp


def test_price_changes_on_built_rows(spark):
    from decimal import Decimal as D

    from pricebook import schemas as S
    from pricebook.plans.history_queries import changes_between_lists

    d = [date(2018, 1, 1) + timedelta(days=7 * i) for i in range(5)]
    rows = [
        ("1", "A", d[0], D("10")), ("1", "A", d[1], D("10")), ("1", "A", d[2], D("12")),
        ("1", "A", d[2], D("11")),            # same date twice: the larger price counts
        ("1", "A", d[3], None),               # no price: the date is skipped
        ("1", "A", d[4], D("9")),
        ("2", "B", d[0], D("0")), ("2", "B", d[1], D("5")),   # from zero: no percentage
        ("3", None, d[0], D("1")), ("3", None, d[1], D("2")),  # NULL UPC: not a product
        ("1", "A ", d[1], D("99")),           # another UPC text: its own product
    ]
    base = {c: None for c in S.HISTORY_COLUMNS}
    df = spark.createDataFrame([tuple({**base, "cspcid": c, "pid": p, "price_date": day, "wholesale": w}[k]
                                      for k in S.HISTORY_COLUMNS) for c, p, day, w in rows], S.HISTORY_SCHEMA)
    got = {(r.cspcid, r.pid, r.price_date): (r.old_price, r.new_price, r.change_pct)
           for r in changes_between_lists(df).collect()}
    assert got == {
        ("1", "A", d[2]): (D("10.00000"), D("12.00000"), 20.0),
        ("1", "A", d[4]): (D("12.00000"), D("9.00000"), -25.0),
        ("2", "B", d[1]): (D("0.00000"), D("5.00000"), None),
    }


def test_redelivered_workbooks_brute_force(spark, sf001):
    from pricebook.plans import sheet_queries as SQ

    t = read_tables(spark, sf001)
    wb = sorted((r.asDict() for r in t.workbooks.collect()), key=lambda r: (r["batch_id"], r["arg_pos"]))
    cells = defaultdict(set)
    for r in t.sheet_rows.collect():
        cells[r.workbook_id].add((r.row_num, tuple(r.cells)))
    first, exp = {}, {}
    for w in wb:
        if w["path"] in first:
            f = first[w["path"]]
            ok = w["present"] and f["present"] and cells[w["workbook_id"]] and cells[f["workbook_id"]]
            same = (cells[w["workbook_id"]] == cells[f["workbook_id"]]) if ok else None
            exp[w["workbook_id"]] = (w["path"], f["workbook_id"], same)
        else:
            first[w["path"]] = w
    got = {r.workbook_id: (r.path, r.first_id, r.same_cells) for r in SQ.redelivered_workbooks(spark, sf001).collect()}
    assert got == exp


def test_supplier_name_variants_brute_force(spark, odd_dir):
    from pricebook.plans import sheet_queries as SQ

    names = [r.supplier for r in read_tables(spark, odd_dir).product_catalog.collect() if r.supplier is not None]
    names += [r.supplier for r in SQ.price_projection(spark, odd_dir).collect() if r.supplier is not None]
    groups = defaultdict(list)
    for n in names:
        groups[" ".join(n.split()).casefold()].append(n)
    exp = {k: (sorted(set(v)), len(v)) for k, v in groups.items() if len(set(v)) >= 2}
    got = {r.name_key: (r.variants, r.n_rows) for r in SQ.supplier_name_variants(spark, odd_dir).collect()}
    assert got == exp


def test_items_per_month_and_price_counts(spark, sf001):
    from pricebook.plans import loads as L
    from pricebook.plans import sheet_queries as SQ

    verdicts = {r.workbook_id: r for r in SQ.multi_file_load(spark, sf001).collect()}
    rows = [r for r in SQ.price_projection(spark, sf001).collect() if verdicts[r.workbook_id].accepted]
    months = defaultdict(list)
    for r in rows:
        months[r.price_date.replace(day=1)].append(r.cspcid)
    exp = {m: (len(v), float(len({c for c in v if c is not None}))) for m, v in months.items()}
    got = {r.month: (r.n_rows, r.n_items) for r in SQ.approx_items_per_month(spark, sf001).collect()}
    assert got == exp
    per_file = Counter(r.workbook_id for r in rows)
    counts = {r.workbook_id: r for r in L.load_counts_report(spark, sf001).collect()}
    assert set(counts) == {w for w, v in verdicts.items() if v.accepted}
    for w, c in counts.items():
        if c.kind == "price":
            assert c.parsed == c.appended == c.upserted == per_file.get(w, 0)
            assert c.inserted is None and c.updated is None
