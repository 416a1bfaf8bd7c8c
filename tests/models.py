"""Plain-Python models of the loaders, row by row, used as brute-force checks."""

from __future__ import annotations

from pricebook import schemas as S


def blank(v) -> bool:
    return v is None or (isinstance(v, str) and v == "")


def catalog_row_by_row(stored: list[dict], incoming: list[dict]) -> list[dict]:
    """Apply incoming rows one at a time: insert new keys, never overwrite with a blank."""
    table = [dict(r) for r in stored]
    for row in incoming:
        key = (row["cspcid"], row["pid"])
        if key[0] is None or key[1] is None:
            table.append({**row, "lto": None})
            continue
        hits = [r for r in table if (r["cspcid"], r["pid"]) == key]
        if not hits:
            table.append({**row, "lto": None})
            continue
        for r in hits:
            for c in S.CATALOG_UPSERT_COLUMNS:
                if not blank(row[c]):
                    r[c] = row[c]
    return table


def promotions_file_by_file(stored: list[dict], files: list[list[dict]], key, values, counts=None) -> list[dict]:
    """Per file: update every matching row from the file's last row per key, then insert unmatched rows.

    When ``counts`` is a list, (inserted, updated) of each file is appended to it.
    """
    table = [dict(r) for r in stored]

    def k(r):
        t = tuple(r[c] for c in key)
        return None if any(x is None for x in t) else t

    for rows in files:
        before = {k(r) for r in table if k(r) is not None}
        last = {}
        for r in rows:
            if k(r) is not None:
                last[k(r)] = r
        updated = 0
        for r in table:
            if k(r) in last:
                updated += 1
                for v in values:
                    if last[k(r)][v] is not None:
                        r[v] = last[k(r)][v]
        inserted = 0
        for r in rows:
            if k(r) is None or k(r) not in before:
                table.append({c: r[c] for c in [*key, *values]})
                inserted += 1
        if counts is not None:
            counts.append((inserted, updated))
    return table


def winner(windows: list[dict]):
    """Latest date_from, then earliest date_to, then largest price_diff (NULLs last);
    full ties go to the largest new_price (NULLs last), then the smallest id."""
    return max(windows, key=lambda w: (w["date_from"], -w["date_to"].toordinal(),
                                       w["price_diff"] is not None, w["price_diff"] or 0,
                                       w["new_price"] is not None, w["new_price"] or 0, -w["id"]))
