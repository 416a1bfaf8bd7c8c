"""The order in which continuous loads apply runs, for every order of arrival."""

from itertools import permutations
from types import SimpleNamespace

from pricebook.streaming import workbook_streams as WS


class _Tracker:
    """Keeps versions in memory; a table is the list of runs applied to it."""

    def __init__(self):
        self.arrived, self.versions = [], []
        self.store = SimpleNamespace(entries=lambda table: self.versions, commit=self.commit)
        self.spark = SimpleNamespace(read=SimpleNamespace(parquet=lambda path: path))

    def commit(self, table, result, version, start, runs):
        self.versions.append({"version": version, "path": result, "meta": {"start": start, "runs": runs}})

    def complete_runs(self, kind):
        return sorted(self.arrived)

    def workbooks(self, runs):
        return runs


def test_every_arrival_order_ends_in_batch_order(monkeypatch):
    monkeypatch.setattr(WS, "conform", lambda table, types: table)
    for order in permutations([1, 3, 5, 7]):
        tracker = _Tracker()
        for run in order:
            tracker.arrived.append(run)
            WS._ordered_apply(tracker, "t", "price", [], {}, lambda start, runs: start + runs)
            assert tracker.versions[-1]["path"] == sorted(tracker.arrived), order
