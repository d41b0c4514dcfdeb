"""Restatements and stock transfers against plain versions."""

from __future__ import annotations

from collections import defaultdict

import pytest

from tillroll.operators import clean, transfers
from tillroll.operators.model import is_effective
from tillroll.plans import reports


def test_transfers_equal_laying_units_side_by_side(spark, sf0001):
    land = reports.Landing(spark, sf0001)
    active = {r["store_id"] for r in land.clean("stores").filter("is_active").collect()}
    latest = {}
    for r in land.clean("stock_snapshots").filter("snapshot_date is not null").collect():
        key = r["store_id"], r["product_id"]
        latest[key] = max(latest.get(key, r), r, key=lambda x: (x["snapshot_date"], x["inventory_id"]))
    lines = defaultdict(lambda: ([], []))
    for (store, product), r in latest.items():
        if r["stock_on_hand"] is not None:
            missing, at_risk = r["reorder_point"] + r["safety_stock"] - r["stock_on_hand"], r["stock_on_hand"] <= r["reorder_point"]
            if missing > 0 and at_risk and store in active or missing < 0 and not at_risk:
                lines[product][at_risk].append((-abs(missing), store))
    want = defaultdict(int)
    for product, sides in lines.items():
        giving, taking = ([store for n, store in sorted(side) for _ in range(-n)] for side in sides)
        for pair in zip(giving, taking):
            want[product, *pair] += 1
    found = transfers.stock_transfer_plan(land.clean("stock_snapshots"), land.clean("stores")).collect()
    assert want and sorted(map(tuple, found)) == sorted((*k, n) for k, n in want.items())
