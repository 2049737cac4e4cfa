"""CSV ingestion of extracts as they are delivered."""

from __future__ import annotations

import os

import pytest

from tillstar.sources.contracts import BRONZE
from tillstar.sources.csv import TooManyRejects, csv_ingest, csv_with_rejects, reject_summary


def write(path: str, name: str, lines: list[str]) -> None:
    os.makedirs(path, exist_ok=True)
    with open(os.path.join(path, name), "w", encoding="utf-8", newline="") as f:
        f.write("﻿" + "\r\n".join(lines) + "\r\n")


def test_csv_binds_by_position_and_keeps_padding(spark, scratch):
    header = "Transaction_ID,Store_ID,Register_ID,Employee_ID,Customer_ID,Transaction_Time"
    write(scratch, "a.csv", [header, " TX1 ,1,11,5,,2024-01-01 10:00:00", "TX2,2,,,7,"])
    write(scratch, "b.csv", [header.upper(), "tx3,3,31,6,8,N/A"])
    got = sorted(tuple(r) for r in csv_ingest(spark, scratch, BRONZE["pos_transactions"]).collect())
    assert got == [(" TX1 ", 1, 11, 5, None, "2024-01-01 10:00:00"), ("TX2", 2, None, None, 7, None),
                   ("tx3", 3, 31, 6, 8, "N/A")]


def test_csv_rejects_split_and_limit(spark, scratch):
    header = "Line_ID,Transaction_ID,Product_ID,Promotion_ID,Quantity,Unit_Price"
    # Made-up lines for the test; the non-numeric ones must be rejected.
    good = [f"{i},TX{i},5,,1,1.50" for i in range(5)]
    bad = [f"x{i},TX{i},5,,1,1.50" for i in range(3)]
    write(scratch + "/ok", "a.csv", [header] + good + bad)
    ok, rejected = csv_with_rejects(spark, scratch + "/ok", BRONZE["transaction_items"], max_errors=10)
    assert ok.count() == 5 and rejected.count() == 3
    assert sorted(tuple(r) for r in reject_summary(ok, rejected).collect()) == [("converted", 5), ("rejected", 3)]
    write(scratch + "/many", "a.csv", [header] + [f"x{i},T,5,,1,1" for i in range(11)])
    with pytest.raises(TooManyRejects):
        csv_with_rejects(spark, scratch + "/many", BRONZE["transaction_items"], max_errors=10)
