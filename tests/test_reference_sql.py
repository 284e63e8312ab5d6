"""Every job against its DuckDB reference SQL on the sf0.01 extracts."""

import decimal
import os

import duckdb
import pytest

from innkeeper.hotel import jobs
from innkeeper.hotel import warehouse as warehouse_module
from innkeeper.operators import facts as facts_module
from innkeeper.hotel.reference_sql import REFERENCE_SQL
from innkeeper.hotel.specs import RAW_TABLES


@pytest.fixture(scope="module")
def folder(data_dir):
    return os.path.join(data_dir, "sf0.01")


@pytest.fixture(scope="module")
def duck(folder):
    con = duckdb.connect()
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    return v


def _rows(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=lambda r: tuple((x is None, str(x)) for x in r))


@pytest.mark.parametrize("name", ["load_booking_fact", "load_stay_fact", "load_revenue_fact",
                                  "load_maintenance_expense_fact"])
def test_fact_loads_match_with_histories_joined_by_shuffle(spark, duck, folder, name, monkeypatch):
    # Every history fails the broadcast check, and any key with over 40 fact
    # rows (the house guest, most rooms) has its facts split over tasks.
    monkeypatch.setattr(warehouse_module, "BROADCAST_MAX_ROWS", 0)
    monkeypatch.setattr(facts_module, "LOOKUP_BROADCAST_ROWS", 0)
    monkeypatch.setattr(facts_module, "HOT_KEY_ROWS", 40)
    assert _rows(getattr(jobs, name)(spark, folder).collect()) == _rows(duck.sql(REFERENCE_SQL[name]).fetchall())
