"""Results do not depend on the time zone of the machine or of the session."""

import os
import subprocess
import sys
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from innkeeper.functions.hashing import stable_key

SCRIPT = """
import datetime as dt, sys
from innkeeper.session import build_session
from innkeeper.hotel import jobs, reports
from innkeeper.hotel.warehouse import read_raw_tables
from innkeeper.hotel.pipeline import HotelStore

folder, work = sys.argv[1:]
spark = build_session("local[4]", shuffle_partitions=4, extra={"spark.sql.warehouse.dir": work, "spark.checkpoint.dir": work})
spark = build_session(extra={"spark.sql.warehouse.dir": work})
raw = read_raw_tables(spark, folder)
hs = HotelStore(spark, work + "/hotel")
print("RESULT", reports.incremental_extract(spark, folder).count(),
      jobs.load_guests_dim(spark, folder).selectExpr("sum(cast(guest_sk as decimal(38,0)))", "max(cast(valid_to as string))").first(),
      reports.guests_as_of(spark, folder).count(),
      [(r["table_name"], r["rows"], r["staged"]) for r in hs.stager.run({k: raw[k] for k in raw})])
"""


@pytest.fixture(scope="module")
def results(data_dir, tmp_path_factory):
    found = {}
    for zone in ("Europe/Berlin", "America/New_York"):
        command = [sys.executable, "-c", SCRIPT, os.path.join(data_dir, "sf0.001"), str(tmp_path_factory.mktemp("zone"))]
        out = subprocess.run(command, env=os.environ | {"TZ": zone, "PYTHONPATH": str(Path(__file__).parents[1])}, capture_output=True, text=True, timeout=300)
        found[zone] = [line for line in out.stdout.splitlines() if line.startswith("RESULT")] or out.stderr[-3000:]
    return found


def test_keys_of_local_times_that_a_zone_skips(spark):
    times = spark.sql("select 'k' as k, explode(array(timestamp_ntz'2024-03-10 02:30:00', timestamp_ntz'2024-03-10 03:30:00', timestamp_ntz'1969-12-31 23:59:59.999999')) as t")
    keys = lambda: [r[0] for r in times.select(stable_key(times, "k", "t")).collect()]
    utc = keys()
    assert utc == [r[0] for r in times.select(F.conv(F.substring(F.md5(F.concat_ws("|", "k", F.unix_micros(F.col("t").cast("timestamp")).cast("string"))), 1, 15), 16, 10).cast("bigint")).collect()]
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert keys() == utc and len(set(utc)) == 3
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
