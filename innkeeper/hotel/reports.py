"""Operational jobs of the hotel warehouse: snapshots, checks, reconciliation,
incremental merges and source-side change operators.

Like :mod:`innkeeper.hotel.jobs`, each job takes (spark, folder of raw
extracts) plus keyword parameters and returns a DataFrame.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from innkeeper.functions.dates import local_time
from innkeeper.functions.numeric import exact_mean
from innkeeper.hotel import specs as H
from innkeeper.hotel.warehouse import HotelWarehouse
from innkeeper.operators import changes as C
from innkeeper.operators.arrivals import known_at, late_arrivals
from innkeeper.operators.facts import attach_version
from innkeeper.operators.quality import orphan_report, reject_counts
from innkeeper.operators.scd import (
    build_history, change_counts, current_versions, integrity_summary, latest_per_key, merge_history,
    overwrite_change_counts, upsert_latest, versions_as_of,
)
from innkeeper.sources.extracts import increment

# Default parameters of the parameterised jobs.
AS_OF_MOMENT = dt.datetime(2025, 1, 1)
MERGE_CUT = dt.datetime(2025, 1, 1)
EXTRACT_WINDOW = (dt.datetime(2024, 6, 1), dt.datetime(2024, 7, 1))
SAMPLE_SIZE, SAMPLE_SEED = 1000, 42
AGE_BANDS = (("18-30", 3), ("30-60", 5), ("60-90", 2))
RUN_AT = dt.datetime(2025, 4, 4, 0, 37)
SETTLE_AT = dt.datetime(2026, 1, 1)

GUEST_VALUES = ["guest_id", "first_name", "last_name", "gender", "date_of_birth", "nationality",
                "country_of_residence"]


def _wh(spark: SparkSession, folder: str) -> HotelWarehouse:
    return HotelWarehouse.from_folder(spark, folder)


def _union(frames: Sequence[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def current_guests(spark: SparkSession, folder: str) -> DataFrame:
    """The open version of every guest that is not deleted."""
    return current_versions(_wh(spark, folder).guests_dim).select(*GUEST_VALUES, "valid_from")


def guests_as_of(spark: SparkSession, folder: str, at: dt.datetime = AS_OF_MOMENT) -> DataFrame:
    """The guest dimension as it stood at ``at``."""
    return versions_as_of(_wh(spark, folder).guests_dim, at).select(*GUEST_VALUES, "valid_from", "valid_to")


def unresolved_fact_lookups(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted fact rows without a valid dimension version, kept for retry."""
    w = _wh(spark, folder)
    cols = ["booking_id", "guest_id", "room_category_id", "maintenance_type_id", "created_at", "load_dttm"]
    types = {"created_at": "timestamp_ntz", "load_dttm": "timestamp_ntz"}
    frames = []
    for fact in ("booking_fact", "revenue_fact", "maintenance_expense_fact"):
        un = w.loads()[fact].unresolved
        sel = [F.lit(H.FACTS[fact].source).alias("table_name")]
        sel += [F.col(c) if c in un.columns else F.lit(None).cast(types.get(c, "string")).alias(c) for c in cols]
        frames.append(un.select(*sel, "missing"))
    return _union(frames)


def referential_orphans(spark: SparkSession, folder: str) -> DataFrame:
    """Fact rows whose parent key appears in no source extract, per key value."""
    w = _wh(spark, folder)
    frames = [orphan_report(w.raw[name], name, chk.column, w.raw[chk.parent_table], chk.parent_column)
              for name in H.RAW_TABLES for chk in H.STAGE_SPECS[name].parents]
    return _union(frames)


def validation_reject_report(spark: SparkSession, folder: str) -> DataFrame:
    """Rows failing each staging rule, per raw table and rule (zeros included)."""
    w = _wh(spark, folder)
    return _union([reject_counts(w.staged[name].checked, H.STAGE_SPECS[name], name) for name in H.RAW_TABLES])


def dedupe_stage_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted booking facts without exact repeats inside one extract."""
    return _wh(spark, folder).accepted(H.BOOKING_FACTS).distinct()


def incremental_extract(spark: SparkSession, folder: str, lo: dt.datetime | None = EXTRACT_WINDOW[0],
                        hi: dt.datetime | None = EXTRACT_WINDOW[1]) -> DataFrame:
    """Booking fact extract rows with ``lo < created_at <= hi``."""
    return increment(_wh(spark, folder).raw[H.BOOKING_FACTS], "created_at", lo, hi)


def guest_history_as_of_batch(spark: SparkSession, folder: str, run_at: dt.datetime = RUN_AT) -> DataFrame:
    """The guest dimension as the warehouse run at ``run_at`` published it: what was
    known then, whatever has landed since.  :func:`guests_as_of` instead asks
    today's history which versions were valid at a moment."""
    return build_history(known_at(_wh(spark, folder).accepted(H.GUESTS), H.GUESTS_DIM.loaded_at, run_at), H.GUESTS_DIM)


def late_arrival_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per extract and landing day: rows landed, rows that came over an hour late,
    and those of them that were new, which selecting by source time misses."""
    w = _wh(spark, folder)
    keys = {H.GUESTS: "guest_id", H.ROOMS: "room_category_id", H.MTYPES: "maintenance_type_id", H.BOOKINGS: "booking_id",
            H.BOOKING_FACTS: "booking_id", H.STAYS: "booking_id"}
    return _union([late_arrivals(w.raw[name], [keys[name]] if name in keys else None, H.STAGE_SPECS[name].change_column, "load_dttm")
                   .select(F.lit(name).alias("table_name"), "*") for name in H.RAW_TABLES])


def guest_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Bookings, cancellations, stays, spending and ratings of every guest with a loaded booking."""
    w = _wh(spark, folder)
    booked = (w.booking_fact.groupBy("guest_sk", "booking_id").agg(F.max("checkout_date_id").alias("checkout"))
              .join(w.guests_dim.select("guest_sk", "guest_id"), "guest_sk")
              .groupBy("guest_id", "booking_id").agg(F.max("checkout").alias("checkout")))
    stays = w.stay_fact.groupBy("booking_id").agg(
        F.count(F.lit(1)).alias("stays"), F.sum("total_nights").alias("nights"), F.sum("total_paid").alias("paid"),
        F.sum("rating").alias("points"), F.count("rating").alias("ratings"))
    rows = booked.join(w.booking_dim.select("booking_id", "status"), "booking_id", "left").join(stays, "booking_id", "left")
    total = lambda c, kind="bigint": F.coalesce(F.sum(c), F.lit(0)).cast(kind)
    return rows.groupBy("guest_id").agg(
        F.count(F.lit(1)).alias("bookings"), F.count_if(F.col("status") == "cancelled").alias("cancelled"),
        total("stays").alias("stays"), total("nights").alias("nights"), total("paid", "decimal(22,2)").alias("total_paid"),
        exact_mean(F.sum("points"), F.sum("ratings")).alias("average_rating"),
        F.max(F.when(F.col("stays") > 0, F.col("checkout"))).alias("last_checkout_date_id"))


def stay_revenue_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """What guests paid for stays against recorded revenue, per room category and
    planned check-out date.  Stays whose booking names no single room and date
    are compared under NULL keys.  Both sides are summed before they meet, and
    meet by grouping, so a key that only one side has, or NULL, is kept."""
    w = _wh(spark, folder)
    keys = ["room_category_id", "date"]
    booked = (C.single_value_per_key(w.accepted(H.BOOKING_FACTS), "booking_id", "room_category_id", "checkout_date")
              .withColumnRenamed("checkout_date", "date"))
    per_booking = w.accepted(H.STAYS).groupBy("booking_id").agg(F.count(F.lit(1)).alias("n"), F.sum("total_paid").alias("amount"))
    stays = per_booking.join(booked, "booking_id", "left").select(*keys, F.col("n").alias("stays"), F.col("amount").alias("stay_amount"))
    paid = w.accepted(H.REVENUE).groupBy(*keys).agg(F.count(F.lit(1)).alias("payments"), F.sum("amount").alias("payment_amount"))
    both = stays.unionByName(paid, allowMissingColumns=True).groupBy(*keys)
    total = lambda c, kind: F.coalesce(F.sum(c), F.lit(0)).cast(kind).alias(c)
    sums = both.agg(total("stays", "bigint"), total("stay_amount", "decimal(22,2)"), total("payments", "bigint"), total("payment_amount", "decimal(22,2)"))
    return sums.withColumn("difference", (F.col("payment_amount") - F.col("stay_amount")).cast("decimal(22,2)"))


def history_integrity_check(spark: SparkSession, folder: str) -> DataFrame:
    """Well-formedness counts for each type 2 history."""
    w = _wh(spark, folder)
    return _union([integrity_summary(w.history(name), spec, name) for name, spec in
                   (("guests_dim", H.GUESTS_DIM), ("room_category_dim", H.ROOM_DIM),
                    ("room_maintenance_type_dim", H.MTYPE_DIM))])


def fact_load_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Per fact table: raw, accepted, loaded and unresolved row counts."""
    w = _wh(spark, folder)
    rows = []
    for fact, load in w.loads().items():
        source = H.FACTS[fact].source
        rows.append(F.struct(F.lit(fact).alias("table_name"),
                             w.raw[source].agg(F.count(F.lit(1))).scalar().cast("bigint").alias("read_rows"),
                             w.accepted(source).agg(F.count(F.lit(1))).scalar().cast("bigint").alias("accepted_rows"),
                             load.loaded.agg(F.count(F.lit(1))).scalar().cast("bigint").alias("loaded_rows"),
                             load.unresolved.agg(F.count(F.lit(1))).scalar().cast("bigint").alias("unresolved_rows")))
    return spark.range(1).select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def _split_at(df: DataFrame, cut: dt.datetime) -> tuple[DataFrame, DataFrame]:
    t = local_time(cut)
    return df.where(F.col("load_dttm") <= t), df.where(F.col("load_dttm") > t)


def merge_guest_history(spark: SparkSession, folder: str, cut: dt.datetime = MERGE_CUT) -> DataFrame:
    """The guest history built from rows landed up to ``cut``, merged with the rest."""
    staged = _wh(spark, folder).accepted(H.GUESTS)
    old, new = _split_at(staged, cut)
    existing = build_history(old, H.GUESTS_DIM)
    return merge_history(existing, staged, new, H.GUESTS_DIM)


def merge_booking_dim(spark: SparkSession, folder: str, cut: dt.datetime = MERGE_CUT) -> DataFrame:
    """The booking dimension up to ``cut`` upserted with later rows, with the change per key."""
    staged = _wh(spark, folder).accepted(H.BOOKINGS)
    old, new = _split_at(staged, cut)
    return upsert_latest(latest_per_key(old, H.BOOKING_DIM), new, H.BOOKING_DIM)


def load_change_counts(spark: SparkSession, folder: str, cut: dt.datetime = MERGE_CUT) -> DataFrame:
    """What loading the rows landed after ``cut`` changes, per dimension."""
    w = _wh(spark, folder)
    frames = []
    for name, spec in (("guests_dim", H.GUESTS_DIM), ("room_category_dim", H.ROOM_DIM),
                       ("room_maintenance_type_dim", H.MTYPE_DIM)):
        staged = w.accepted(H.HISTORY_SOURCE[name])
        old, _ = _split_at(staged, cut)
        frames.append(change_counts(build_history(old, spec), build_history(staged, spec), spec, name))
    staged = w.accepted(H.BOOKINGS)
    old, new = _split_at(staged, cut)
    frames.append(overwrite_change_counts(upsert_latest(latest_per_key(old, H.BOOKING_DIM), new, H.BOOKING_DIM),
                                          "booking_dim"))
    return _union(frames)


def sample_bookings(spark: SparkSession, folder: str, n: int = SAMPLE_SIZE, seed: int = SAMPLE_SEED) -> DataFrame:
    """Exact-size repeatable sample of bookings, the rest marked unsampled."""
    return C.sample_keys(_wh(spark, folder).booking_dim, "booking_id", n, seed)


def assign_weighted_category(spark: SparkSession, folder: str, seed: int = SAMPLE_SEED,
                             weights: Sequence[tuple[str, float]] = AGE_BANDS) -> DataFrame:
    """A weighted, repeatable label (default: an age band) per current guest."""
    guests = current_versions(_wh(spark, folder).guests_dim).select("guest_id")
    return C.assign_weighted(guests, "guest_id", weights, seed)


def settle_bookings(spark: SparkSession, folder: str, at: dt.datetime = SETTLE_AT) -> DataFrame:
    """Waiting bookings settled: checked in when a stay was recorded, else cancelled."""
    w = _wh(spark, folder)
    waiting = w.booking_dim.where(F.col("status") == "waiting")
    return C.settle(waiting, w.accepted(H.STAYS), "booking_id", at).select(
        "booking_id", "status", "expected_length_of_stay", "last_update")


def _room_price_at(w: HotelWarehouse, rows: DataFrame) -> DataFrame:
    lookup = H.Lookup("room", H.ROOM_DIM.table, "room_category_id", None)
    prices = w.room_category_dim.select("room_category_sk", "room_category_id", "valid_from", "valid_to",
                                        F.col("current_price").alias("price"))
    joined = attach_version(rows, prices.drop("price"), H.ROOM_DIM, lookup, "created_at")
    return joined.where(F.col("room_category_sk").isNotNull()).join(
        prices.select("room_category_sk", "price"), "room_category_sk").drop("room_category_sk")


def bill_stays(spark: SparkSession, folder: str) -> DataFrame:
    """Each accepted stay priced at its room's price when recorded, with the
    nights rule (expected length, plus the extension when the guest was at
    least that many days late) and its revenue dated at planned check-out."""
    w = _wh(spark, folder)
    booked = C.single_value_per_key(w.accepted(H.BOOKING_FACTS), "booking_id", "room_category_id", "checkout_date")
    stays = (w.accepted(H.STAYS).join(w.booking_dim.select("booking_id", "expected_length_of_stay"), "booking_id")
             .join(booked, "booking_id"))
    els = F.col("expected_length_of_stay")
    nights = F.when(F.col("days_late") < els, els).otherwise(els + F.col("days_extend"))
    priced = _room_price_at(w, stays.withColumn("nights", nights.cast("int")))
    return priced.select("booking_id", "room_category_id", "nights", "price",
                         (F.col("price") * F.col("nights")).cast("decimal(22,2)").alias("bill"),
                         F.col("checkout_date").alias("revenue_date"))


def audit_stay_billing(spark: SparkSession, folder: str) -> DataFrame:
    """Stays whose recorded payment differs from price at the time times recorded nights."""
    w = _wh(spark, folder)
    booked = C.single_value_per_key(w.accepted(H.BOOKING_FACTS), "booking_id", "room_category_id")
    priced = _room_price_at(w, w.accepted(H.STAYS).join(booked, "booking_id"))
    expected = (F.col("price") * F.col("total_nights")).cast("decimal(22,2)")
    return (priced.withColumn("expected_paid", expected).where(F.col("total_paid") != F.col("expected_paid"))
            .select("booking_id", "created_at", "total_nights", "total_paid", "price", "expected_paid",
                    (F.col("total_paid") - F.col("expected_paid")).cast("decimal(22,2)").alias("difference")))


def cost_maintenance(spark: SparkSession, folder: str) -> DataFrame:
    """Each accepted maintenance job priced at its type's price when recorded."""
    w = _wh(spark, folder)
    lookup = H.Lookup("type", H.MTYPE_DIM.table, "maintenance_type_id", None)
    types = w.room_maintenance_type_dim
    joined = attach_version(w.accepted(H.EXPENSES), types, H.MTYPE_DIM, lookup, "created_at")
    priced = joined.where(F.col("maintenance_type_sk").isNotNull()).join(
        types.select("maintenance_type_sk", F.col("current_price").alias("price")), "maintenance_type_sk")
    return priced.select("maintenance_type_id", "room_category_id", "created_at", "amount", "price",
                         (F.col("amount") == F.col("price")).alias("matches"))
