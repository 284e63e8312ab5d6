"""Hotel warehouse jobs as functions of (spark, folder of raw extracts).

Each function plans one result over the whole extracts in ``folder`` and
returns it as a DataFrame; nothing is collected.  The staging, dimension and
fact jobs return the rows their load would write; the mart jobs return the
mart.  Runs that write versioned tables live in :mod:`innkeeper.plans`.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from innkeeper.hotel import marts as M
from innkeeper.hotel import specs as H
from innkeeper.hotel.warehouse import HotelWarehouse


def warehouse(spark: SparkSession, folder: str, **kwargs) -> HotelWarehouse:
    return HotelWarehouse.from_folder(spark, folder, **kwargs)


# ------------------------------------------------------------------ staging

def _stage(table: str):
    def job(spark: SparkSession, folder: str) -> DataFrame:
        return warehouse(spark, folder).accepted(table)
    job.__name__ = f"stage_{table.removeprefix('raw_')}"
    job.__doc__ = f"Accepted rows of {table}, columns unchanged."
    return job


stage_guests = _stage(H.GUESTS)
stage_room_categories = _stage(H.ROOMS)
stage_maintenance_types = _stage(H.MTYPES)
stage_bookings = _stage(H.BOOKINGS)
stage_booking_facts = _stage(H.BOOKING_FACTS)
stage_stays = _stage(H.STAYS)
stage_revenue = _stage(H.REVENUE)
stage_maintenance_expenses = _stage(H.EXPENSES)


# --------------------------------------------------------------- dimensions

def load_guests_dim(spark: SparkSession, folder: str) -> DataFrame:
    """Type 2 guest history from all accepted guest versions."""
    return warehouse(spark, folder).guests_dim


def load_room_category_dim(spark: SparkSession, folder: str) -> DataFrame:
    """Type 2 room category history."""
    return warehouse(spark, folder).room_category_dim


def load_maintenance_type_dim(spark: SparkSession, folder: str) -> DataFrame:
    """Type 2 maintenance type history."""
    return warehouse(spark, folder).room_maintenance_type_dim


def load_booking_dim(spark: SparkSession, folder: str) -> DataFrame:
    """Type 1 booking dimension: the latest landed status per booking."""
    return warehouse(spark, folder).booking_dim


# -------------------------------------------------------------------- facts

def load_booking_fact(spark: SparkSession, folder: str) -> DataFrame:
    return warehouse(spark, folder).booking_fact


def load_stay_fact(spark: SparkSession, folder: str) -> DataFrame:
    return warehouse(spark, folder).stay_fact


def load_revenue_fact(spark: SparkSession, folder: str) -> DataFrame:
    return warehouse(spark, folder).revenue_fact


def load_maintenance_expense_fact(spark: SparkSession, folder: str) -> DataFrame:
    return warehouse(spark, folder).maintenance_expense_fact


# -------------------------------------------------------------------- marts

def _mart(name: str):
    fn = M.MARTS[name]

    def job(spark: SparkSession, folder: str) -> DataFrame:
        return fn(warehouse(spark, folder))
    job.__name__ = name
    job.__doc__ = fn.__doc__
    return job


avg_rating = _mart("avg_rating")
revenue_and_stays_prct_by_room_type = _mart("revenue_and_stays_prct_by_room_type")
revenue_and_stays_prct_by_month = _mart("revenue_and_stays_prct_by_month")
repeat_booking_percentage = _mart("repeat_booking_percentage")
stay_rate = _mart("stay_rate")
active_guests_number = _mart("active_guests_number")
total_revenue = _mart("total_revenue")
total_stays = _mart("total_stays")
revenue_expenses_by_month = _mart("revenue_expenses_by_month")
avg_stays_by_season = _mart("avg_stays_by_season")
avg_stays_by_month = _mart("avg_stays_by_month")


def occupancy_by_month_and_year(spark: SparkSession, folder: str) -> DataFrame:
    """Mean daily stays in house per (year, month), from the raw extracts."""
    return M.occupancy_by_month_and_year(warehouse(spark, folder))


def occupancy_by_category_and_year(spark: SparkSession, folder: str) -> DataFrame:
    """Mean daily stays in house per (year, room category), from the raw extracts."""
    return M.occupancy_by_category_and_year(warehouse(spark, folder))


revenue_prct_by_season = _mart("revenue_prct_by_season")
avg_stays_weekend_and_non_weekend = _mart("avg_stays_weekend_and_non_weekend")
revenue_expenses_by_room_month = _mart("revenue_expenses_by_room_month")
unscheduled_maintenance_by_room_mtype = _mart("unscheduled_maintenance_by_room_mtype")
unscheduled_maintenance_by_type = _mart("unscheduled_maintenance_by_type")
maintenance_sum_by_type = _mart("maintenance_sum_by_type")
most_popular_room_by_month = _mart("most_popular_room_by_month")
room_preferences_by_nationality = _mart("room_preferences_by_nationality")
avg_stays_and_bill_by_country = _mart("avg_stays_and_bill_by_country")
most_common_nationality_for_room = _mart("most_common_nationality_for_room")
bad_rating_percentage_by_room = _mart("bad_rating_percentage_by_room")
room_choice_by_visit_purpose = _mart("room_choice_by_visit_purpose")
most_common_purpose_for_country = _mart("most_common_purpose_for_country")
avg_stay_by_purpose = _mart("avg_stay_by_purpose")
most_common_month_by_purpose = _mart("most_common_month_by_purpose")

def age_distribution(spark: SparkSession, folder: str, as_of: dt.date | None = None) -> DataFrame:
    """Current guest versions per completed year of age on ``as_of`` (default today)."""
    return M.age_distribution(warehouse(spark, folder), as_of)


def daily_occupancy(spark: SparkSession, folder: str) -> DataFrame:
    return M.daily_occupancy(warehouse(spark, folder))


def daily_occupancy_by_category(spark: SparkSession, folder: str) -> DataFrame:
    return M.daily_occupancy_by_category(warehouse(spark, folder))


def active_guests_number_approx(spark: SparkSession, folder: str) -> DataFrame:
    return M.active_guests_number_approx(warehouse(spark, folder))
