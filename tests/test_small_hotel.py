"""Marts of a hand-sized hotel against hand-derived results."""

import datetime as dt

import pytest

from innkeeper.hotel import marts as M
from innkeeper.hotel.warehouse import HotelWarehouse
from tests.hotel_fixture import raw_tables


@pytest.fixture(scope="module")
def w(spark):
    return HotelWarehouse(spark, raw_tables(spark))


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_single_value_marts(w):
    assert M.avg_rating(w).first()[0] == pytest.approx(11 / 3)
    assert M.repeat_booking_percentage(w).first()[0] == 50.0
    assert M.stay_rate(w).first()[0] == 75.0
    assert M.active_guests_number(w).first()[0] == 2
    assert float(M.total_revenue(w).first()[0]) == 550.0
    assert M.total_stays(w).first()[0] == 3


def test_revenue_share_by_room(w):
    got = [(r[0], r[1], float(r[2]), r[3], r[4]) for r in rows(M.revenue_and_stays_prct_by_room_type(w))]
    assert got == [("standard", 54.545, 300.0, 66.667, 2), ("suite", 45.455, 250.0, 33.333, 1)]


def test_months_without_both_sides_drop(w):
    assert M.revenue_expenses_by_month(w).count() == 0
    assert M.revenue_expenses_by_room_month(w).count() == 0


def test_occupancy_means(w):
    assert rows(M.avg_stays_by_season(w)) == [("Spring", 1.0), ("Summer", 1.5)]
    assert rows(M.avg_stays_by_month(w)) == [("June     ", 1.5), ("May      ", 1.0)]
    assert rows(M.occupancy_by_month_and_year(w)) == [(2024, 5, "May      ", 1.0), (2024, 6, "June     ", 1.5)]
    # standard: b1 (May 31 - Jun 2) and b2 (Jun 1 - 2) give 1 + 2 + 2 stays over
    # 3 days; suite: b3 (Jun 3 - 4) gives 1 + 1 over 2 days.
    assert [(r[0], r[1], float(r[2])) for r in rows(M.occupancy_by_category_and_year(w))] == [
        (2024, "standard", 1.67), (2024, "suite", 1.0)]
    assert rows(M.avg_stays_weekend_and_non_weekend(w)) == [(3.0, 1.0)]


def test_stay_days_per_room_and_month(w):
    assert rows(M.most_popular_room_by_month(w)) == [("June     ", "standard", 4), ("June     ", "suite", 2),
                                                     ("May      ", "standard", 1)]


def test_country_means(w):
    assert rows(M.avg_stays_and_bill_by_country(w)) == [("France", 1.0, 100.0), ("Germany", 2.0, 225.0)]


def test_ages(w):
    assert rows(M.age_distribution(w, dt.date(2025, 2, 28))) == [(24, 1), (34, 1)]


def test_top_nationality_keeps_ties(w):
    assert rows(M.most_common_nationality_for_room(w)) == [("standard", "French"), ("standard", "German"),
                                                           ("suite", "German")]


def test_bad_rating_fraction(w):
    assert rows(M.bad_rating_percentage_by_room(w)) == [("standard", 0.5)]


def test_unscheduled_maintenance(w):
    got = [(a, b, float(c), d) for a, b, c, d in rows(M.unscheduled_maintenance_by_room_mtype(w))]
    assert got == [("standard", "lock replacement", 25.0, 1)]
