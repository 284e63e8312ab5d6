"""The 27 reporting marts of the hotel warehouse.

Each mart is a function of a star schema ``w`` (any object exposing the
warehouse tables as attributes, such as :class:`HotelWarehouse` or a
published warehouse version) that returns a DataFrame.  Joins are inner and
dimensions are joined by surrogate key, so attributes are those valid when
the fact was recorded.

Facts are aggregated on their join keys before they meet a dimension: the
result is the same as joining row by row, the shuffles carry one row per key
instead of one per fact, and a hot key (the walk-in house account) is
combined map-side instead of landing in one task.  Where two facts are joined
(stays to bookings), both sides are first reduced to counts per booking, and
the counts are multiplied.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from innkeeper.functions.dates import completed_years, date_from_key
from innkeeper.functions.numeric import exact_mean, exact_round_ratio
from innkeeper.operators.intervals import coverage_by_day
from innkeeper.operators.joins import BROADCAST_MAX_ROWS, checked_broadcast
from innkeeper.operators.summaries import Summary, add_up, summarise

# ---------------------------------------------------------------- helpers


def _calendar(w, *cols: str) -> DataFrame:
    """The calendar, broadcast: its size is fixed by its date range."""
    cal = w.date_dim.select("date_id", *cols)
    days = (w.calendar_end - w.calendar_start).days + 1
    return F.broadcast(cal) if days <= BROADCAST_MAX_ROWS else cal


def _small(w, name: str, *cols: str) -> DataFrame:
    """A small dimension, broadcast behind a size check (shared when ``w`` offers one)."""
    if hasattr(w, "small_dimension"):
        return w.small_dimension(name).select(*cols)
    return checked_broadcast(getattr(w, name).select(*cols))


def _rooms(w) -> DataFrame:
    return _small(w, "room_category_dim", "room_category_sk", "category_name")


def _mtypes(w) -> DataFrame:
    return _small(w, "room_maintenance_type_dim", "maintenance_type_sk", "type")


def _guests(w, *cols: str) -> DataFrame:
    return w.guests_dim.select("guest_sk", *cols)


def _stays_per_booking(w, **extra) -> DataFrame:
    """Stay facts reduced to one row per booking: ``n_s`` stays plus sums."""
    aggs = [F.count(F.lit(1)).alias("n_s")] + [expr.alias(name) for name, expr in extra.items()]
    return w.stay_fact.groupBy("booking_id").agg(*aggs)


def _bookings_by(w, *cols: str) -> DataFrame:
    """Booking facts reduced to counts ``n_b`` per booking and ``cols``."""
    return w.booking_fact.groupBy("booking_id", *cols).agg(F.count(F.lit(1)).alias("n_b"))


def _stay_booking(w, *book_cols: str, **stay_sums) -> DataFrame:
    """Stays joined to booking facts on booking_id as weighted rows:
    ``n`` = joined row count for each (booking, book_cols...).  A warehouse
    that has published its wide table of stays is read there instead."""
    if hasattr(w, "stay_detail"):
        sums = [expr.alias(name) for name, expr in stay_sums.items()]
        return w.stay_detail.groupBy(*book_cols).agg(F.count(F.lit(1)).alias("n"), F.lit(1).alias("n_b"), *sums)
    s = _stays_per_booking(w, **stay_sums)
    b = _bookings_by(w, *book_cols)
    j = b.join(s, "booking_id")
    return j.withColumn("n", F.col("n_s") * F.col("n_b"))


def _occupancy(weights: DataFrame, w, groups: list[str] | None = None) -> DataFrame:
    """Daily coverage of weighted check-in/check-out intervals over the calendar."""
    lo = F.lit(w.calendar_start)
    hi = F.lit(w.calendar_end)
    cov = coverage_by_day(weights, date_from_key(F.col("checkin_date_id")),
                          date_from_key(F.col("checkout_date_id")), lo, hi, groups, F.col("n"))
    return cov


def _with_calendar_day(cov: DataFrame, w, *cols: str) -> DataFrame:
    cal = w.date_dim.select("date_id", F.col("full_date").alias("day"), *cols)
    days = (w.calendar_end - w.calendar_start).days + 1
    cal = F.broadcast(cal) if days <= BROADCAST_MAX_ROWS else cal
    return cov.join(cal, "day")


def _share(part, total, places: int = 3):
    return exact_round_ratio(part, total, places, multiplier=100)


# Summaries that a refresh keeps up to date.  Their keys are surrogate keys, so a
# renamed category or guest changes no summary.
SUMMARIES = {
    "revenue_summary": Summary("revenue_fact", ("date_id", "room_category_sk"), "amount"),
    "expense_summary": Summary("maintenance_expense_fact", ("date_id", "room_category_sk", "maintenance_type_sk", "is_unscheduled"), "amount"),
    "booked_days_summary": Summary("booking_fact", ("checkin_date_id", "checkout_date_id")),
    "guest_room_summary": Summary("booking_fact", ("guest_sk", "room_category_sk")),
    "rating_summary": Summary("stay_fact", ("rating",)),
}


def _totals(w, fact: str, *keys: str) -> DataFrame:
    """Rows ``n`` of a fact per ``keys``, and the sum ``s`` of its amount, from a
    published summary where the warehouse has one."""
    for name, summary in SUMMARIES.items():
        if summary.fact == fact and set(keys) <= set(summary.keys):
            if hasattr(w, name):
                return add_up(getattr(w, name), *keys)
            return summarise(getattr(w, fact), keys, summary.amount)
    raise ValueError(f"no summary of {fact} by {keys}")


# Columns of the wide table of stays that dashboards read.
STAY_DETAIL = ["stay_id", "booking_id", "guest_id", "nationality", "country_of_residence", "category_name", "visit_purpose",
               "checkin_date_id", "checkout_date_id", "expected_length_of_stay", "days_late", "days_extend", "stay_length",
               "total_nights", "rating", "total_paid"]


def stay_detail(w) -> DataFrame:
    """One wide row per stay and delivery of its booking, with guest and room
    values valid when the booking was created, and both surrogate keys.

    ``expected_length_of_stay`` and ``stay_length`` (expected, extended, less
    late days) are NULL when the booking has no dimension row.
    """
    length = F.col("expected_length_of_stay") + F.col("days_extend") - F.col("days_late")
    rows = (w.stay_fact.join(w.booking_fact.select("booking_id", "guest_sk", "room_category_sk", "visit_purpose", "checkin_date_id", "checkout_date_id"), "booking_id")
            .join(w.booking_dim.select("booking_id", "expected_length_of_stay"), "booking_id", "left")
            .join(_guests(w, "guest_id", "nationality", "country_of_residence"), "guest_sk").join(_rooms(w), "room_category_sk"))
    return rows.withColumn("stay_length", length.cast("int")).select(*STAY_DETAIL, "guest_sk", "room_category_sk")


# ---------------------------------------------------------------- marts


def avg_rating(w) -> DataFrame:
    """Mean rating over all loaded stays, unrounded; NULL without stays."""
    known = _totals(w, "stay_fact", "rating").where(F.col("rating").isNotNull())
    agg = known.agg(F.sum(F.col("rating") * F.col("n")).alias("s"), F.sum("n").alias("n"))
    return agg.select(exact_mean(F.col("s"), F.col("n")).alias("average_rating"))


def revenue_and_stays_prct_by_room_type(w) -> DataFrame:
    """Revenue and paid stays per room category name, with shares of all revenue."""
    total = _totals(w, "revenue_fact")
    total_amount, total_rows = total.select("s").scalar(), total.select("n").scalar()
    per_sk = _totals(w, "revenue_fact", "room_category_sk")
    per_name = per_sk.join(_rooms(w), "room_category_sk").groupBy("category_name").agg(
        F.sum("s").alias("income"), F.sum("n").alias("total_stays"))
    return per_name.select(
        "category_name", _share(F.col("income"), total_amount).alias("percentage_of_total_income"),
        F.col("income").cast("decimal(22,2)").alias("income"),
        _share(F.col("total_stays"), total_rows).alias("percentage_of_total_stays"),
        F.col("total_stays").cast("bigint").alias("total_stays"))


def _revenue_by_calendar(w, attr: str) -> DataFrame:
    per_day = _totals(w, "revenue_fact", "date_id")
    return per_day.join(_calendar(w, attr), "date_id").groupBy(attr).agg(
        F.sum("s").alias("revenue"), F.sum("n").alias("n"))


def revenue_and_stays_prct_by_month(w) -> DataFrame:
    """Revenue and paid stays per month name (all years), with shares of all revenue."""
    total = _totals(w, "revenue_fact")
    total_amount, total_rows = total.select("s").scalar(), total.select("n").scalar()
    g = _revenue_by_calendar(w, "month_name")
    return g.select("month_name", _share(F.col("revenue"), total_amount).alias("percentage_of_total_income"),
                    F.col("revenue").cast("decimal(22,2)").alias("revenue"),
                    _share(F.col("n"), total_rows).alias("percentage_of_total_stays"),
                    F.col("n").cast("bigint").alias("stays_count"))


def repeat_booking_percentage(w) -> DataFrame:
    """Share (in %, 2 places) of staying guests with more than one distinct stay.

    A guest has two distinct stays exactly when the smallest and largest
    stay ids over all its versions differ, so only a min and a max travel per
    booking and per guest version.
    """
    if hasattr(w, "stay_detail"):
        per_guest = w.stay_detail.groupBy("guest_id").agg(F.min("stay_id").alias("lo"), F.max("stay_id").alias("hi"))
    else:
        per_booking = w.stay_fact.groupBy("booking_id").agg(F.min("stay_id").alias("lo"), F.max("stay_id").alias("hi"))
        sk_of_booking = w.booking_fact.select("booking_id", "guest_sk").distinct()
        per_sk = sk_of_booking.join(per_booking, "booking_id").groupBy("guest_sk").agg(
            F.min("lo").alias("lo"), F.max("hi").alias("hi"))
        per_guest = per_sk.join(_guests(w, "guest_id"), "guest_sk").groupBy("guest_id").agg(
            F.min("lo").alias("lo"), F.max("hi").alias("hi"))
    agg = per_guest.agg(F.count_if(F.col("lo") != F.col("hi")).alias("repeat"), F.count(F.lit(1)).alias("all"))
    return agg.select(exact_round_ratio(F.col("repeat"), F.col("all"), 2, 100).alias("repeat_booking_percentage"))


def stay_rate(w) -> DataFrame:
    """Share (in %, 3 places) of bookings whose status is exactly 'checked_in'."""
    agg = w.booking_dim.agg(F.count_if(F.col("status") == "checked_in").alias("ok"), F.count(F.lit(1)).alias("all"))
    return agg.select(exact_round_ratio(F.col("ok"), F.col("all"), 3, 100).alias("stay_rate_percentage"))


def active_guests_number(w) -> DataFrame:
    """Distinct guests with a loaded booking."""
    sks = _totals(w, "booking_fact", "guest_sk")
    ids = sks.join(_guests(w, "guest_id"), "guest_sk").select("guest_id").distinct()
    return ids.agg(F.count(F.lit(1)).cast("bigint").alias("active_guests_count"))


def active_guests_number_approx(w, relative_sd: float = 0.005) -> DataFrame:
    """HyperLogLog++ estimate of :func:`active_guests_number` for very large
    volumes: one sketch per task, merged; repeats never inflate it."""
    sks = w.booking_fact.select("guest_sk").distinct()
    ids = sks.join(_guests(w, "guest_id"), "guest_sk")
    return ids.agg(F.approx_count_distinct("guest_id", relative_sd).cast("double")
                   .alias("approx_active_guests_count"))


def total_revenue(w) -> DataFrame:
    """Sum of all loaded revenue; the column is named ``sum``."""
    return _totals(w, "revenue_fact").select(F.col("s").cast("decimal(22,2)").alias("sum"))


def total_stays(w) -> DataFrame:
    """Number of distinct stay ids; the column is named ``count``."""
    return w.stay_fact.agg(F.count_distinct("stay_id").cast("bigint").alias("count"))


def _monthly(fact: str, w, name: str, *keys: str) -> DataFrame:
    per = _totals(w, fact, "date_id", *keys)
    j = per.join(_calendar(w, "month_name"), "date_id")
    if "room_category_sk" in keys:
        j = j.join(_rooms(w), "room_category_sk")
        return j.groupBy("month_name", "category_name").agg(F.sum("s").cast("decimal(22,2)").alias(name))
    return j.groupBy("month_name").agg(F.sum("s").cast("decimal(22,2)").alias(name))


def revenue_expenses_by_month(w) -> DataFrame:
    """Revenue and maintenance cost per month name, months with both only."""
    rev = _monthly("revenue_fact", w, "month_revenue")
    exp = _monthly("maintenance_expense_fact", w, "month_expenses")
    return rev.join(exp, "month_name").select("month_name", "month_revenue", "month_expenses")


def daily_occupancy(w) -> DataFrame:
    """Stays in house per calendar day (check-out day included); empty days absent."""
    weights = _stay_booking(w, "checkin_date_id", "checkout_date_id")
    cov = _occupancy(weights, w)
    return _with_calendar_day(cov, w).select("date_id", F.col("day").alias("full_date"),
                                            F.col("covered").cast("bigint").alias("stays_in_house"))


def daily_occupancy_by_category(w) -> DataFrame:
    """Stays in house per calendar day and room category name."""
    weights = _stay_booking(w, "checkin_date_id", "checkout_date_id", "room_category_sk")
    named = weights.join(_rooms(w), "room_category_sk")
    cov = _occupancy(named, w, ["category_name"])
    return _with_calendar_day(cov, w).select(
        "date_id", F.col("day").alias("full_date"), "category_name",
        F.col("covered").cast("bigint").alias("stays_in_house"))


def _mean_daily_stays(w, *attrs: str) -> DataFrame:
    weights = _stay_booking(w, "checkin_date_id", "checkout_date_id")
    days = _with_calendar_day(_occupancy(weights, w), w, *attrs)
    g = days.groupBy(*attrs).agg(F.sum("covered").alias("s"), F.count(F.lit(1)).alias("d"))
    return g.select(*attrs, exact_round_ratio(F.col("s"), F.col("d"), 2).alias("avg_stays"))


def avg_stays_by_season(w) -> DataFrame:
    """Mean daily stays in house per season, over days with at least one stay."""
    return _mean_daily_stays(w, "season")


def avg_stays_by_month(w) -> DataFrame:
    """Mean daily stays in house per month name, over days with at least one stay."""
    return _mean_daily_stays(w, "month_name")


def occupancy_by_month_and_year(w) -> DataFrame:
    """Mean daily stays in house per calendar month of each year, over days
    with at least one stay.  Unlike :func:`avg_stays_by_month`, a month is
    kept apart by year, so seasonal trends across years stay visible."""
    return _mean_daily_stays(w, "year", "month", "month_name")


def occupancy_by_category_and_year(w) -> DataFrame:
    """Mean daily stays in house per room category name and year, over the
    days on which that category had at least one stay: which category
    carries occupancy from one year to the next."""
    daily = daily_occupancy_by_category(w).withColumn("year", F.year("full_date"))
    g = daily.groupBy("year", "category_name").agg(F.sum("stays_in_house").alias("s"),
                                                   F.count(F.lit(1)).alias("d"))
    return g.select("year", "category_name", exact_round_ratio(F.col("s"), F.col("d"), 2).alias("avg_stays"))


def revenue_prct_by_season(w) -> DataFrame:
    """Revenue per season and its share of all revenue."""
    total_amount = _totals(w, "revenue_fact").select("s").scalar()
    g = _revenue_by_calendar(w, "season")
    return g.select("season", F.col("revenue").cast("decimal(22,2)").alias("revenue"),
                    _share(F.col("revenue"), total_amount).alias("percentage_of_total_revenue"))


def avg_stays_weekend_and_non_weekend(w) -> DataFrame:
    """Mean daily booked guests on weekend and other days, cancelled included."""
    weights = _totals(w, "booking_fact", "checkin_date_id", "checkout_date_id")
    days = _with_calendar_day(_occupancy(weights, w), w, "is_weekend")
    wk, other = F.col("is_weekend"), ~F.col("is_weekend")
    agg = days.agg(F.sum(F.when(wk, F.col("covered"))).alias("ws"), F.count_if(wk).alias("wd"),
                   F.sum(F.when(other, F.col("covered"))).alias("os"), F.count_if(other).alias("od"))
    return agg.select(exact_round_ratio(F.col("ws"), F.col("wd"), 2).alias("avg_weekend"),
                      exact_round_ratio(F.col("os"), F.col("od"), 2).alias("avg_not_weekend"))


def revenue_expenses_by_room_month(w) -> DataFrame:
    """Revenue and maintenance cost per month name and room category, where both exist."""
    rev = _monthly("revenue_fact", w, "room_type_revenue", "room_category_sk")
    exp = _monthly("maintenance_expense_fact", w, "room_type_expenses", "room_category_sk")
    return rev.join(exp, ["month_name", "category_name"]).select(
        "month_name", "category_name", "room_type_revenue", "room_type_expenses")


def _unscheduled(w, *keys: str) -> DataFrame:
    return _totals(w, "maintenance_expense_fact", *keys, "is_unscheduled").where(F.col("is_unscheduled"))


def unscheduled_maintenance_by_room_mtype(w) -> DataFrame:
    """Unscheduled maintenance cost and count per room category and type."""
    per = _unscheduled(w, "room_category_sk", "maintenance_type_sk")
    j = per.join(_rooms(w), "room_category_sk").join(_mtypes(w), "maintenance_type_sk")
    return j.groupBy("category_name", F.col("type").alias("maintenance_type")).agg(
        F.sum("s").cast("decimal(22,2)").alias("unscheduled_maintenance_sum"),
        F.sum("n").cast("bigint").alias("unscheduled_maintenance_count"))


def unscheduled_maintenance_by_type(w) -> DataFrame:
    """Unscheduled maintenance cost and count per maintenance type."""
    per = _unscheduled(w, "maintenance_type_sk")
    return per.join(_mtypes(w), "maintenance_type_sk").groupBy("type").agg(
        F.sum("s").cast("decimal(22,2)").alias("unscheduled_maintenance_sum"),
        F.sum("n").cast("bigint").alias("unscheduled_maintenance_count"))


def maintenance_sum_by_type(w) -> DataFrame:
    """Total maintenance cost per maintenance type."""
    per = _totals(w, "maintenance_expense_fact", "maintenance_type_sk")
    return per.join(_mtypes(w), "maintenance_type_sk").groupBy("type").agg(
        F.sum("s").cast("decimal(22,2)").alias("total_amount"))


def most_popular_room_by_month(w) -> DataFrame:
    """Stay-days per month name and room category, every pair with any."""
    daily = daily_occupancy_by_category(w)
    cal = _calendar(w, "month_name")
    return daily.join(cal, "date_id").groupBy("month_name", "category_name").agg(
        F.sum("stays_in_house").cast("bigint").alias("cnt"))


def room_preferences_by_nationality(w) -> DataFrame:
    """Bookings per guest nationality and room category, cancelled included."""
    per = _totals(w, "booking_fact", "guest_sk", "room_category_sk")
    j = per.join(_guests(w, "nationality"), "guest_sk").join(_rooms(w), "room_category_sk")
    return j.groupBy("nationality", "category_name").agg(F.sum("n").cast("bigint").alias("cnt"))


def _stay_lengths(w, by: str) -> DataFrame:
    """Per value of booking column ``by``: stays ``n`` of bookings with a known
    length, their actual days ``len``, and what was ``paid``."""
    if hasattr(w, "stay_detail"):
        return w.stay_detail.where(F.col("stay_length").isNotNull()).groupBy(by).agg(
            F.count(F.lit(1)).alias("n"), F.sum("stay_length").alias("len"), F.sum("total_paid").alias("paid"))
    s = _stays_per_booking(w, el=F.sum(F.col("days_extend").cast("bigint") - F.col("days_late")),
                           paid=F.sum("total_paid"))
    d = w.booking_dim.select("booking_id", "expected_length_of_stay")
    j = _bookings_by(w, by).join(s, "booking_id").join(d, "booking_id")
    per = j.select(by, (F.col("n_s") * F.col("n_b")).alias("n"),
                   ((F.col("el") + F.col("n_s") * F.col("expected_length_of_stay")) * F.col("n_b")).alias("len"),
                   (F.col("paid") * F.col("n_b")).alias("paid"))
    return per.groupBy(by).agg(F.sum("n").alias("n"), F.sum("len").alias("len"), F.sum("paid").alias("paid"))


def avg_stays_and_bill_by_country(w) -> DataFrame:
    """Mean actual stay length (2 places) and mean bill (3 places) per country."""
    per_sk = _stay_lengths(w, "guest_sk")
    g = per_sk.join(_guests(w, "country_of_residence"), "guest_sk").groupBy("country_of_residence").agg(
        F.sum("n").alias("n"), F.sum("len").alias("len"), F.sum("paid").alias("paid"))
    return g.select("country_of_residence", exact_round_ratio(F.col("len"), F.col("n"), 2).alias("avg_stay"),
                    exact_round_ratio(F.col("paid"), F.col("n"), 3).alias("avg_bill"))


def age_distribution(w, as_of: dt.date | None = None) -> DataFrame:
    """Current guest versions per completed year of age on ``as_of`` (default today)."""
    day = F.lit(as_of) if as_of else F.current_date()
    cur = w.guests_dim.where(F.col("is_active"))
    return cur.groupBy(completed_years(F.col("date_of_birth"), day).alias("age")).agg(
        F.count(F.lit(1)).cast("bigint").alias("number"))


def most_common_nationality_for_room(w) -> DataFrame:
    """Per room category, the nationality with the most stays; ties all kept."""
    j = _stay_booking(w, "room_category_sk", "guest_sk")
    per = j.groupBy("room_category_sk", "guest_sk").agg(F.sum("n").alias("n"))
    named = per.join(_rooms(w), "room_category_sk").join(_guests(w, "nationality"), "guest_sk")
    counts = named.groupBy("category_name", "nationality").agg(F.sum("n").alias("n"))
    top = F.max("n").over(Window.partitionBy("category_name"))
    return counts.withColumn("_top", top).where(F.col("n") == F.col("_top")).select("category_name", "nationality")


def bad_rating_percentage_by_room(w) -> DataFrame:
    """Per room category, the unrounded fraction of stays rated below 3 (only categories with any)."""
    j = _stay_booking(w, "room_category_sk", bad=F.count_if(F.col("rating") < 3))
    per = j.groupBy("room_category_sk").agg(F.sum("n").alias("n"), F.sum(F.col("bad") * F.col("n_b")).alias("bad"))
    g = per.join(_rooms(w), "room_category_sk").groupBy("category_name").agg(
        F.sum("n").alias("n"), F.sum("bad").alias("bad"))
    return g.where(F.col("bad") > 0).select("category_name", exact_mean(F.col("bad"), F.col("n"))
                                            .alias("bad_rating_percentage"))


def room_choice_by_visit_purpose(w) -> DataFrame:
    """Stays per visit purpose and room category."""
    j = _stay_booking(w, "room_category_sk", "visit_purpose")
    per = j.groupBy("room_category_sk", "visit_purpose").agg(F.sum("n").alias("n"))
    return per.join(_rooms(w), "room_category_sk").groupBy("visit_purpose", "category_name").agg(
        F.sum("n").cast("bigint").alias("cnt"))


def most_common_purpose_for_country(w) -> DataFrame:
    """Stays per guest country of residence and visit purpose, every pair."""
    j = _stay_booking(w, "guest_sk", "visit_purpose")
    per = j.groupBy("guest_sk", "visit_purpose").agg(F.sum("n").alias("n"))
    return per.join(_guests(w, "country_of_residence"), "guest_sk").groupBy(
        "country_of_residence", "visit_purpose").agg(F.sum("n").cast("bigint").alias("cnt"))


def avg_stay_by_purpose(w) -> DataFrame:
    """Mean actual stay length per visit purpose, unrounded."""
    g = _stay_lengths(w, "visit_purpose")
    return g.select("visit_purpose", exact_mean(F.col("len"), F.col("n")).alias("avg_stay"))


def most_common_month_by_purpose(w) -> DataFrame:
    """Stays per visit purpose and planned check-out month name, every pair."""
    j = _stay_booking(w, "visit_purpose", "checkout_date_id")
    per = j.groupBy("visit_purpose", F.col("checkout_date_id").alias("date_id")).agg(F.sum("n").alias("n"))
    return per.join(_calendar(w, "month_name"), "date_id").groupBy("visit_purpose", "month_name").agg(
        F.sum("n").cast("bigint").alias("cnt"))


# The published marts, in refresh order.
MARTS = {
    "avg_rating": avg_rating,
    "revenue_and_stays_prct_by_room_type": revenue_and_stays_prct_by_room_type,
    "revenue_and_stays_prct_by_month": revenue_and_stays_prct_by_month,
    "repeat_booking_percentage": repeat_booking_percentage,
    "stay_rate": stay_rate,
    "active_guests_number": active_guests_number,
    "total_revenue": total_revenue,
    "total_stays": total_stays,
    "revenue_expenses_by_month": revenue_expenses_by_month,
    "avg_stays_by_season": avg_stays_by_season,
    "avg_stays_by_month": avg_stays_by_month,
    "revenue_prct_by_season": revenue_prct_by_season,
    "avg_stays_weekend_and_non_weekend": avg_stays_weekend_and_non_weekend,
    "revenue_expenses_by_room_month": revenue_expenses_by_room_month,
    "unscheduled_maintenance_by_room_mtype": unscheduled_maintenance_by_room_mtype,
    "unscheduled_maintenance_by_type": unscheduled_maintenance_by_type,
    "maintenance_sum_by_type": maintenance_sum_by_type,
    "most_popular_room_by_month": most_popular_room_by_month,
    "room_preferences_by_nationality": room_preferences_by_nationality,
    "avg_stays_and_bill_by_country": avg_stays_and_bill_by_country,
    "age_distribution": age_distribution,
    "most_common_nationality_for_room": most_common_nationality_for_room,
    "bad_rating_percentage_by_room": bad_rating_percentage_by_room,
    "room_choice_by_visit_purpose": room_choice_by_visit_purpose,
    "most_common_purpose_for_country": most_common_purpose_for_country,
    "avg_stay_by_purpose": avg_stay_by_purpose,
    "most_common_month_by_purpose": most_common_month_by_purpose,
}
