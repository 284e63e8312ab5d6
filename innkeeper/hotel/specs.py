"""Load configuration of the hotel warehouse."""

from __future__ import annotations

from innkeeper.hotel import schemas as S
from innkeeper.specs import FactSpec, HistorySpec, Lookup, OverwriteSpec, ParentCheck, StageSpec

GUESTS, ROOMS, MTYPES, BOOKINGS = "raw_guests", "raw_room_categories", "raw_maintenance_types", "raw_bookings"
BOOKING_FACTS, STAYS, REVENUE, EXPENSES = ("raw_booking_facts", "raw_stays", "raw_revenue",
                                           "raw_maintenance_expenses")

# Source extracts in staging order: dimensions first, then facts.
RAW_TABLES = (GUESTS, ROOMS, MTYPES, BOOKINGS, BOOKING_FACTS, STAYS, REVENUE, EXPENSES)

STAGE_SPECS: dict[str, StageSpec] = {
    GUESTS: StageSpec(GUESTS, S.RAW_GUESTS, date_columns=("date_of_birth", "last_update")),
    ROOMS: StageSpec(ROOMS, S.RAW_ROOM_CATEGORIES, date_columns=("last_update",),
                     non_negative=("current_price",)),
    MTYPES: StageSpec(MTYPES, S.RAW_MAINTENANCE_TYPES, date_columns=("last_update",),
                      non_negative=("current_price",)),
    BOOKINGS: StageSpec(BOOKINGS, S.RAW_BOOKINGS, date_columns=("last_update",),
                        non_negative=("expected_length_of_stay",)),
    BOOKING_FACTS: StageSpec(BOOKING_FACTS, S.RAW_BOOKING_FACTS,
                             date_columns=("checkin_date", "checkout_date", "created_at"),
                             parents=(ParentCheck("guest_id", GUESTS, "guest_id"),
                                      ParentCheck("room_category_id", ROOMS, "room_category_id")),
                             change_column="created_at"),
    STAYS: StageSpec(STAYS, S.RAW_STAYS, date_columns=("created_at",),
                     non_negative=("days_late", "days_extend", "rating", "total_paid", "total_nights"),
                     change_column="created_at"),
    REVENUE: StageSpec(REVENUE, S.RAW_REVENUE, date_columns=("date", "created_at"), non_negative=("amount",),
                       parents=(ParentCheck("room_category_id", ROOMS, "room_category_id"),),
                       change_column="created_at"),
    EXPENSES: StageSpec(EXPENSES, S.RAW_MAINTENANCE_EXPENSES, date_columns=("date", "created_at"),
                        non_negative=("amount",),
                        parents=(ParentCheck("room_category_id", ROOMS, "room_category_id"),
                                 ParentCheck("maintenance_type_id", MTYPES, "maintenance_type_id")),
                        change_column="created_at"),
}

GUESTS_DIM = HistorySpec("guests_dim", "guest_id",
                         ("first_name", "last_name", "gender", "date_of_birth", "nationality",
                          "country_of_residence"), "guest_sk")
ROOM_DIM = HistorySpec("room_category_dim", "room_category_id", ("category_name", "current_price"),
                       "room_category_sk")
MTYPE_DIM = HistorySpec("room_maintenance_type_dim", "maintenance_type_id",
                        ("type", "current_price", "additional_info"), "maintenance_type_sk")
BOOKING_DIM = OverwriteSpec("booking_dim", "booking_id", ("status", "expected_length_of_stay"))

HISTORIES = {GUESTS_DIM.table: GUESTS_DIM, ROOM_DIM.table: ROOM_DIM, MTYPE_DIM.table: MTYPE_DIM}
HISTORY_SOURCE = {GUESTS_DIM.table: GUESTS, ROOM_DIM.table: ROOMS, MTYPE_DIM.table: MTYPES}

BOOKING_FACT = FactSpec(
    "booking_fact", BOOKING_FACTS,
    lookups=(Lookup("guest", GUESTS_DIM.table, "guest_id", "guest_valid_from"),
             Lookup("room", ROOM_DIM.table, "room_category_id", "room_valid_from")),
    date_keys=(("checkin_date", "checkin_date_id"), ("checkout_date", "checkout_date_id")))
STAY_FACT = FactSpec("stay_fact", STAYS, row_id="stay_id")
REVENUE_FACT = FactSpec(
    "revenue_fact", REVENUE,
    lookups=(Lookup("room", ROOM_DIM.table, "room_category_id", "room_valid_from"),),
    date_keys=(("date", "date_id"),))
EXPENSE_FACT = FactSpec(
    "maintenance_expense_fact", EXPENSES,
    lookups=(Lookup("room", ROOM_DIM.table, "room_category_id", "room_valid_from"),
             Lookup("type", MTYPE_DIM.table, "maintenance_type_id", "type_valid_from")),
    date_keys=(("date", "date_id"),))

FACTS = {f.table: f for f in (BOOKING_FACT, STAY_FACT, REVENUE_FACT, EXPENSE_FACT)}

# Output columns of each fact table, in order.
FACT_COLUMNS = {
    "booking_fact": ["visit_purpose", "booking_id", "checkin_date_id", "checkout_date_id", "guest_sk",
                     "room_category_sk", "guest_valid_from", "room_valid_from"],
    "stay_fact": ["stay_id", "booking_id", "days_late", "days_extend", "rating", "total_paid", "total_nights"],
    "revenue_fact": ["amount", "date_id", "room_category_sk", "room_valid_from"],
    "maintenance_expense_fact": ["amount", "is_unscheduled", "date_id", "room_category_sk",
                                 "maintenance_type_sk", "room_valid_from", "type_valid_from"],
}
