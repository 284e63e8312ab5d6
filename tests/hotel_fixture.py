"""A hand-sized hotel: two guests, two room categories, four bookings."""

import datetime as dt
from decimal import Decimal

from innkeeper.hotel import schemas as S
from innkeeper.hotel import specs as H

T = dt.datetime(2024, 1, 1)
MADE = dt.datetime(2024, 5, 1)
LOAD = dt.datetime(2024, 5, 1, 1)


def raw_tables(spark):
    # Guests, rooms and bookings are made up for the test.
    guests = [("g1", "Anna", "Berg", "Female", dt.date(2000, 2, 29), "German", "Germany", True, T, T),
              ("g2", "Paul", "Roy", "Male", dt.date(1990, 6, 15), "French", "France", True, T, T)]
    rooms = [("standard", "standard", Decimal("100.00"), True, T, T),
             ("suite", "suite", Decimal("250.00"), True, T, T)]
    mtypes = [("lock", "lock replacement", Decimal("25.00"), "no info", T, True, T)]
    bookings = [("b1", "checked_in", 2, MADE, LOAD), ("b2", "checked_in", 1, MADE, LOAD),
                ("b3", "checked_in", 1, MADE, LOAD), ("b4", "cancelled", 1, MADE, LOAD)]
    facts = [("g1", "standard", dt.date(2024, 5, 31), dt.date(2024, 6, 2), "business", "b1", MADE, LOAD),
             ("g2", "standard", dt.date(2024, 6, 1), dt.date(2024, 6, 2), "leisure", "b2", MADE, LOAD),
             ("g1", "suite", dt.date(2024, 6, 3), dt.date(2024, 6, 4), "business", "b3", MADE, LOAD),
             ("g2", "suite", dt.date(2024, 6, 1), dt.date(2024, 6, 2), "leisure", "b4", MADE, LOAD)]
    stays = [("b1", 0, 0, 2, Decimal("200.00"), 2, MADE, LOAD), ("b2", 0, 0, 5, Decimal("100.00"), 1, MADE, LOAD),
             ("b3", 0, 1, 4, Decimal("250.00"), 1, MADE, LOAD)]
    revenue = [("standard", dt.date(2024, 6, 2), Decimal("200.00"), MADE, LOAD),
               ("standard", dt.date(2024, 6, 2), Decimal("100.00"), MADE, LOAD),
               ("suite", dt.date(2024, 6, 4), Decimal("250.00"), MADE, LOAD)]
    expenses = [("standard", dt.date(2024, 5, 31), Decimal("25.00"), "lock", MADE, True, LOAD)]
    data = {H.GUESTS: (guests, S.RAW_GUESTS), H.ROOMS: (rooms, S.RAW_ROOM_CATEGORIES),
            H.MTYPES: (mtypes, S.RAW_MAINTENANCE_TYPES), H.BOOKINGS: (bookings, S.RAW_BOOKINGS),
            H.BOOKING_FACTS: (facts, S.RAW_BOOKING_FACTS), H.STAYS: (stays, S.RAW_STAYS),
            H.REVENUE: (revenue, S.RAW_REVENUE), H.EXPENSES: (expenses, S.RAW_MAINTENANCE_EXPENSES)}
    return {name: spark.createDataFrame(rows, schema) for name, (rows, schema) in data.items()}
