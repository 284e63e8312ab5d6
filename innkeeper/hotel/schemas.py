"""Declared schemas of the eight hourly source extracts."""

from pyspark.sql.types import (
    BooleanType, DateType, DecimalType, IntegerType, StringType, StructField, StructType, TimestampNTZType,
)

MONEY = DecimalType(12, 2)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


RAW_GUESTS = _schema(
    ("guest_id", StringType()), ("first_name", StringType()), ("last_name", StringType()),
    ("gender", StringType()), ("date_of_birth", DateType()), ("nationality", StringType()),
    ("country_of_residence", StringType()), ("is_active_in_source", BooleanType()),
    ("last_update", TimestampNTZType()), ("load_dttm", TimestampNTZType()))

RAW_ROOM_CATEGORIES = _schema(
    ("room_category_id", StringType()), ("category_name", StringType()), ("current_price", MONEY),
    ("is_active_in_source", BooleanType()), ("last_update", TimestampNTZType()),
    ("load_dttm", TimestampNTZType()))

RAW_MAINTENANCE_TYPES = _schema(
    ("maintenance_type_id", StringType()), ("type", StringType()), ("current_price", MONEY),
    ("additional_info", StringType()), ("last_update", TimestampNTZType()),
    ("is_active_in_source", BooleanType()), ("load_dttm", TimestampNTZType()))

RAW_BOOKINGS = _schema(
    ("booking_id", StringType()), ("status", StringType()), ("expected_length_of_stay", IntegerType()),
    ("last_update", TimestampNTZType()), ("load_dttm", TimestampNTZType()))

RAW_BOOKING_FACTS = _schema(
    ("guest_id", StringType()), ("room_category_id", StringType()), ("checkin_date", DateType()),
    ("checkout_date", DateType()), ("visit_purpose", StringType()), ("booking_id", StringType()),
    ("created_at", TimestampNTZType()), ("load_dttm", TimestampNTZType()))

RAW_STAYS = _schema(
    ("booking_id", StringType()), ("days_late", IntegerType()), ("days_extend", IntegerType()),
    ("rating", IntegerType()), ("total_paid", MONEY), ("total_nights", IntegerType()),
    ("created_at", TimestampNTZType()), ("load_dttm", TimestampNTZType()))

RAW_REVENUE = _schema(
    ("room_category_id", StringType()), ("date", DateType()), ("amount", MONEY),
    ("created_at", TimestampNTZType()), ("load_dttm", TimestampNTZType()))

RAW_MAINTENANCE_EXPENSES = _schema(
    ("room_category_id", StringType()), ("date", DateType()), ("amount", MONEY),
    ("maintenance_type_id", StringType()), ("created_at", TimestampNTZType()),
    ("is_unscheduled", BooleanType()), ("load_dttm", TimestampNTZType()))
