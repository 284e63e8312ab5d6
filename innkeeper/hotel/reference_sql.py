"""Reference SQL (DuckDB dialect) for the hotel jobs.

Each constant states, in plain row-level SQL over the raw extracts (views
named like the extracts), what one job returns.  Tests run these with DuckDB
and compare the results with the Spark jobs.  The SQL is written directly
from the warehouse rules, without the pre-aggregation the Spark plans use.
"""

from __future__ import annotations

SENTINEL = "TIMESTAMP '9999-12-31 23:59:59'"


def _key(*parts: str) -> str:
    """The surrogate-key expression: 15 hex digits of md5 of '|'-joined text."""
    return "('0x' || substr(md5(concat_ws('|', " + ", ".join(parts) + ")), 1, 15))::BIGINT"


def _ratio(n: str, d: str, places: int, mult: int = 1) -> str:
    """round(mult * n / d, places), halves away from zero, exact on integers."""
    nn = f"CAST(({n}) * 10000 AS HUGEINT)"
    dd = f"CAST(({d}) * 10000 AS HUGEINT)"
    scale = 2 * mult * 10 ** places
    return (f"(CASE WHEN {dd} = 0 THEN NULL ELSE sign({nn}) * sign({dd}) * "
            f"((abs({nn}) * {scale} + abs({dd})) // (2 * abs({dd})))::DOUBLE / {10 ** places} END)")


def _not_null(*cols: str) -> str:
    return " AND ".join(f"{c} IS NOT NULL" for c in cols)


def _history(name: str, source: str, key: str, tracked: list[str], sk: str) -> str:
    order = ", ".join(f"{c} DESC" for c in ["load_dttm", *tracked, "is_active_in_source"])
    lags = ", ".join(f"lag({c}) OVER w AS p_{c}" for c in tracked)
    differs = " OR ".join(f"{c} IS DISTINCT FROM p_{c}" for c in tracked)
    cols = ", ".join(tracked)
    return f"""
{name}_events AS (
    SELECT {key}, last_update AS ts, {cols}, is_active_in_source AS live
    FROM acc_{source}
    QUALIFY row_number() OVER (PARTITION BY {key}, last_update ORDER BY {order}) = 1
),
{name}_changes AS (
    SELECT * FROM (
        SELECT *, lag(live) OVER w AS p_live, {lags}, row_number() OVER w AS pos
        FROM {name}_events WINDOW w AS (PARTITION BY {key} ORDER BY ts)
    ) WHERE CASE WHEN pos = 1 THEN live WHEN live <> p_live THEN TRUE WHEN NOT live THEN FALSE
                 ELSE ({differs}) END
),
{name} AS (
    SELECT {_key(key, 'CAST(epoch_us(valid_from) AS VARCHAR)')} AS {sk}, {key}, {cols},
           valid_from, valid_to, is_active
    FROM (
        SELECT *, ts AS valid_from, coalesce(lead(ts) OVER w, {SENTINEL}) AS valid_to,
               lead(ts) OVER w IS NULL AS is_active
        FROM {name}_changes WINDOW w AS (PARTITION BY {key} ORDER BY ts)
    ) WHERE live
)"""


def _date_id(c: str) -> str:
    return f"CAST(year({c}) * 10000 + month({c}) * 100 + day({c}) AS INTEGER)"


GUEST_COLS = ["guest_id", "first_name", "last_name", "gender", "date_of_birth", "nationality",
              "country_of_residence", "is_active_in_source", "last_update", "load_dttm"]
ROOM_COLS = ["room_category_id", "category_name", "current_price", "is_active_in_source", "last_update", "load_dttm"]
MTYPE_COLS = ["maintenance_type_id", "type", "current_price", "additional_info", "last_update",
              "is_active_in_source", "load_dttm"]
BOOKING_COLS = ["booking_id", "status", "expected_length_of_stay", "last_update", "load_dttm"]
BOOKING_FACT_COLS = ["guest_id", "room_category_id", "checkin_date", "checkout_date", "visit_purpose", "booking_id",
                     "created_at", "load_dttm"]
STAY_COLS = ["booking_id", "days_late", "days_extend", "rating", "total_paid", "total_nights", "created_at",
             "load_dttm"]
REVENUE_COLS = ["room_category_id", "date", "amount", "created_at", "load_dttm"]
EXPENSE_COLS = ["room_category_id", "date", "amount", "maintenance_type_id", "created_at", "is_unscheduled",
                "load_dttm"]

GUEST_PARENT = "EXISTS (SELECT 1 FROM raw_guests p WHERE p.guest_id = x.guest_id)"
ROOM_PARENT = "EXISTS (SELECT 1 FROM raw_room_categories p WHERE p.room_category_id = x.room_category_id)"
MTYPE_PARENT = "EXISTS (SELECT 1 FROM raw_maintenance_types p WHERE p.maintenance_type_id = x.maintenance_type_id)"

_STAY_KEY = _key("booking_id", "CAST(days_late AS VARCHAR)", "CAST(days_extend AS VARCHAR)",
                 "CAST(rating AS VARCHAR)", "CAST(total_paid AS VARCHAR)", "CAST(total_nights AS VARCHAR)",
                 "CAST(epoch_us(created_at) AS VARCHAR)", "CAST(epoch_us(load_dttm) AS VARCHAR)",
                 "CAST(row_number() OVER (PARTITION BY " + ", ".join(STAY_COLS) + ") - 1 AS VARCHAR)")

# The whole warehouse as common table expressions: accepted stage rows, the
# four dimensions, the calendar and the four facts.
WAREHOUSE = f"""
acc_raw_guests AS (SELECT * FROM raw_guests WHERE {_not_null(*GUEST_COLS)}),
acc_raw_room_categories AS (SELECT * FROM raw_room_categories WHERE {_not_null(*ROOM_COLS)} AND current_price >= 0),
acc_raw_maintenance_types AS (
    SELECT * FROM raw_maintenance_types WHERE {_not_null(*MTYPE_COLS)} AND current_price >= 0),
acc_raw_bookings AS (SELECT * FROM raw_bookings WHERE {_not_null(*BOOKING_COLS)} AND expected_length_of_stay >= 0),
acc_raw_booking_facts AS (
    SELECT * FROM raw_booking_facts x WHERE {_not_null(*BOOKING_FACT_COLS)} AND {GUEST_PARENT} AND {ROOM_PARENT}),
acc_raw_stays AS (
    SELECT * FROM raw_stays WHERE {_not_null(*STAY_COLS)} AND days_late >= 0 AND days_extend >= 0 AND rating >= 0
      AND total_paid >= 0 AND total_nights >= 0),
acc_raw_revenue AS (SELECT * FROM raw_revenue x WHERE {_not_null(*REVENUE_COLS)} AND amount >= 0 AND {ROOM_PARENT}),
acc_raw_maintenance_expenses AS (
    SELECT * FROM raw_maintenance_expenses x WHERE {_not_null(*EXPENSE_COLS)} AND amount >= 0
      AND {ROOM_PARENT} AND {MTYPE_PARENT}),
{_history("guests_dim", "raw_guests", "guest_id",
          ["first_name", "last_name", "gender", "date_of_birth", "nationality", "country_of_residence"], "guest_sk")},
{_history("room_category_dim", "raw_room_categories", "room_category_id", ["category_name", "current_price"],
          "room_category_sk")},
{_history("room_maintenance_type_dim", "raw_maintenance_types", "maintenance_type_id",
          ["type", "current_price", "additional_info"], "maintenance_type_sk")},
booking_dim AS (
    SELECT booking_id, status, expected_length_of_stay FROM acc_raw_bookings
    QUALIFY row_number() OVER (PARTITION BY booking_id
        ORDER BY load_dttm DESC, last_update DESC, status DESC, expected_length_of_stay DESC) = 1
),
date_dim AS (
    SELECT {_date_id('d')} AS date_id, d AS full_date, year(d) AS year, 'Q' || quarter(d) AS quarter,
           month(d) AS month, rpad(monthname(d), 9, ' ') AS month_name, day(d) AS day_of_month,
           isodow(d) AS day_of_week, rpad(dayname(d), 9, ' ') AS day_name, weekofyear(d) AS week_of_year,
           isodow(d) IN (6, 7) AS is_weekend,
           CASE WHEN month(d) IN (12, 1, 2) THEN 'Winter' WHEN month(d) IN (3, 4, 5) THEN 'Spring'
                WHEN month(d) IN (6, 7, 8) THEN 'Summer' ELSE 'Autumn' END AS season
    FROM (SELECT CAST(range AS DATE) AS d FROM range(DATE '2020-01-01', DATE '2028-01-01', INTERVAL 1 DAY))
),
booking_fact_all AS (
    SELECT f.*, g.guest_sk, r.room_category_sk, g.valid_from AS guest_valid_from, r.valid_from AS room_valid_from
    FROM acc_raw_booking_facts f
    LEFT JOIN guests_dim g ON g.guest_id = f.guest_id AND g.valid_from <= f.created_at AND f.created_at < g.valid_to
    LEFT JOIN room_category_dim r ON r.room_category_id = f.room_category_id
         AND r.valid_from <= f.created_at AND f.created_at < r.valid_to
),
booking_fact AS (
    SELECT visit_purpose, booking_id, {_date_id('checkin_date')} AS checkin_date_id,
           {_date_id('checkout_date')} AS checkout_date_id, guest_sk, room_category_sk, guest_valid_from,
           room_valid_from
    FROM booking_fact_all WHERE guest_sk IS NOT NULL AND room_category_sk IS NOT NULL
),
stay_fact AS (
    SELECT {_STAY_KEY} AS stay_id, booking_id, days_late, days_extend, rating, total_paid, total_nights
    FROM acc_raw_stays
),
revenue_fact_all AS (
    SELECT f.*, r.room_category_sk, r.valid_from AS room_valid_from
    FROM acc_raw_revenue f
    LEFT JOIN room_category_dim r ON r.room_category_id = f.room_category_id
         AND r.valid_from <= f.created_at AND f.created_at < r.valid_to
),
revenue_fact AS (
    SELECT amount, {_date_id('date')} AS date_id, room_category_sk, room_valid_from
    FROM revenue_fact_all WHERE room_category_sk IS NOT NULL
),
maintenance_expense_fact_all AS (
    SELECT f.*, r.room_category_sk, t.maintenance_type_sk, r.valid_from AS room_valid_from,
           t.valid_from AS type_valid_from
    FROM acc_raw_maintenance_expenses f
    LEFT JOIN room_category_dim r ON r.room_category_id = f.room_category_id
         AND r.valid_from <= f.created_at AND f.created_at < r.valid_to
    LEFT JOIN room_maintenance_type_dim t ON t.maintenance_type_id = f.maintenance_type_id
         AND t.valid_from <= f.created_at AND f.created_at < t.valid_to
),
maintenance_expense_fact AS (
    SELECT amount, is_unscheduled, {_date_id('date')} AS date_id, room_category_sk, maintenance_type_sk,
           room_valid_from, type_valid_from
    FROM maintenance_expense_fact_all WHERE room_category_sk IS NOT NULL AND maintenance_type_sk IS NOT NULL
),
stay_booking AS (
    SELECT s.*, b.visit_purpose, b.checkin_date_id, b.checkout_date_id, b.guest_sk, b.room_category_sk
    FROM stay_fact s JOIN booking_fact b ON b.booking_id = s.booking_id
),
stay_days AS (
    SELECT d.date_id, d.full_date, count(*) AS n
    FROM stay_booking sb JOIN date_dim d ON d.date_id BETWEEN sb.checkin_date_id AND sb.checkout_date_id
    GROUP BY d.date_id, d.full_date
)
"""


def with_warehouse(body: str) -> str:
    """A complete query: the warehouse expressions followed by ``body``."""
    return "WITH " + WAREHOUSE.strip() + "\n" + body.strip()


MART_BODIES = {
    "avg_rating": "SELECT CAST(avg(rating) AS DOUBLE) AS average_rating FROM stay_fact",
    "revenue_and_stays_prct_by_room_type": f"""
        SELECT r.category_name,
               {_ratio('sum(f.amount)', '(SELECT sum(amount) FROM revenue_fact)', 3, 100)} AS percentage_of_total_income,
               sum(f.amount) AS income,
               {_ratio('count(*)', '(SELECT count(*) FROM revenue_fact)', 3, 100)} AS percentage_of_total_stays,
               count(*) AS total_stays
        FROM revenue_fact f JOIN room_category_dim r ON r.room_category_sk = f.room_category_sk
        GROUP BY r.category_name""",
    "revenue_and_stays_prct_by_month": f"""
        SELECT d.month_name,
               {_ratio('sum(f.amount)', '(SELECT sum(amount) FROM revenue_fact)', 3, 100)} AS percentage_of_total_income,
               sum(f.amount) AS revenue,
               {_ratio('count(*)', '(SELECT count(*) FROM revenue_fact)', 3, 100)} AS percentage_of_total_stays,
               count(*) AS stays_count
        FROM revenue_fact f JOIN date_dim d ON d.date_id = f.date_id
        GROUP BY d.month_name""",
    "repeat_booking_percentage": f"""
        SELECT {_ratio('count(*) FILTER (WHERE n > 1)', 'count(*)', 2, 100)} AS repeat_booking_percentage
        FROM (SELECT g.guest_id, count(DISTINCT sb.stay_id) AS n
              FROM stay_booking sb JOIN guests_dim g ON g.guest_sk = sb.guest_sk GROUP BY g.guest_id)""",
    "stay_rate": f"""
        SELECT {_ratio("count(*) FILTER (WHERE status = 'checked_in')", 'count(*)', 3, 100)} AS stay_rate_percentage
        FROM booking_dim""",
    "active_guests_number": """
        SELECT count(DISTINCT g.guest_id) AS active_guests_count
        FROM booking_fact b JOIN guests_dim g ON g.guest_sk = b.guest_sk""",
    "total_revenue": "SELECT sum(amount) AS sum FROM revenue_fact",
    "total_stays": "SELECT count(DISTINCT stay_id) AS count FROM stay_fact",
    "revenue_expenses_by_month": """
        SELECT r.month_name, r.month_revenue, e.month_expenses
        FROM (SELECT d.month_name, sum(f.amount) AS month_revenue FROM revenue_fact f
              JOIN date_dim d ON d.date_id = f.date_id GROUP BY d.month_name) r
        JOIN (SELECT d.month_name, sum(f.amount) AS month_expenses FROM maintenance_expense_fact f
              JOIN date_dim d ON d.date_id = f.date_id GROUP BY d.month_name) e ON e.month_name = r.month_name""",
    "avg_stays_by_season": f"""
        SELECT d.season, {_ratio('sum(s.n)', 'count(*)', 2)} AS avg_stays
        FROM stay_days s JOIN date_dim d ON d.date_id = s.date_id GROUP BY d.season""",
    "avg_stays_by_month": f"""
        SELECT d.month_name, {_ratio('sum(s.n)', 'count(*)', 2)} AS avg_stays
        FROM stay_days s JOIN date_dim d ON d.date_id = s.date_id GROUP BY d.month_name""",
    "occupancy_by_month_and_year": f"""
        SELECT d.year, d.month, d.month_name, {_ratio('sum(s.n)', 'count(*)', 2)} AS avg_stays
        FROM stay_days s JOIN date_dim d ON d.date_id = s.date_id GROUP BY d.year, d.month, d.month_name""",
    "occupancy_by_category_and_year": f"""
        SELECT year, category_name, {_ratio('sum(n)', 'count(*)', 2)} AS avg_stays
        FROM (SELECT d.date_id, d.year, c.category_name, count(*) AS n
              FROM stay_booking sb JOIN room_category_dim c ON c.room_category_sk = sb.room_category_sk
              JOIN date_dim d ON d.date_id BETWEEN sb.checkin_date_id AND sb.checkout_date_id
              GROUP BY d.date_id, d.year, c.category_name)
        GROUP BY year, category_name""",
    "revenue_prct_by_season": f"""
        SELECT d.season, sum(f.amount) AS revenue,
               {_ratio('sum(f.amount)', '(SELECT sum(amount) FROM revenue_fact)', 3, 100)} AS percentage_of_total_revenue
        FROM revenue_fact f JOIN date_dim d ON d.date_id = f.date_id GROUP BY d.season""",
    "avg_stays_weekend_and_non_weekend": f"""
        SELECT {_ratio('sum(n) FILTER (WHERE is_weekend)', 'count(*) FILTER (WHERE is_weekend)', 2)} AS avg_weekend,
               {_ratio('sum(n) FILTER (WHERE NOT is_weekend)', 'count(*) FILTER (WHERE NOT is_weekend)', 2)}
                   AS avg_not_weekend
        FROM (SELECT d.date_id, d.is_weekend, count(*) AS n
              FROM booking_fact b JOIN date_dim d ON d.date_id BETWEEN b.checkin_date_id AND b.checkout_date_id
              GROUP BY d.date_id, d.is_weekend)""",
    "revenue_expenses_by_room_month": """
        SELECT r.month_name, r.category_name, r.room_type_revenue, e.room_type_expenses
        FROM (SELECT d.month_name, c.category_name, sum(f.amount) AS room_type_revenue FROM revenue_fact f
              JOIN date_dim d ON d.date_id = f.date_id JOIN room_category_dim c ON c.room_category_sk = f.room_category_sk
              GROUP BY d.month_name, c.category_name) r
        JOIN (SELECT d.month_name, c.category_name, sum(f.amount) AS room_type_expenses FROM maintenance_expense_fact f
              JOIN date_dim d ON d.date_id = f.date_id JOIN room_category_dim c ON c.room_category_sk = f.room_category_sk
              GROUP BY d.month_name, c.category_name) e
          ON e.month_name = r.month_name AND e.category_name = r.category_name""",
    "unscheduled_maintenance_by_room_mtype": """
        SELECT c.category_name, t.type AS maintenance_type, sum(f.amount) AS unscheduled_maintenance_sum,
               count(*) AS unscheduled_maintenance_count
        FROM maintenance_expense_fact f JOIN room_category_dim c ON c.room_category_sk = f.room_category_sk
        JOIN room_maintenance_type_dim t ON t.maintenance_type_sk = f.maintenance_type_sk
        WHERE f.is_unscheduled GROUP BY c.category_name, t.type""",
    "unscheduled_maintenance_by_type": """
        SELECT t.type, sum(f.amount) AS unscheduled_maintenance_sum, count(*) AS unscheduled_maintenance_count
        FROM maintenance_expense_fact f JOIN room_maintenance_type_dim t ON t.maintenance_type_sk = f.maintenance_type_sk
        WHERE f.is_unscheduled GROUP BY t.type""",
    "maintenance_sum_by_type": """
        SELECT t.type, sum(f.amount) AS total_amount
        FROM maintenance_expense_fact f JOIN room_maintenance_type_dim t ON t.maintenance_type_sk = f.maintenance_type_sk
        GROUP BY t.type""",
    "most_popular_room_by_month": """
        SELECT d.month_name, c.category_name, count(*) AS cnt
        FROM stay_booking sb JOIN room_category_dim c ON c.room_category_sk = sb.room_category_sk
        JOIN date_dim d ON d.date_id BETWEEN sb.checkin_date_id AND sb.checkout_date_id
        GROUP BY d.month_name, c.category_name""",
    "room_preferences_by_nationality": """
        SELECT g.nationality, c.category_name, count(*) AS cnt
        FROM booking_fact b JOIN guests_dim g ON g.guest_sk = b.guest_sk
        JOIN room_category_dim c ON c.room_category_sk = b.room_category_sk
        GROUP BY g.nationality, c.category_name""",
    "avg_stays_and_bill_by_country": f"""
        SELECT g.country_of_residence,
               {_ratio('sum(bd.expected_length_of_stay + s.days_extend - s.days_late)', 'count(*)', 2)} AS avg_stay,
               {_ratio('sum(s.total_paid)', 'count(*)', 3)} AS avg_bill
        FROM stay_fact s JOIN booking_dim bd ON bd.booking_id = s.booking_id
        JOIN booking_fact b ON b.booking_id = s.booking_id JOIN guests_dim g ON g.guest_sk = b.guest_sk
        GROUP BY g.country_of_residence""",
    "age_distribution": """
        SELECT CAST(year(CURRENT_DATE) - year(date_of_birth)
                    - CASE WHEN month(CURRENT_DATE) * 100 + day(CURRENT_DATE)
                                < month(date_of_birth) * 100 + day(date_of_birth) THEN 1 ELSE 0 END AS INTEGER) AS age,
               count(*) AS number
        FROM guests_dim WHERE is_active GROUP BY 1""",
    "most_common_nationality_for_room": """
        SELECT category_name, nationality FROM (
            SELECT c.category_name, g.nationality, count(*) AS n,
                   max(count(*)) OVER (PARTITION BY c.category_name) AS top
            FROM stay_booking sb JOIN room_category_dim c ON c.room_category_sk = sb.room_category_sk
            JOIN guests_dim g ON g.guest_sk = sb.guest_sk GROUP BY c.category_name, g.nationality
        ) WHERE n = top""",
    "bad_rating_percentage_by_room": """
        SELECT c.category_name,
               CAST(count(*) FILTER (WHERE sb.rating < 3) AS DOUBLE) / count(*) AS bad_rating_percentage
        FROM stay_booking sb JOIN room_category_dim c ON c.room_category_sk = sb.room_category_sk
        GROUP BY c.category_name HAVING count(*) FILTER (WHERE sb.rating < 3) > 0""",
    "room_choice_by_visit_purpose": """
        SELECT sb.visit_purpose, c.category_name, count(*) AS cnt
        FROM stay_booking sb JOIN room_category_dim c ON c.room_category_sk = sb.room_category_sk
        GROUP BY sb.visit_purpose, c.category_name""",
    "most_common_purpose_for_country": """
        SELECT g.country_of_residence, sb.visit_purpose, count(*) AS cnt
        FROM stay_booking sb JOIN guests_dim g ON g.guest_sk = sb.guest_sk
        GROUP BY g.country_of_residence, sb.visit_purpose""",
    "avg_stay_by_purpose": """
        SELECT sb.visit_purpose,
               CAST(sum(bd.expected_length_of_stay + sb.days_extend - sb.days_late) AS DOUBLE) / count(*) AS avg_stay
        FROM stay_booking sb JOIN booking_dim bd ON bd.booking_id = sb.booking_id
        GROUP BY sb.visit_purpose""",
    "most_common_month_by_purpose": """
        SELECT sb.visit_purpose, d.month_name, count(*) AS cnt
        FROM stay_booking sb JOIN date_dim d ON d.date_id = sb.checkout_date_id
        GROUP BY sb.visit_purpose, d.month_name""",
}

WAREHOUSE_BODIES = {
    "stage_guests": "SELECT * FROM acc_raw_guests",
    "stage_room_categories": "SELECT * FROM acc_raw_room_categories",
    "stage_maintenance_types": "SELECT * FROM acc_raw_maintenance_types",
    "stage_bookings": "SELECT * FROM acc_raw_bookings",
    "stage_booking_facts": "SELECT * FROM acc_raw_booking_facts",
    "stage_stays": "SELECT * FROM acc_raw_stays",
    "stage_revenue": "SELECT * FROM acc_raw_revenue",
    "stage_maintenance_expenses": "SELECT * FROM acc_raw_maintenance_expenses",
    "load_guests_dim": "SELECT * FROM guests_dim",
    "load_room_category_dim": "SELECT * FROM room_category_dim",
    "load_maintenance_type_dim": "SELECT * FROM room_maintenance_type_dim",
    "load_booking_dim": "SELECT * FROM booking_dim",
    "load_booking_fact": "SELECT * FROM booking_fact",
    "load_stay_fact": "SELECT * FROM stay_fact",
    "load_revenue_fact": "SELECT * FROM revenue_fact",
    "load_maintenance_expense_fact": "SELECT * FROM maintenance_expense_fact",
    "daily_occupancy": "SELECT date_id, full_date, n AS stays_in_house FROM stay_days",
    "daily_occupancy_by_category": """
        SELECT d.date_id, d.full_date, c.category_name, count(*) AS stays_in_house
        FROM stay_booking sb JOIN room_category_dim c ON c.room_category_sk = sb.room_category_sk
        JOIN date_dim d ON d.date_id BETWEEN sb.checkin_date_id AND sb.checkout_date_id
        GROUP BY d.date_id, d.full_date, c.category_name""",
}

REFERENCE_SQL = {name: with_warehouse(body) for name, body in {**WAREHOUSE_BODIES, **MART_BODIES}.items()}

# ---------------------------------------------------------------- operations

CUT = "TIMESTAMP '2025-01-01 00:00:00'"

BEFORE_CUT = f""",
acc_raw_guests_before AS (SELECT * FROM acc_raw_guests WHERE load_dttm <= {CUT}),
acc_raw_room_categories_before AS (SELECT * FROM acc_raw_room_categories WHERE load_dttm <= {CUT}),
acc_raw_maintenance_types_before AS (SELECT * FROM acc_raw_maintenance_types WHERE load_dttm <= {CUT}),
{_history("guests_before", "raw_guests_before", "guest_id",
          ["first_name", "last_name", "gender", "date_of_birth", "nationality", "country_of_residence"], "guest_sk")},
{_history("rooms_before", "raw_room_categories_before", "room_category_id", ["category_name", "current_price"],
          "room_category_sk")},
{_history("mtypes_before", "raw_maintenance_types_before", "maintenance_type_id",
          ["type", "current_price", "additional_info"], "maintenance_type_sk")},
booking_before AS (
    SELECT booking_id, status, expected_length_of_stay FROM acc_raw_bookings WHERE load_dttm <= {CUT}
    QUALIFY row_number() OVER (PARTITION BY booking_id
        ORDER BY load_dttm DESC, last_update DESC, status DESC, expected_length_of_stay DESC) = 1
)
"""


def _with_before(body: str) -> str:
    return "WITH " + WAREHOUSE.strip() + BEFORE_CUT + "\n" + body.strip()


def _history_counts(name: str, after: str, before: str, key: str) -> str:
    return f"""
    SELECT '{name}' AS table_name, inserted, closed, removed, 0 AS updated, inserted + closed AS records_processed
    FROM (SELECT count(*) FILTER (WHERE b.{key} IS NULL) AS inserted,
                 count(*) FILTER (WHERE a.{key} IS NOT NULL AND b.{key} IS NOT NULL
                                  AND (a.valid_to <> b.valid_to OR a.is_active <> b.is_active)) AS closed,
                 count(*) FILTER (WHERE a.{key} IS NULL) AS removed
          FROM {after} a FULL JOIN {before} b ON a.{key} = b.{key} AND a.valid_from = b.valid_from)"""


def _integrity(name: str, key: str, sk: str) -> str:
    return f"""
    SELECT '{name}' AS table_name, count(*) AS versions, count(DISTINCT {key}) AS keys,
      (SELECT count(DISTINCT a.{key}) FROM (SELECT *, row_number() OVER () AS rid FROM {name}) a
         JOIN (SELECT *, row_number() OVER () AS rid FROM {name}) b
           ON a.{key} = b.{key} AND a.rid <> b.rid AND a.valid_from < b.valid_to AND b.valid_from < a.valid_to
          AND a.valid_from < a.valid_to AND b.valid_from < b.valid_to) AS overlapping_keys,
      (SELECT count(*) FROM (SELECT {key} FROM {name} WHERE is_active GROUP BY {key} HAVING count(*) > 1))
          AS multi_active_keys,
      count(*) FILTER (WHERE valid_from >= valid_to) AS empty_versions,
      (SELECT count(*) FROM (SELECT {sk} FROM {name} GROUP BY {sk} HAVING count(*) > 1)) AS duplicate_sks
    FROM {name}"""


def _orphans(table: str, column: str, parent: str) -> str:
    return f"""
    SELECT '{table}' AS table_name, '{column}' AS key_column, {column} AS key_value, count(*) AS orphan_rows
    FROM {table} x WHERE {column} IS NOT NULL
      AND NOT EXISTS (SELECT 1 FROM {parent} p WHERE p.{column} = x.{column})
    GROUP BY {column}"""


def _rule_rows(table: str, cols: list[str], dates: list[str], nums: list[str], parents: list[str]) -> str:
    parts = [f"SELECT '{table}' AS table_name, 'null' AS rule, count(*) FILTER (WHERE "
             + " OR ".join(f"{c} IS NULL" for c in cols) + f") AS rejected_rows FROM {table} x"]
    parts.append(f"SELECT '{table}', 'date', count(*) FILTER (WHERE "
                 + " OR ".join(f"{c} IS NULL" for c in dates) + f") FROM {table} x")
    if nums:
        parts.append(f"SELECT '{table}', 'negative', count(*) FILTER (WHERE "
                     + " OR ".join(f"{c} < 0" for c in nums) + f") FROM {table} x")
    if parents:
        parts.append(f"SELECT '{table}', 'orphan', count(*) FILTER (WHERE "
                     + " OR ".join(parents) + f") FROM {table} x")
    return "\nUNION ALL ".join(parts)


def _missing_parent(column: str, parent: str) -> str:
    return (f"({column} IS NOT NULL AND NOT EXISTS (SELECT 1 FROM {parent} p WHERE p.{column} = x.{column}))")


_SEED_HASH = "('0x' || substr(md5('42:' || {k}), 1, 8))::BIGINT"

OPERATION_BODIES = {
    "current_guests": """
        SELECT guest_id, first_name, last_name, gender, date_of_birth, nationality, country_of_residence, valid_from
        FROM guests_dim WHERE is_active""",
    "guests_as_of": """
        SELECT guest_id, first_name, last_name, gender, date_of_birth, nationality, country_of_residence,
               valid_from, valid_to
        FROM guests_dim WHERE valid_from <= TIMESTAMP '2025-01-01 00:00:00'
          AND TIMESTAMP '2025-01-01 00:00:00' < valid_to""",
    "unresolved_fact_lookups": """
        SELECT 'raw_booking_facts' AS table_name, booking_id, guest_id, room_category_id,
               CAST(NULL AS VARCHAR) AS maintenance_type_id, created_at, load_dttm,
               concat_ws(',', CASE WHEN guest_sk IS NULL THEN 'guest' END,
                              CASE WHEN room_category_sk IS NULL THEN 'room' END) AS missing
        FROM booking_fact_all WHERE guest_sk IS NULL OR room_category_sk IS NULL
        UNION ALL
        SELECT 'raw_revenue', NULL, NULL, room_category_id, NULL, created_at, load_dttm, 'room'
        FROM revenue_fact_all WHERE room_category_sk IS NULL
        UNION ALL
        SELECT 'raw_maintenance_expenses', NULL, NULL, room_category_id, maintenance_type_id, created_at, load_dttm,
               concat_ws(',', CASE WHEN room_category_sk IS NULL THEN 'room' END,
                              CASE WHEN maintenance_type_sk IS NULL THEN 'type' END)
        FROM maintenance_expense_fact_all WHERE room_category_sk IS NULL OR maintenance_type_sk IS NULL""",
    "referential_orphans": "\nUNION ALL".join([
        _orphans("raw_booking_facts", "guest_id", "raw_guests"),
        _orphans("raw_booking_facts", "room_category_id", "raw_room_categories"),
        _orphans("raw_revenue", "room_category_id", "raw_room_categories"),
        _orphans("raw_maintenance_expenses", "room_category_id", "raw_room_categories"),
        _orphans("raw_maintenance_expenses", "maintenance_type_id", "raw_maintenance_types")]),
    "validation_reject_report": "\nUNION ALL ".join([
        _rule_rows("raw_guests", GUEST_COLS, ["date_of_birth", "last_update"], [], []),
        _rule_rows("raw_room_categories", ROOM_COLS, ["last_update"], ["current_price"], []),
        _rule_rows("raw_maintenance_types", MTYPE_COLS, ["last_update"], ["current_price"], []),
        _rule_rows("raw_bookings", BOOKING_COLS, ["last_update"], ["expected_length_of_stay"], []),
        _rule_rows("raw_booking_facts", BOOKING_FACT_COLS, ["checkin_date", "checkout_date", "created_at"], [],
                   [_missing_parent("guest_id", "raw_guests"),
                    _missing_parent("room_category_id", "raw_room_categories")]),
        _rule_rows("raw_stays", STAY_COLS, ["created_at"],
                   ["days_late", "days_extend", "rating", "total_paid", "total_nights"], []),
        _rule_rows("raw_revenue", REVENUE_COLS, ["date", "created_at"], ["amount"],
                   [_missing_parent("room_category_id", "raw_room_categories")]),
        _rule_rows("raw_maintenance_expenses", EXPENSE_COLS, ["date", "created_at"], ["amount"],
                   [_missing_parent("room_category_id", "raw_room_categories"),
                    _missing_parent("maintenance_type_id", "raw_maintenance_types")])]),
    "dedupe_stage_rows": "SELECT DISTINCT * FROM acc_raw_booking_facts",
    "incremental_extract": """
        SELECT * FROM raw_booking_facts
        WHERE created_at > TIMESTAMP '2024-06-01 00:00:00' AND created_at <= TIMESTAMP '2024-07-01 00:00:00'""",
    "history_integrity_check": "\nUNION ALL".join([
        _integrity("guests_dim", "guest_id", "guest_sk"),
        _integrity("room_category_dim", "room_category_id", "room_category_sk"),
        _integrity("room_maintenance_type_dim", "maintenance_type_id", "maintenance_type_sk")]),
    "fact_load_reconciliation": """
        SELECT 'booking_fact' AS table_name, (SELECT count(*) FROM raw_booking_facts) AS read_rows,
               (SELECT count(*) FROM acc_raw_booking_facts) AS accepted_rows,
               (SELECT count(*) FROM booking_fact) AS loaded_rows,
               (SELECT count(*) FROM booking_fact_all WHERE guest_sk IS NULL OR room_category_sk IS NULL)
                   AS unresolved_rows
        UNION ALL
        SELECT 'stay_fact', (SELECT count(*) FROM raw_stays), (SELECT count(*) FROM acc_raw_stays),
               (SELECT count(*) FROM stay_fact), 0
        UNION ALL
        SELECT 'revenue_fact', (SELECT count(*) FROM raw_revenue), (SELECT count(*) FROM acc_raw_revenue),
               (SELECT count(*) FROM revenue_fact),
               (SELECT count(*) FROM revenue_fact_all WHERE room_category_sk IS NULL)
        UNION ALL
        SELECT 'maintenance_expense_fact', (SELECT count(*) FROM raw_maintenance_expenses),
               (SELECT count(*) FROM acc_raw_maintenance_expenses), (SELECT count(*) FROM maintenance_expense_fact),
               (SELECT count(*) FROM maintenance_expense_fact_all
                WHERE room_category_sk IS NULL OR maintenance_type_sk IS NULL)""",
    "merge_guest_history": "SELECT * FROM guests_dim",
    "sample_bookings": f"""
        SELECT booking_id, row_number() OVER (ORDER BY h, booking_id) <= 1000 AS sampled
        FROM (SELECT booking_id, {_SEED_HASH.format(k='booking_id')} AS h FROM booking_dim)""",
    "assign_weighted_category": f"""
        SELECT guest_id, CASE WHEN u < CAST(0.3 AS DOUBLE) THEN '18-30' WHEN u < CAST(0.8 AS DOUBLE) THEN '30-60'
                              ELSE '60-90' END AS label
        FROM (SELECT guest_id, {_SEED_HASH.format(k='guest_id')} / 4294967296.0 AS u FROM guests_dim WHERE is_active)""",
    "settle_bookings": """
        SELECT booking_id,
               CASE WHEN EXISTS (SELECT 1 FROM acc_raw_stays s WHERE s.booking_id = d.booking_id)
                    THEN 'checked_in' ELSE 'cancelled' END AS status,
               expected_length_of_stay, TIMESTAMP '2026-01-01 00:00:00' AS last_update
        FROM booking_dim d WHERE status = 'waiting'""",
    "bill_stays": """
        SELECT s.booking_id, b.room_category_id,
               CASE WHEN s.days_late < d.expected_length_of_stay THEN d.expected_length_of_stay
                    ELSE d.expected_length_of_stay + s.days_extend END AS nights,
               r.current_price AS price,
               r.current_price * (CASE WHEN s.days_late < d.expected_length_of_stay THEN d.expected_length_of_stay
                    ELSE d.expected_length_of_stay + s.days_extend END) AS bill,
               b.checkout_date AS revenue_date
        FROM acc_raw_stays s JOIN booking_dim d ON d.booking_id = s.booking_id
        JOIN (SELECT booking_id, min(room_category_id) AS room_category_id, min(checkout_date) AS checkout_date
              FROM acc_raw_booking_facts GROUP BY booking_id
              HAVING count(DISTINCT room_category_id) = 1 AND count(DISTINCT checkout_date) = 1) b
          ON b.booking_id = s.booking_id
        JOIN room_category_dim r ON r.room_category_id = b.room_category_id
         AND r.valid_from <= s.created_at AND s.created_at < r.valid_to""",
    "audit_stay_billing": """
        SELECT s.booking_id, s.created_at, s.total_nights, s.total_paid, r.current_price AS price,
               r.current_price * s.total_nights AS expected_paid,
               s.total_paid - r.current_price * s.total_nights AS difference
        FROM acc_raw_stays s
        JOIN (SELECT booking_id, min(room_category_id) AS room_category_id FROM acc_raw_booking_facts
              GROUP BY booking_id HAVING count(DISTINCT room_category_id) = 1) b ON b.booking_id = s.booking_id
        JOIN room_category_dim r ON r.room_category_id = b.room_category_id
         AND r.valid_from <= s.created_at AND s.created_at < r.valid_to
        WHERE s.total_paid <> r.current_price * s.total_nights""",
    "cost_maintenance": """
        SELECT e.maintenance_type_id, e.room_category_id, e.created_at, e.amount, t.current_price AS price,
               e.amount = t.current_price AS matches
        FROM acc_raw_maintenance_expenses e JOIN room_maintenance_type_dim t
          ON t.maintenance_type_id = e.maintenance_type_id AND t.valid_from <= e.created_at
         AND e.created_at < t.valid_to""",
}

def _late(table: str, key: list[str], changed_at: str) -> str:
    same = " AND ".join(f"p.{c} IS NOT DISTINCT FROM x.{c}" for c in key)
    late = f"x.{changed_at} < date_trunc('hour', x.load_dttm) - INTERVAL 1 HOUR"
    return f"""
    SELECT '{table}' AS table_name, CAST(x.load_dttm AS DATE) AS load_date, count(*) AS landed_rows,
           count(*) FILTER (WHERE {late}) AS late_rows,
           count(*) FILTER (WHERE {late} AND NOT EXISTS (SELECT 1 FROM {table} p WHERE {same} AND p.load_dttm < x.load_dttm)) AS missed_rows
    FROM {table} x GROUP BY ALL"""


REFERENCE_SQL["late_arrival_report"] = "\nUNION ALL".join([
    _late("raw_guests", ["guest_id", "last_update"], "last_update"),
    _late("raw_room_categories", ["room_category_id", "last_update"], "last_update"),
    _late("raw_maintenance_types", ["maintenance_type_id", "last_update"], "last_update"),
    _late("raw_bookings", ["booking_id", "last_update"], "last_update"),
    _late("raw_booking_facts", ["booking_id", "created_at"], "created_at"),
    _late("raw_stays", ["booking_id", "created_at"], "created_at"),
    _late("raw_revenue", REVENUE_COLS[:-1], "created_at"),
    _late("raw_maintenance_expenses", EXPENSE_COLS[:-1], "created_at")])

REFERENCE_SQL["guest_history_as_of_batch"] = with_warehouse("SELECT * FROM guests_dim").replace(
    "WITH ", "WITH raw_guests AS (SELECT * FROM main.raw_guests WHERE load_dttm <= TIMESTAMP '2025-04-04 00:37:00'),\n", 1)

OPERATION_BODIES |= {
    "guest_profiles": """
        SELECT q.guest_id, count(*) AS bookings, count(*) FILTER (WHERE d.status = 'cancelled') AS cancelled,
               coalesce(sum(s.n), 0) AS stays, coalesce(sum(s.nights), 0) AS nights, coalesce(sum(s.paid), 0) AS total_paid,
               CAST(sum(s.points) AS DOUBLE) / sum(s.n) AS average_rating, max(q.checkout) FILTER (WHERE s.n > 0) AS last_checkout_date_id
        FROM (SELECT g.guest_id, b.booking_id, max(b.checkout_date_id) AS checkout
              FROM booking_fact b JOIN guests_dim g ON g.guest_sk = b.guest_sk GROUP BY ALL) q
        LEFT JOIN booking_dim d ON d.booking_id = q.booking_id
        LEFT JOIN (SELECT booking_id, count(*) AS n, sum(total_nights) AS nights, sum(total_paid) AS paid, sum(rating) AS points
                   FROM stay_fact GROUP BY booking_id) s ON s.booking_id = q.booking_id
        GROUP BY q.guest_id""",
    "stay_revenue_reconciliation": """
        SELECT coalesce(a.room_category_id, b.room_category_id) AS room_category_id, coalesce(a.date, b.date) AS date,
               coalesce(a.n, 0) AS stays, coalesce(a.amount, 0) AS stay_amount, coalesce(b.n, 0) AS payments,
               coalesce(b.amount, 0) AS payment_amount, coalesce(b.amount, 0) - coalesce(a.amount, 0) AS difference
        FROM (SELECT f.room_category_id, f.date, count(*) AS n, sum(s.total_paid) AS amount
              FROM acc_raw_stays s LEFT JOIN (
                  SELECT booking_id, min(room_category_id) AS room_category_id, min(checkout_date) AS date FROM acc_raw_booking_facts
                  GROUP BY booking_id HAVING count(DISTINCT room_category_id) = 1 AND count(DISTINCT checkout_date) = 1) f
                ON f.booking_id = s.booking_id GROUP BY ALL) a
        FULL JOIN (SELECT room_category_id, date, count(*) AS n, sum(amount) AS amount FROM acc_raw_revenue GROUP BY ALL) b
          ON a.room_category_id IS NOT DISTINCT FROM b.room_category_id AND a.date IS NOT DISTINCT FROM b.date""",
}

BEFORE_BODIES = {
    "merge_booking_dim": """
        SELECT a.booking_id, a.status, a.expected_length_of_stay,
               CASE WHEN b.booking_id IS NULL THEN 'inserted'
                    WHEN a.status IS DISTINCT FROM b.status
                      OR a.expected_length_of_stay IS DISTINCT FROM b.expected_length_of_stay THEN 'updated'
                    ELSE 'unchanged' END AS change
        FROM booking_dim a LEFT JOIN booking_before b ON b.booking_id = a.booking_id""",
    "load_change_counts": "\nUNION ALL".join([
        _history_counts("guests_dim", "guests_dim", "guests_before", "guest_id"),
        _history_counts("room_category_dim", "room_category_dim", "rooms_before", "room_category_id"),
        _history_counts("room_maintenance_type_dim", "room_maintenance_type_dim", "mtypes_before",
                        "maintenance_type_id"),
        """
    SELECT 'booking_dim', inserted, 0, 0, updated, inserted + updated
    FROM (SELECT count(*) FILTER (WHERE b.booking_id IS NULL) AS inserted,
                 count(*) FILTER (WHERE b.booking_id IS NOT NULL AND (a.status IS DISTINCT FROM b.status
                     OR a.expected_length_of_stay IS DISTINCT FROM b.expected_length_of_stay)) AS updated
          FROM booking_dim a LEFT JOIN booking_before b ON b.booking_id = a.booking_id)"""]),
}

REFERENCE_SQL.update({name: with_warehouse(body) for name, body in OPERATION_BODIES.items()})
REFERENCE_SQL.update({name: _with_before(body) for name, body in BEFORE_BODIES.items()})
