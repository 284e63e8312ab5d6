"""Column expressions shared by the operators: dates, exact ratios, hashes."""

from innkeeper.functions.dates import (
    completed_years, date_key, date_from_key, iso_day_of_week, padded_day_name,
    padded_month_name, quarter_label, season_of_month,
)
from innkeeper.functions.hashing import md5_prefix_int, md5_unit, row_hash
from innkeeper.functions.numeric import exact_mean, exact_round_ratio

__all__ = [
    "completed_years", "date_key", "date_from_key", "iso_day_of_week",
    "padded_day_name", "padded_month_name", "quarter_label", "season_of_month",
    "md5_prefix_int", "md5_unit", "row_hash", "exact_mean", "exact_round_ratio",
]
