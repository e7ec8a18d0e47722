"""Column expressions shared by all operators: month keys, exact text forms, JSON reads."""

from actiscope.functions.months import month_index, month_start_of, year_month_of, year_month
from actiscope.functions.text import (
    fixed2_text,
    half_up_ratio,
    hundredths_text,
    rounded_ratio,
    signed_percent_change_text,
    timestamp_text,
)
from actiscope.functions.json import json_bigint, json_decimal, json_number_bigint, parse_details

__all__ = [
    "month_index",
    "month_start_of",
    "year_month_of",
    "year_month",
    "fixed2_text",
    "half_up_ratio",
    "hundredths_text",
    "rounded_ratio",
    "signed_percent_change_text",
    "timestamp_text",
    "json_bigint",
    "json_decimal",
    "json_number_bigint",
    "parse_details",
]
