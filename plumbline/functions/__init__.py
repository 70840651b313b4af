"""Column expressions shared by the jobs."""

from plumbline.functions.calendar import hour_start, month_start, utc_date, whole_seconds_between
from plumbline.functions.keys import key_part, surrogate_key
from plumbline.functions.money import cents, round_cents
from plumbline.functions.text import canonical, digits_only, nfc, squash, tidy_upper

__all__ = [
    "canonical", "cents", "digits_only", "hour_start", "key_part", "month_start", "nfc",
    "round_cents", "squash", "surrogate_key", "tidy_upper", "utc_date", "whole_seconds_between",
]
