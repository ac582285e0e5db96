"""Column expressions used across the package (all JVM-side, codegen-friendly)."""

from bankpulse.functions.banding import age_group
from bankpulse.functions.stats import exact_mean, rounded_mean, scaled_sum
from bankpulse.functions.text import clean_surname, normalized_surname
from bankpulse.functions.time import utc_date, utc_month

__all__ = [
    "age_group",
    "clean_surname",
    "exact_mean",
    "normalized_surname",
    "rounded_mean",
    "scaled_sum",
    "utc_date",
    "utc_month",
]
