"""Column expressions: pure `pyspark.sql.Column` builders, evaluated JVM-side."""

from skytally.functions.flights import (
    cause_reason,
    code,
    flight_date,
    is_valid_flight,
    missing_required,
    percent_share,
    zero_if_null,
)

__all__ = [
    "cause_reason",
    "code",
    "flight_date",
    "is_valid_flight",
    "missing_required",
    "percent_share",
    "zero_if_null",
]
