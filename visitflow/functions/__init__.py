"""Column-level helpers (``Column -> Column``), plus ``with_booking_time`` for whole frames."""

from visitflow.functions.text import (
    NULL_TOKENS,
    canonical_appointment_id,
    is_null_token,
    normalize_clinic_id,
    null_if_token,
    strip_space,
)
from visitflow.functions.timestamps import (
    timestamp_shape,
    utc_date,
    weekday_name,
    with_booking_time,
)

__all__ = [
    "NULL_TOKENS",
    "canonical_appointment_id",
    "is_null_token",
    "normalize_clinic_id",
    "null_if_token",
    "strip_space",
    "utc_date",
    "with_booking_time",
    "timestamp_shape",
    "weekday_name",
]
