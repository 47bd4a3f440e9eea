"""Column expressions shared by the operators."""

from sanaflow.functions.columns import (
    nan_to_null, is_missing, round_half_up, band_left_closed, band_right_closed,
    labels_text, at_risk, ge_null_safe,
)

__all__ = [
    "nan_to_null", "is_missing", "round_half_up", "band_left_closed",
    "band_right_closed", "labels_text", "at_risk", "ge_null_safe",
]
