"""Column expressions shared by the operators. All are built-in Spark functions."""

from pitwall.functions.columns import (
    days_since_epoch,
    event_date,
    grid_int,
    nan_to_null,
    predicted_class,
    sprint_flag,
    win_label,
    win_pct_int,
    win_pct_text,
)

__all__ = [
    "days_since_epoch",
    "event_date",
    "grid_int",
    "nan_to_null",
    "predicted_class",
    "sprint_flag",
    "win_label",
    "win_pct_int",
    "win_pct_text",
]
