"""Scalar column expressions.

Every expression here is a built-in Spark function, so it stays inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Probability threshold for the predicted class; exactly 0.5 counts as a win.
WIN_THRESHOLD = 0.5


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: str | Column) -> Column:
    """NaN becomes SQL NULL, so averages and null checks treat it as missing."""
    return F.nanvl(_col(c), F.lit(None).cast("double"))


def sprint_flag(event_name: str | Column = "EventName") -> Column:
    """1 when the event name contains 'sprint' in any letter case, else 0 (NULL gives 0)."""
    hit = F.lower(_col(event_name)).contains("sprint")
    return F.coalesce(hit, F.lit(False)).cast("int")


def event_date(c: str | Column = "EventDate") -> Column:
    """The event's calendar date, without any time-zone shift."""
    return F.to_date(_col(c))


def days_since_epoch(c: str | Column = "Date") -> Column:
    return F.unix_date(_col(c))


def win_label(finish_pos: str | Column = "finish_pos") -> Column:
    """Training label: 1 for the race winner, else 0."""
    return F.coalesce(_col(finish_pos) == 1, F.lit(False)).cast("int")


def predicted_class(win_prob: str | Column = "win_prob") -> Column:
    """Predicted class at the fixed threshold; NULL stays NULL."""
    return (_col(win_prob) >= F.lit(WIN_THRESHOLD)).cast("int")


def win_pct_text(win_prob: str | Column = "win_prob") -> Column:
    """'33.3%': probability times 100 rounded half-to-even to one decimal."""
    pct = F.bround(_col(win_prob) * 100, 1)
    return F.when(pct.isNotNull(), F.format_string("%.1f%%", pct))


def win_pct_int(win_prob: str | Column = "win_prob") -> Column:
    """Probability times 100, truncated toward zero."""
    return (_col(win_prob) * 100).cast("int")


def grid_int(grid_pos: str | Column = "grid_pos") -> Column:
    """Grid slot truncated toward zero."""
    return _col(grid_pos).cast("int")
