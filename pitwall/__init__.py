"""pitwall: point-in-time race-result features, win-probability training and scoring on Spark.

The library turns landed race results and event schedules into a clean results history,
lagged rolling form features per driver and team, a gradient-boosted win classifier trained
on a chronological split, and ranked win-probability tables for many races and what-if
scenarios in one job.

Layout:

- ``sources``: table scans with declared schemas, sinks, versioned tables, the model bundle.
- ``functions``: column expressions (NaN handling, sprint flag, display columns).
- ``operators``: ``DataFrame -> DataFrame`` building blocks (results, windows, state, splits,
  metrics, scenarios, ranking, model).
- ``plans``: end-to-end jobs that take a folder of input tables.
- ``streaming``: Structured Streaming jobs that keep results, features and state current.
"""

__all__ = ["config", "schemas"]
