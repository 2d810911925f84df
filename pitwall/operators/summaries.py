"""Summaries of the results history: season figures per driver and the names teams raced under."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitwall.operators.results import CURRENT_ROWS_SQL, drop_unclassified, normalize_columns


def driver_season_summary(current: DataFrame) -> DataFrame:
    """Races, wins, podiums, points and mean finish per series, season and driver.

    ``current`` holds the newest version of each entrant. Retired and disqualified drivers with a
    position count; missing points count as 0.
    """
    rows = drop_unclassified(normalize_columns(current)).withColumn(
        "finish_pos", F.col("finish_pos").cast("int"))
    return rows.groupBy("series_id", "Year", "driver_id").agg(
        F.count(F.lit(1)).alias("races"),
        F.count_if(F.col("finish_pos") == 1).alias("wins"),
        F.count_if(F.col("finish_pos").between(1, 3)).alias("podiums"),
        F.sum(F.coalesce("points", F.lit(0.0))).alias("points"),
        F.avg("finish_pos").alias("mean_finish"))


def team_rename_map(current: DataFrame) -> DataFrame:
    """Every name a TeamId raced under, numbered by its first race date.

    Names compare exactly, so two spellings are two names. Rows without an id or a name are left
    out. Dates are aggregated first: the numbering only sees one row per id and name.
    """
    names = (current.where(F.col("TeamId").isNotNull() & F.col("TeamName").isNotNull())
             .groupBy("TeamId", F.col("TeamName").alias("team"))
             .agg(F.min("Date").alias("first_date"), F.max("Date").alias("last_date")))
    in_time = Window.partitionBy("TeamId").orderBy("first_date", "last_date", "team")
    return names.select("TeamId", F.row_number().over(in_time).alias("seq"), "team",
                        "first_date", "last_date")


# -- reference SQL (DuckDB dialect) over the landed tables, used by the tests ----------------

DRIVER_SEASON_SUMMARY_SQL = f"""
WITH {CURRENT_ROWS_SQL}
SELECT series_id, Year, DriverId AS driver_id, count(*) AS races,
       count(*) FILTER (WHERE trunc(Position) = 1) AS wins,
       count(*) FILTER (WHERE trunc(Position) IN (1, 2, 3)) AS podiums,
       sum(CASE WHEN Points IS NULL OR isnan(Points) THEN 0.0 ELSE Points END) AS points,
       avg(trunc(Position)) AS mean_finish
FROM current_scheduled WHERE Position IS NOT NULL AND NOT isnan(Position)
GROUP BY series_id, Year, DriverId"""

TEAM_RENAME_MAP_SQL = f"""
WITH {CURRENT_ROWS_SQL}
SELECT TeamId, CAST(row_number() OVER (PARTITION BY TeamId ORDER BY min(Date), max(Date), TeamName)
       AS INTEGER) AS seq, TeamName AS team, CAST(min(Date) AS DATE) AS first_date,
       CAST(max(Date) AS DATE) AS last_date
FROM current_scheduled WHERE TeamId IS NOT NULL AND TeamName IS NOT NULL
GROUP BY TeamId, TeamName"""
