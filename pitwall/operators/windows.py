"""Lagged rolling windows over each driver's and each team's history.

Form features look back a few rows in a key's chronological order (``ROWS BETWEEN n PRECEDING
AND 1 PRECEDING``). A plain ``Window.partitionBy(key)`` sends every row of a key to one task,
and some keys are huge: the shared 'Privateer' team spans every series. ``ordered_frames``
therefore range-partitions rows by ``(key, order)`` into blocks of balanced size, hands each
block the few rows that precede it (its halo) and the number of rows in earlier blocks, and
evaluates the frames per ``(key, block)``. A key of any size is spread over many tasks, and the
result is exactly that of the single-partition window.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from pitwall.config import ensure_checkpoint_dir

DRIVER_KEY = ["driver_id"]
DRIVER_ORDER = ["Date", "series_id", "Round"]
TEAM_KEY = ["team"]
TEAM_ORDER = ["Date", "series_id", "Round", "driver_id"]

BLOCK = "_blk"
HALO = "_halo"
OFFSET = "_offset"


def _range_blocks(df: DataFrame, cols: list[str], blocks: int | None) -> DataFrame:
    """Rows with ``_blk``: the index of the contiguous range of ``cols`` they fall in.

    Without an explicit count the range exchange uses the session's shuffle partitions and
    adaptive execution merges neighbouring ranges into right-sized blocks. The assignment is
    fixed once by a reliable checkpoint: every branch that reads it must see the same block of
    each row, and a range exchange planned again per branch would sample new bounds.
    """
    ensure_checkpoint_dir(df.sparkSession)
    by = [F.col(c) for c in cols]
    ranged = df.repartitionByRange(blocks, *by) if blocks else df.repartitionByRange(*by)
    return ranged.withColumn(BLOCK, F.spark_partition_id()).checkpoint(eager=True)


def ordered_frames(
    df: DataFrame,
    key: list[str],
    order: list[str],
    lookback: int,
    columns: Callable[[WindowSpec], dict[str, Column]],
    value_cols: list[str],
    seq_col: str | None = None,
    blocks: int | None = None,
    running: dict[str, str] | None = None,
) -> DataFrame:
    """Add the columns built by ``columns(w)``, where ``w`` orders each key's rows.

    ``columns`` may only look ``lookback`` rows back (frames such as ``rowsBetween(-3, -1)`` or
    ``lag(c, 1)``) and must ignore NULLs: a block that starts a key's history is preceded by
    one all-NULL marker row. ``value_cols`` are the columns the frames read. ``order`` must be a
    total order within a key. ``seq_col``, when given, numbers each key's rows 1, 2, ...
    ``running`` maps output names to numeric columns whose sum over the key's rows up to and
    including the current row is returned. An empty ``key`` orders the whole input.
    """
    carried = list(dict.fromkeys([*order, *value_cols]))
    ranged = _range_blocks(df, [*key, *order], blocks)

    # Per (key, block): its last `lookback` rows, row count and sums. Small: <= blocks per key.
    # Computed without joins, so NULL key values group like any other value.
    running = running or {}
    tail_w = Window.partitionBy(*key, BLOCK).orderBy(*[F.col(c).desc() for c in order])
    whole_block = Window.partitionBy(*key, BLOCK)
    blocks_agg = (ranged.select(*key, BLOCK, *carried,
                                *[c for c in dict.fromkeys(running.values()) if c not in carried])
                  .withColumn("_rn", F.row_number().over(tail_w))
                  .withColumn("_n", F.count(F.lit(1)).over(whole_block))
                  .withColumns({f"_s_{name}": F.sum(src).over(whole_block)
                                for name, src in running.items()})
                  .where(F.col("_rn") <= lookback)
                  .groupBy(*key, BLOCK)
                  .agg(F.collect_list(F.struct(*carried)).alias("_tail"),
                       F.first("_n").alias("_n"),
                       *[F.first(f"_s_{name}").alias(f"_s_{name}") for name in running]))

    # The halo of a block: the last `lookback` rows of the key's earlier blocks. Each earlier
    # block holds at least one row, so the previous `lookback` blocks always suffice.
    key_w = Window.partitionBy(*key).orderBy(BLOCK)
    blocks_df = (blocks_agg
                 .withColumn(OFFSET, F.coalesce(
                     F.sum("_n").over(key_w.rowsBetween(Window.unboundedPreceding, -1)),
                     F.lit(0)))
                 .withColumns({f"_o_{name}": F.coalesce(
                     F.sum(f"_s_{name}").over(key_w.rowsBetween(Window.unboundedPreceding, -1)),
                     F.lit(0)) for name in running})
                 .withColumn("_prev", F.flatten(F.collect_list("_tail").over(
                     key_w.rowsBetween(-lookback, -1))))
                 .withColumn("_prev", F.array_sort(F.transform(
                     "_prev", lambda r: F.struct(
                         F.struct(*[r[c] for c in order]).alias("k"), r.alias("r")))))
                 .withColumn("_prev", F.transform(
                     F.slice("_prev", F.greatest(F.size("_prev") - lookback + 1, F.lit(1)),
                             lookback), lambda x: x["r"])))

    offsets = [OFFSET, *[f"_o_{name}" for name in running]]
    halo = (blocks_df.select(*key, BLOCK, *offsets, F.explode_outer("_prev").alias("_h"))
            .select(*key, BLOCK, *offsets, *[F.col(f"_h.{c}").alias(c) for c in carried])
            .withColumn(HALO, F.lit(True)))
    rows = ranged.withColumn(HALO, F.lit(False)).withColumns(
        {c: F.lit(None).cast("long" if c == OFFSET else "double") for c in offsets})
    merged = rows.unionByName(halo, allowMissingColumns=True)

    w = Window.partitionBy(*key, BLOCK).orderBy(*[F.col(c).asc_nulls_first() for c in order])
    out = merged.withColumns(columns(w))
    upto = w.rowsBetween(Window.unboundedPreceding, 0)
    whole = Window.partitionBy(*key, BLOCK)
    if seq_col:
        count = F.sum(F.when(~F.col(HALO), 1).otherwise(0)).over(upto)
        out = out.withColumn(seq_col, (F.max(OFFSET).over(whole) + count).cast("int"))
    for name, src in running.items():
        own = F.sum(F.when(~F.col(HALO), F.col(src)).otherwise(F.lit(0))).over(upto)
        out = out.withColumn(name, F.max(f"_o_{name}").over(whole) + own)
    return out.where(~F.col(HALO)).drop(HALO, BLOCK, *offsets)


# -- driver and team form ---------------------------------------------------------------------

def driver_frames(w: WindowSpec) -> dict[str, Column]:
    """W1-W4: the driver's previous one to three (or five) results, current one excluded."""
    prev3 = w.rowsBetween(-3, -1)
    return {
        "roll_avg_finish_3": F.avg(F.col("finish_pos").cast("double")).over(prev3),
        "roll_avg_grid_3": F.avg(F.col("grid_pos").cast("double")).over(prev3),
        "roll_wins_5": F.sum((F.col("finish_pos") == 1).cast("double")).over(
            w.rowsBetween(-5, -1)),
        "prev_points": F.lag("points", 1).over(w),
    }


def team_frames(w: WindowSpec) -> dict[str, Column]:
    """W5: mean points over the team's previous one to three rows (rows, not races)."""
    return {"team_form_3": F.avg("points").over(w.rowsBetween(-3, -1))}


def driver_form(results: DataFrame, seq_col: str | None = None) -> DataFrame:
    """Add the four lagged driver features; windows span seasons, series and team moves."""
    return ordered_frames(results.where(F.col("driver_id").isNotNull()), DRIVER_KEY,
                          DRIVER_ORDER, 5, driver_frames,
                          ["finish_pos", "grid_pos", "points"], seq_col)


def team_form(results: DataFrame, seq_col: str | None = None) -> DataFrame:
    """Add team_form_3 over rows with a team name; the name is matched exactly."""
    return ordered_frames(results.where(F.col("team").isNotNull()), TEAM_KEY, TEAM_ORDER, 3,
                          team_frames, ["points"], seq_col)


def chronological_order(results: DataFrame) -> DataFrame:
    """Number each driver's and each team's rows in the order the form windows use."""
    key = ["series_id", "Year", "Round", "driver_id"]
    base = results.select(*key, "Date", "team")
    drivers = ordered_frames(base, DRIVER_KEY, DRIVER_ORDER, 1, lambda w: {}, [],
                             seq_col="driver_seq")
    teams = ordered_frames(base.where(F.col("team").isNotNull()), TEAM_KEY, TEAM_ORDER, 1,
                           lambda w: {}, [], seq_col="team_seq")
    return (drivers.join(teams.select(*key, "team_seq"), key, "left")
            .select(*key, "team", "driver_seq", "team_seq"))


def team_race_form(results: DataFrame) -> DataFrame:
    """Team form at team-by-race grain: teammates in the same race never see each other."""
    race = ["series_id", "Year", "Round"]
    teams = results.where(F.col("team").isNotNull())
    per_race = (teams.groupBy("team", *race)
                .agg(F.first("Date").alias("Date"), F.avg("points").alias("race_points")))
    form = ordered_frames(
        per_race, TEAM_KEY, ["Date", "series_id", "Round"], 3,
        lambda w: {"team_form_race_3": F.avg("race_points").over(w.rowsBetween(-3, -1))},
        ["race_points"])
    return (teams.select(*race, "driver_id", "team")
            .join(form.select("team", *race, "team_form_race_3"), ["team", *race], "left")
            .select(*race, "driver_id", "team", "team_form_race_3"))


def carry_last(df: DataFrame, key: list[str], order: list[str], flag: str,
               value_cols: list[str], out: str = "_carried", blocks: int | None = None
               ) -> DataFrame:
    """Add ``out``: the ``value_cols`` of the latest earlier row of the key whose ``flag`` is set.

    "Earlier" follows ``order`` strictly. Rows are range-partitioned into blocks as in
    ``ordered_frames``; each block's last flagged row is carried across the key's blocks by a
    window over block summaries (at most one row per block), and inside a block by a window
    over the block's rows. No task ever holds all rows of one key.
    """
    ranged = _range_blocks(df, [*key, *order], blocks)
    packed = F.when(F.col(flag), F.struct(*[F.col(c) for c in value_cols]))
    ordering = F.when(F.col(flag), F.struct(*[F.col(c) for c in order]))
    per_block = (ranged.groupBy(*key, BLOCK)
                 .agg(F.max_by(packed, ordering).alias("_block_last")))
    key_w = Window.partitionBy(*key).orderBy(BLOCK).rowsBetween(Window.unboundedPreceding, -1)
    carried = per_block.select(*key, BLOCK, F.last("_block_last", ignorenulls=True).over(key_w)
                               .alias("_from_before"))
    inner_w = (Window.partitionBy(*key, BLOCK).orderBy(*[F.col(c) for c in order])
               .rowsBetween(Window.unboundedPreceding, -1))
    inside = ranged.withColumn("_inside", F.last(packed, ignorenulls=True).over(inner_w))
    return (inside.join(carried, [*key, BLOCK], "left")
            .withColumn(out, F.coalesce("_inside", "_from_before"))
            .drop("_inside", "_from_before", BLOCK))
