"""Keyed time-series operators: hourly grid, fills, lags, rolling means, leads.

Every operator works on all series at once.  Windows are partitioned by the
series key and ordered by time; the grid they run on has one row per series
and hour, so a window partition is bounded by the series' time span, never by
the raw row count.  Raw rows reach the grid through an hourly aggregation
that combines map-side, which keeps a series with many readings per hour
from landing in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window, WindowSpec

from aerocast import session
from aerocast.config import KEY, ROLLING_ROWS, TS


def series_window(key: str = KEY, ts: str = TS) -> WindowSpec:
    return Window.partitionBy(key).orderBy(ts)


def attach_to_hours(readings: DataFrame, columns: Sequence[str], align: str = "floor",
                    key: str = KEY, ts: str = TS) -> DataFrame:
    """One row per (series, hour) with the reading that belongs to it.

    ``align="floor"``: a reading belongs to the hour its time truncates to,
    and the earliest reading of the hour wins.  ``align="exact"``: only
    readings exactly on the hour attach.  The result keeps the winning
    reading's time as ``source_ts``.
    """
    hour = F.date_trunc("hour", F.col(ts))
    if align == "exact":
        rows = readings.where(F.col(ts) == hour)
    elif align == "floor":
        rows = readings
    else:
        raise ValueError(f"align must be 'floor' or 'exact', not {align!r}")
    # One min_by per column keeps this a hash aggregation; a struct of them would sort all readings.
    return (rows.groupBy(F.col(key), hour.alias("hour_ts"))
            .agg(F.min(ts).alias("source_ts"), *[F.min_by(F.col(c), F.col(ts)).alias(c) for c in columns if c != ts])
            .withColumnRenamed("hour_ts", ts))


def hourly_grid(readings: DataFrame, columns: Sequence[str], align: str = "floor",
                key: str = KEY, ts: str = TS) -> DataFrame:
    """Every hour from each series' first to last attached hour.

    Measures come from the attached reading and are NULL on gap hours;
    ``source_ts`` is the attached reading's time or NULL.
    """
    attached = attach_to_hours(readings, columns, align, key, ts)
    spans = attached.groupBy(key).agg(F.min(ts).alias("lo"), F.max(ts).alias("hi"))
    grid = spans.select(key, F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 HOUR"))).alias(ts))
    return grid.join(attached, [key, ts], "left")


def date_calendar(daily: DataFrame, key: str = KEY, date: str = "date") -> DataFrame:
    """Every date from each series' first to last date, joined to ``daily``."""
    spans = daily.groupBy(key).agg(F.min(date).alias("lo"), F.max(date).alias("hi"))
    days = spans.select(key, F.explode(F.sequence("lo", "hi")).alias(date))
    return days.join(daily, [key, date], "left")


def forward_fill(df: DataFrame, columns: Sequence[str], limit: int | None = None,
                 key: str = KEY, ts: str = TS) -> DataFrame:
    """Carry each column's last known value forward, at most ``limit`` rows
    (``None``: without limit).  Values never cross series."""
    start = Window.unboundedPreceding if limit is None else -limit
    w = series_window(key, ts).rowsBetween(start, Window.currentRow)
    return df.withColumns({c: F.last(F.col(c), ignorenulls=True).over(w) for c in columns})


def fill_leading(df: DataFrame, columns: Sequence[str], key: str = KEY, ts: str = TS) -> DataFrame:
    """Backward fill after a forward fill: only leading gaps remain, and they
    take the series' first known value.  A column NULL throughout stays NULL.

    One whole-partition frame per column replaces a per-row look-ahead, so
    the cost stays linear in the series length.
    """
    w = series_window(key, ts).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return df.withColumns({
        c: F.coalesce(F.col(c), F.first(F.col(c), ignorenulls=True).over(w)) for c in columns})


def lags(value: str, hours: Sequence[int], key: str = KEY, ts: str = TS,
         name: str = "{value}_lag_{k}h") -> dict[str, Column]:
    """``value`` k grid rows earlier, for each k."""
    w = series_window(key, ts)
    return {name.format(value=value, k=k): F.lag(F.col(value), k).over(w) for k in hours}


def rolling_mean(value: str, min_periods: int, rows: int = ROLLING_ROWS,
                 key: str = KEY, ts: str = TS) -> Column:
    """Mean of the non-NULL values among the row and the ``rows - 1`` before
    it, when at least ``min_periods`` values exist."""
    w = series_window(key, ts).rowsBetween(-(rows - 1), Window.currentRow)
    return F.when(F.count(F.col(value)).over(w) >= min_periods, F.avg(F.col(value)).over(w))


def leads_array(value: str, horizons: int, key: str = KEY, ts: str = TS) -> Column:
    """An array whose element h (1-based) is ``value`` h grid rows later."""
    w = series_window(key, ts)
    return F.array(*[F.lead(F.col(value), h).over(w) for h in range(1, horizons + 1)])


def lead_sums(value: str, low: int, high: int, key: str = KEY, ts: str = TS) -> dict[str, Column]:
    """The number ``n`` of known values y that are h = ``low`` to ``high`` grid rows later, and their sums
    ``sum_h``, ``sum_hh``, ``sum_y`` and ``sum_hy``.

    They are sums over one frame of hour numbers, shifted to the row's own hour, so no array of later values is built.
    """
    w = series_window(key, ts).rowsBetween(low, high)
    hour = (F.unix_timestamp(ts) / 3600).cast("long")
    known = F.when(F.col(value).isNotNull(), hour)
    n, y = F.count(known).over(w), F.sum(value).over(w)
    hours = F.sum(known).over(w)
    return {"n": n, "sum_h": (hours - n * hour).cast("double"),
            "sum_hh": (F.sum(known * known).over(w) - 2 * hour * hours + n * hour * hour).cast("double"),
            "sum_y": y, "sum_hy": F.sum(F.col(value) * hour).over(w) - hour * y}


def previous_difference(value: str, key: str = KEY, ts: str = TS) -> Column:
    """``value`` minus the previous row's, 0.0 on a series' first row or when
    either side is missing."""
    return F.coalesce(F.col(value) - F.lag(F.col(value), 1).over(series_window(key, ts)), F.lit(0.0))


def newest_rows(df: DataFrame, n: int, key: str = KEY, ts: str = TS, pos: str = "pos") -> DataFrame:
    """The ``n`` newest rows per series, numbered from 1 for the newest.

    Rows are counted per series and hour first, which finds the hour that
    holds the ``n``-th row.  Only rows from that hour on are numbered, so a task
    gets ``n`` rows of a series and one hour's readings at most, however many
    map tasks the series is spread over.
    """
    hours = df.groupBy(key, F.date_trunc("hour", F.col(ts)).alias("_hour")).agg(F.count(F.lit(1)).alias("_n"))
    newer = F.coalesce(F.sum("_n").over(Window.partitionBy(key).orderBy(F.desc("_hour")).rowsBetween(
        Window.unboundedPreceding, -1)), F.lit(0))
    since = hours.withColumn("_newer", newer).where(F.col("_newer") < n).groupBy(key).agg(F.min("_hour").alias("_since"))
    w = Window.partitionBy(key).orderBy(F.col(ts).desc())
    return from_times(df, since, key, ts).withColumn(pos, F.row_number().over(w)).where(F.col(pos) <= n)


#: Series up to which a table of one row per series is broadcast.
BROADCAST_SERIES = 500_000


def from_times(df: DataFrame, since: DataFrame, key: str = KEY, ts: str = TS) -> DataFrame:
    """Rows at or after their series' time in ``since`` (``key``, ``_since``).

    The times are stored first: the earliest one then reaches the scan as a
    filter, and their number decides whether they are broadcast, so that
    the rows need no shuffle.
    """
    since = session.materialise(df.sparkSession, since, "since")
    lo, series = since.agg(F.min("_since"), F.count("*")).first()
    rows = df.where(F.col(ts) >= F.lit(lo))
    return rows.join(F.broadcast(since) if series <= BROADCAST_SERIES else since, key).where(
        F.col(ts) >= F.col("_since")).select(*df.columns)


def sequence_numbers(df: DataFrame, key: str = KEY, ts: str = TS, seq: str = "seq") -> DataFrame:
    """Number each series' rows 1, 2, ... in time order (times unique per series).

    A single window over a whole series would put a hot series in one task.
    Instead rows are counted per (series, hour) with a map-side-combined
    aggregation, the small table of hourly counts is turned into running
    offsets, and rows are numbered within their hour and shifted by the
    offset.  The widest task then holds one series-hour.
    """
    hour = F.date_trunc("hour", F.col(ts))
    rows = df.withColumn("_hour", hour)
    counts = rows.groupBy(key, "_hour").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.withColumn(
        "_offset",
        F.coalesce(F.sum("_n").over(Window.partitionBy(key).orderBy("_hour")
                                    .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    within = F.row_number().over(Window.partitionBy(key, "_hour").orderBy(ts))
    return (rows.join(offsets.select(key, "_hour", "_offset"), [key, "_hour"], "inner")
            .withColumn(seq, (F.col("_offset") + within).cast("bigint"))
            .drop("_hour", "_offset"))
