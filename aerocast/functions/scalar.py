"""Column expressions: bands, buckets, clamping, calendar and display formats.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from aerocast.config import BANDS, BUCKETS


def _null(dtype: str = "string") -> Column:
    return F.lit(None).cast(dtype)


def band(v: Column) -> Column:
    """Severity band by upper bounds only: fractional values between the
    integer bands fall in the lower band.  NULL, NaN or negative give NULL."""
    expr = F.when(v.isNull() | F.isnan(v) | (v < 0), _null())
    for _, high, name, _ in BANDS[:-1]:
        expr = expr.when(v <= high, F.lit(name))
    return expr.otherwise(F.lit(BANDS[-1][2]))


def band_colour(v: Column) -> Column:
    """Colour of :func:`band`, NULL together with the band."""
    expr = F.when(v.isNull() | F.isnan(v) | (v < 0), _null())
    for _, high, _, colour in BANDS[:-1]:
        expr = expr.when(v <= high, F.lit(colour))
    return expr.otherwise(F.lit(BANDS[-1][3]))


def band_literal(v: Column) -> Column:
    """The band whose inclusive integer range contains ``v``; any value outside
    every range (50.5, negatives, above 500, NaN, NULL) reads as the last band."""
    clean = F.when(~F.isnan(v), v)
    expr = None
    for low, high, name, _ in BANDS:
        cond = clean.between(low, high)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr.otherwise(F.lit(BANDS[-1][2]))


def horizon_bucket(h: Column) -> Column:
    """Model bucket of a forecast horizon; anything outside the ranges is the last bucket."""
    expr = None
    for name, lo, hi in BUCKETS[:-1]:
        cond = h.between(lo, hi)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr.otherwise(F.lit(BUCKETS[-1][0]))


def clamp_prediction(v: Column) -> Column:
    """Floor at zero with no ceiling; NaN reads as zero, NULL stays NULL."""
    return F.when(v.isNull(), _null("double")).when(F.isnan(v) | (v <= 0), F.lit(0.0)).otherwise(v)


def add_hours(ts: Column, hours: Column) -> Column:
    return F.timestamp_add("HOUR", hours, ts)


def calendar(ts: Column) -> dict[str, Column]:
    """Hour, weekday (Monday = 0), day of month and month of a UTC instant."""
    return {
        "hour": F.hour(ts).cast("bigint"),
        "day_of_week": F.weekday(ts).cast("bigint"),
        "day_of_month": F.dayofmonth(ts).cast("bigint"),
        "month": F.month(ts).cast("bigint"),
    }


def cyclical(hour: Column, month: Column, dow: Column) -> dict[str, Column]:
    """Sine and cosine of hour / 24, month / 12 (months 1-12) and weekday / 7."""
    two_pi = 2.0 * math.pi
    out = {}
    for name, x, period in (("hour", hour, 24.0), ("month", month, 12.0), ("dow", dow, 7.0)):
        angle = F.lit(two_pi) * x.cast("double") / F.lit(period)
        out[f"{name}_sin"] = F.sin(angle)
        out[f"{name}_cos"] = F.cos(angle)
    return out


def time_label(ts: Column) -> Column:
    """'yyyy-MM-dd HH:mm UTC', the forecast table's label."""
    return F.date_format(ts, "yyyy-MM-dd HH:mm 'UTC'")


def alert_label(ts: Column) -> Column:
    """'Mon Jan 05, 14:00 UTC', the alert's label."""
    return F.date_format(ts, "EEE MMM dd, HH:mm 'UTC'")


def whole_number_text(v: Column) -> Column:
    """A value rounded half to even and shown without decimals."""
    return F.bround(v, 0).cast("bigint").cast("string")


def regression_scores(e: Column, y: Column) -> list[Column]:
    """Aggregates n, rmse, mae, r2 for errors ``e`` against outcomes ``y``.

    R-squared is 1 - mean(e^2) / var_pop(y); with constant outcomes it is 1.0
    for a perfect fit and 0.0 otherwise.
    """
    mse = F.avg(e * e)
    var = F.var_pop(y)
    r2 = (F.when(var == 0, F.when(F.max(F.abs(e)) == 0, F.lit(1.0)).otherwise(F.lit(0.0)))
          .otherwise(F.lit(1.0) - mse / var))
    return [
        F.count(F.lit(1)).alias("n"),
        F.sqrt(mse).alias("rmse"),
        F.avg(F.abs(e)).alias("mae"),
        r2.alias("r2"),
    ]
