"""Column expressions shared by the operators: classes, buckets and labels."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Hour-of-day bounds (local time) of the action-time context.
HOUR_BOUNDS = (6, 9, 11, 14, 16, 20, 22)
# Device price bounds in rupees of the price context.
PRICE_BOUNDS = (7649, 9499, 11245, 14295)
# Local clock of the action-time context: UTC+05:30, in minutes.
IST_OFFSET_MINUTES = 330

# Duration bands (inclusive, seconds) of the single-success threshold:
# (low, high, base duration, slope numerator, slope denominator, intercept).
# Above the last band the threshold is a flat 50 seconds.
WATCH_THRESHOLD_BANDS = (
    (5, 19, 5, 3.7189182474712084, 15, 10.95394866571609),
    (20, 34, 20, 7.005242627404698, 15, 20.989031673191437),
    (35, 49, 35, 9.664034032498712, 15, 30.722644851502906),
    (50, 63, 50, 17.073812758946673, 13, 34.34993065881188),
)
WATCH_THRESHOLD_ABOVE = (63, 50.0)


def count_bounds_at_most(x: Column, bounds: Sequence[float]) -> Column:
    """Number of bounds <= x; NULL for NULL (a range bucket with uneven widths)."""
    total = None
    for bound in bounds:
        term = F.when(x >= F.lit(bound), 1).otherwise(0)
        total = term if total is None else total + term
    return F.when(x.isNull(), None).otherwise(total)


def watch_threshold(d: Column) -> Column:
    """Seconds a play must exceed to count as a qualifying watch, per duration band.

    A duration between two bands (such as 19.5) has no threshold (NULL).
    """
    expr = None
    for low, high, base, slope_num, slope_den, intercept in WATCH_THRESHOLD_BANDS:
        value = ((d - F.lit(base)) * F.lit(slope_num)) / F.lit(slope_den) + F.lit(intercept)
        cond = d.between(low, high)
        expr = F.when(cond, value) if expr is None else expr.when(cond, value)
    above, flat = WATCH_THRESHOLD_ABOVE
    return expr.when(d > F.lit(above), F.lit(flat))


def referrer_class(raw: Column) -> Column:
    """Normalise a free-text feed referrer into one of eight classes.

    Lower-case, delete every ``trending_``, then the first matching rule wins;
    anything else, NULL included, is ``others``.
    """
    x = F.replace(F.lower(raw), F.lit("trending_"), F.lit(""))
    suggested = x.contains("suggested")
    return (
        F.when(x.startswith("trendingfeed"),
               F.when(suggested, "trendingfeed_suggested").otherwise("trendingfeed"))
        .when(x.startswith("videofeed"),
              F.when(suggested, "videofeed_suggested").otherwise("videofeed"))
        .when(x.startswith("bucket"), "bucket")
        .when(x.startswith("profilepost"), "profilepost")
        .when(x.startswith("tagfeed") | x.startswith("trendingtagfeed")
              | x.startswith("freshtagfeed") | x.startswith("videotagfeed"), "tagfeed")
        .otherwise("others")
    )


def rounded_mean_price(p1: Column, p2: Column) -> Column:
    """Mean of two prices rounded half away from zero, else whichever exists."""
    mean = F.round((p1 + p2) / F.lit(2.0), 0).cast("long")
    return F.coalesce(mean, p1, p2)


def price_bucket(price: Column, bounds: Sequence[float] = PRICE_BOUNDS) -> Column:
    """Price to ``'0'``..``'4'``; NULL price to ``'-1'``."""
    return F.coalesce(count_bounds_at_most(price, bounds).cast("string"), F.lit("-1"))


def action_time_bucket(ts: Column, offset_minutes: int = IST_OFFSET_MINUTES,
                       bounds: Sequence[int] = HOUR_BOUNDS) -> Column:
    """``'<hour band 0..7>_<weekday 1..7>'`` on the local clock."""
    from feedlens.functions.time import local_hour, local_weekday

    hour = local_hour(ts, offset_minutes)
    return F.concat(count_bounds_at_most(hour, bounds).cast("string"), F.lit("_"),
                    local_weekday(ts, offset_minutes).cast("string"))


def as_label(flag: Column) -> Column:
    """0/1 label: 1 when the flag is true, 0 when false or NULL."""
    return F.when(flag, F.lit(1)).otherwise(F.lit(0)).cast("int")


def mode_key(count: Column, value: Column) -> Column:
    """Ordering key whose minimum picks the most frequent value.

    Highest count first; on a tie a non-NULL value beats NULL and the smaller
    value wins, so NULL is chosen only when it alone has the top count.
    """
    return F.struct((-count).alias("neg_count"), value.isNull().alias("is_null"),
                    value.alias("value"))
