"""How many intervals are open at the same time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.session import materialize

_MINUTE = 60 * 1_000_000
_DAY = 24 * 60 * _MINUTE


def _start(at: Column | str, unit: int) -> Column:
    at = F.col(at) if isinstance(at, str) else at
    return at - F.pmod(at, F.lit(unit))


def daily_peaks(intervals: DataFrame, start: str, end: str) -> DataFrame:
    """Per UTC day, the most intervals open at one instant and when that is first reached.

    An interval is open from ``start``, inclusive, to ``end``, exclusive;
    empty or reversed ones are left out. Intervals carried over from earlier
    days count from midnight on. Days on which nothing is open have no row.
    Returns day, peak and peak_at.

    Openings and closings are summed per instant before anything is sorted.
    What is open before a minute comes from sums per minute and per day, so the
    running count restarts every minute and no task sorts a day's events. Only
    the sums per day, one row for each day of the calendar, pass through one
    task.
    """
    times = intervals.where(F.col(start) < F.col(end)).select(
        F.unix_micros(start).alias("opened"), F.unix_micros(end).alias("closed"))
    events = times.select(F.inline(F.array(
        F.struct(F.col("opened").alias("at"), F.lit(1).alias("change")),
        F.struct(F.col("closed").alias("at"), F.lit(-1).alias("change")))))
    # An event without effect at every midnight shows what is carried over.
    midnights = times.agg(F.min(_start("opened", _DAY)).alias("first"), F.max("closed").alias("last")) \
        .select(F.explode(F.sequence("first", "last", F.lit(_DAY))).alias("at"),
                F.lit(0).alias("change"))
    events = materialize(events.unionByName(midnights).groupBy("at")
                         .agg(F.sum("change").alias("change"))
                         .withColumns({"day": _start("at", _DAY), "minute": _start("at", _MINUTE)}))
    minutes = events.groupBy("day", "minute").agg(F.sum("change").alias("change"))
    days = minutes.groupBy("day").agg(F.sum("change").alias("change")).select(
        "day", (F.sum("change").over(Window.orderBy("day")) - F.col("change")).alias("carried"))
    within = F.sum("change").over(Window.partitionBy("day").orderBy("minute")) - F.col("change")
    before = minutes.withColumn("within", within).join(days, "day").select(
        "minute", (F.col("carried") + F.col("within")).alias("before"))
    running = F.sum("change").over(Window.partitionBy("minute").orderBy("at"))
    counted = (events.withColumn("running", running).join(before, "minute")
               .select("day", "at", (F.col("before") + F.col("running")).alias("open")))
    peak = counted.groupBy("day").agg(F.max(F.struct("open", (-F.col("at")).alias("earlier")))
                                      .alias("peak"))
    return peak.where("peak.open > 0").select(
        F.date_from_unix_date((F.col("day") / _DAY).cast("int")).alias("day"),
        F.col("peak.open").alias("peak"),
        F.timestamp_micros(-F.col("peak.earlier")).alias("peak_at"))


_HOUR = 60 * _MINUTE


# What a row stands for: its closing and its opening, each as a value with its kind, and the best
# value of any other kind. Openings are negated, so that the next one is the largest.
_SIDES = ["closing", "closing_rest", "opening", "opening_rest"]


def _best_before(rows: DataFrame, keys: list[str], order: list[Column], side: str) -> DataFrame:
    """Add the largest value before each row with its kind, and the largest of any other kind.

    Where the value of a row meets the largest so far and is of another kind, the
    lesser of the two is left behind. The largest one left behind is the best that
    all kinds but the leading one reach.
    """
    past = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    own, leader, rest = F.col(side), F.col(f"{side}_before"), f"{side}_rest"
    lesser = F.when(leader["kind"] != own["kind"], F.least(leader["value"], own["value"]))
    return (rows.withColumn(f"{side}_before", F.max(side).over(past))
            .withColumn(rest, F.greatest(rest, lesser))
            .withColumn(f"{rest}_before", F.max(rest).over(past)))


def clashes(intervals: DataFrame, owner: str, kind: str, start: str, end: str,
            distinct: bool = False) -> DataFrame:
    """Owners with intervals of different kinds open at the same instant.

    An interval is open from ``start``, inclusive, to ``end``, exclusive; empty
    or reversed ones and those without owner or kind are left out. With
    ``distinct``, rows that are equal in every column count once. Returns per
    owner with a clash: the owner, intervals (all of theirs), clashing (those
    that clash with at least one other) and first_clash_at.

    Intervals are never paired. One clashes if an interval of another kind that
    opened before it closes after its start, or if the next one of another kind
    opens before its end. Intervals are dealt once, by owner and hour of opening,
    so that an owner with very many is spread over many tasks. Each hour learns of
    the others only the last closing before it and the next opening after it.
    """
    spans = (intervals.where((F.col(start) < F.col(end)) & F.col(owner).isNotNull()
                             & F.col(kind).isNotNull())
             .withColumn("_hour", _start(F.unix_micros(start), _HOUR)).repartition(owner, "_hour"))
    if distinct:
        spans = spans.distinct()
    spans = spans.select(F.col(owner).alias("owner"), F.col("_hour").alias("hour"),
                         F.col(kind).alias("kind"), F.unix_micros(start).alias("opened"),
                         F.unix_micros(end).alias("closed"))
    by_opening = Window.partitionBy("owner", "hour").orderBy("opened", "kind")
    within = spans.withColumns({
        "closing": F.struct(F.col("closed").alias("value"), "kind"), "closing_rest": F.lit(None).cast("long"),
        "opening": F.struct((-F.col("opened")).alias("value"), "kind"),
        # Set where the kind changes, so the next one set is the next opening of another kind.
        "opening_rest": F.when(F.lag("kind").over(by_opening) != F.col("kind"), -F.col("opened"))})
    within = _best_before(within, ["owner", "hour"], [F.asc("opened"), F.asc("kind")], "closing").withColumn(
        "next_opening", F.expr("lead(opening_rest) IGNORE NULLS OVER "
                               "(PARTITION BY owner, hour ORDER BY opened, kind)"))
    hours = within.groupBy("owner", "hour").agg(*(F.max(c).alias(c) for c in _SIDES))
    hours = _best_before(hours, ["owner"], [F.asc("hour")], "closing")
    hours = _best_before(hours, ["owner"], [F.desc("hour")], "opening")
    # Most hours neither reach into others nor are reached.
    reached = ((F.col("closing_before.value") > -F.col("opening.value"))
               | (-F.col("opening_before.value") < F.col("closing.value")))
    outside = hours.where(reached).select(
        "owner", "hour", *(F.col(f"{c}_before").alias(f"{c}_outside") for c in _SIDES))

    def of_another_kind(*leaders: str) -> list[Column]:
        return [F.when(F.col(c)["kind"] != F.col("kind"), F.col(c)["value"]) for c in leaders]

    found = within.join(outside, ["owner", "hour"], "left").select(
        "owner", "opened", "closed",
        F.greatest(*of_another_kind("closing_before", "closing_outside"),
                   "closing_rest_before", "closing_rest_outside").alias("last_closing"),
        (-F.greatest(*of_another_kind("opening_outside"), "next_opening", "opening_rest_outside"))
        .alias("next_opening"))
    at_start = F.col("last_closing") > F.col("opened")
    return found.groupBy("owner").agg(
        F.count(F.lit(1)).alias("intervals"),
        F.count_if(at_start | (F.col("next_opening") < F.col("closed"))).alias("clashing"),
        F.timestamp_micros(F.min(F.when(at_start, F.col("opened")))).alias("first_clash_at")
    ).where("clashing > 0").withColumnRenamed("owner", owner)
