"""Five-field cron expressions turned into run times with column functions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MACROS = {"@hourly": "0 * * * *", "@daily": "0 0 * * *", "@midnight": "0 0 * * *", "@weekly": "0 0 * * 0", "@monthly": "0 0 1 * *",
          "@yearly": "0 0 1 1 *", "@annually": "0 0 1 1 *"}
MONTHS = ("jan", "feb", "mar", "apr", "may", "jun", "jul", "aug", "sep", "oct", "nov", "dec")
WEEKDAYS = ("sun", "mon", "tue", "wed", "thu", "fri", "sat")
#: Lowest and highest value of each field, and the names that stand for its values from the lowest on.
FIELDS = {"minutes": (0, 59, ()), "hours": (0, 23, ()), "days": (1, 31, ()), "months": (1, 12, MONTHS), "weekdays": (0, 6, WEEKDAYS)}
ITEM = r"^(\*|\?|[a-z0-9]+)(?:-([a-z0-9]+))?(?:/([0-9]+))?$"


def field_values(field: Column, low: int, high: int, names: tuple[str, ...]) -> Column:
    """The values that a field stands for; NULL if it cannot be read.

    A field lists values, ranges and steps: ``*``, ``5``, ``1-5``, ``*/15``, ``10-40/10``; ``5/10`` runs to the end.
    """
    def number(text: Column) -> Column:
        found = text.try_cast("int")
        for value, name in enumerate(names, low):
            found = F.when(text == name, F.lit(value)).otherwise(found)
        return found

    def values(item: Column) -> Column:
        first, last, step = (F.regexp_extract(item, ITEM, i) for i in (1, 2, 3))
        every = first.isin("*", "?")
        start = F.when(every, F.lit(low)).otherwise(number(first))
        end = F.when(every, F.lit(high)).when(last != "", number(last)).when(step != "", F.lit(high)).otherwise(start)
        by = F.when(step == "", F.lit(1)).otherwise(step.try_cast("int"))
        good = (first != "") & ~(every & (last != "")) & (start >= low) & (start <= end) & (end <= high) & (by > 0)
        return F.when(good, F.sequence(start, end, by))

    return F.array_distinct(F.flatten(F.transform(F.split(field, ",", -1), values)))


def parsed(expression: Column) -> Column:
    """A struct with the values of each of FIELDS and whether both day fields restrict the days; NULL if unreadable."""
    text = F.lower(F.trim(expression))
    macro = F.create_map(*[F.lit(x) for pair in MACROS.items() for x in pair])
    parts = F.split(F.coalesce(F.try_element_at(macro, text), text), r"\s+")
    values = [field_values(F.get(parts, F.lit(i)), *limits).alias(name) for i, (name, limits) in enumerate(FIELDS.items())]
    either = ~F.get(parts, F.lit(2)).isin("*", "?") & ~F.get(parts, F.lit(4)).isin("*", "?")
    whole = F.struct(*values, either.alias("either_day"))
    readable = F.size(parts) == 5
    for value in values:
        readable &= value.isNotNull()
    return F.when(readable, whole)


def run_times(jobs: DataFrame, start: str, end: Column) -> DataFrame:
    """Every run of each row's ``cron`` (see :func:`parsed`) from the column ``start`` until ``end``, as ``run_at`` in UTC.

    Days are listed first and those without a run dropped before hours and minutes are.
    """
    day = F.col("_day")
    by_date, by_weekday = F.array_contains("cron.days", F.dayofmonth(day)), F.array_contains("cron.weekdays", F.dayofweek(day) - 1)
    runs_on = F.array_contains("cron.months", F.month(day)) & F.when(F.col("cron.either_day"), by_date | by_weekday).otherwise(by_date & by_weekday)
    days = jobs.where(F.col(start) <= end).withColumn("_day", F.explode(F.sequence(F.to_date(start), F.to_date(end)))).where(runs_on)
    minutes = days.withColumn("_hour", F.explode("cron.hours")).withColumn("_minute", F.explode("cron.minutes"))
    at = day.cast("timestamp") + F.make_dt_interval(F.lit(0), F.col("_hour"), F.col("_minute"))
    return minutes.withColumn("run_at", at).where((F.col("run_at") >= F.col(start)) & (F.col("run_at") <= end)).drop("_day", "_hour", "_minute")
