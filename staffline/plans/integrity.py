"""Audit of the histories: periods that are empty, overlap, leave gaps or belong to nobody.

Every row becomes two points, its start and its end.  One pass over an owner's points in date order
carries the latest end seen so far, which shows overlaps and gaps without comparing rows in pairs.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staffline.model import HISTORY_NAMES, OPEN, HrTables
from staffline.operators.joins import join_small
from staffline.operators.skew import MIN_HOT_ROWS, HotKeys, hot_keys
from staffline.plans.base import salary_parts

RULES = ("empty", "orphan", "before_hire", "overlap", "gap")

# Whose periods must follow one another without gap or overlap, where it is not the person.
OWNERS = {"department_manager": "department_id"}

QUARANTINE_COLUMNS = ("table_name", "rule", "employee_id", "department_id", "value", "from_date", "to_date")


def offending_rows(hr: HrTables, min_hot_rows: int = MIN_HOT_ROWS) -> DataFrame:
    """Every row of the four histories that breaks a rule, once for each rule it breaks.

    A row covers the days from ``from_date`` up to, but not including, ``to_date``:

    * ``empty``: it covers no day;
    * ``orphan``: its person or department does not exist;
    * ``before_hire``: it starts before the person was hired;
    * ``overlap``: another row of the same owner covers a day that it covers;
    * ``gap``: no row of the owner covers the day it ends on, yet one starts later.

    The owner is the person, or the department for manager terms.  ``value`` is the row's title or
    amount as text.
    """
    return reduce(DataFrame.unionByName, [_offending(hr, name, min_hot_rows) for name in HISTORY_NAMES])


def _offending(hr: HrTables, name: str, min_hot_rows: int) -> DataFrame:
    if name == "salary":
        return reduce(DataFrame.unionByName, [_broken(hr, name, part, hot, hot) for part, hot in salary_parts(hr, min_hot_rows)])
    counted = getattr(hr.statistics_source(), name)
    owner = OWNERS.get(name, "employee_id")
    hot_people = hot_keys(counted, ["employee_id"], min_hot_rows)
    hot_owners = hot_people if owner == "employee_id" else hot_keys(counted, [owner], min_hot_rows)
    return _broken(hr, name, getattr(hr, name), hot_people, hot_owners)


def _broken(hr: HrTables, name: str, history: DataFrame, hot_people: HotKeys, hot_owners: HotKeys) -> DataFrame:
    owner = OWNERS.get(name, "employee_id")
    rows = _with_hire_date(history, hr, hot_people)
    lost = F.col("_known").isNull()
    if "department_id" in history.columns:
        known = hr.department.select(F.col("id").alias("department_id"), F.lit(1).alias("_department")).distinct()
        rows = join_small(rows, known, "department_id", "left")
        lost |= F.col("_department").isNull()
    (value,) = {"title", "amount"} & {*history.columns} or {None}
    covers = F.col("from_date") < F.col("to_date")
    start = F.struct(
        F.col("from_date").alias("day"),
        F.col("from_date").alias("any_start"),
        F.when(covers, F.col("from_date")).alias("start"),
        F.when(covers, F.col("to_date")).alias("reach"),
        covers.cast("int").alias("starts"),
    )
    end = F.struct(
        F.col("to_date").alias("day"), *[F.lit(None).cast("date").alias(c) for c in ("any_start", "start", "reach")],
        F.lit(0).alias("starts"),
    )
    points = rows.select(
        "employee_id",
        (F.col("department_id") if "department_id" in history.columns else F.lit(None).cast("string")).alias("department_id"),
        (F.col(value) if value else F.lit(None)).cast("string").alias("value"),
        "from_date",
        "to_date",
        lost.alias("_lost"),
        "_hired",
        F.inline(F.array(start, end)),
    )
    found = _swept(points, owner, hot_owners)
    at_start = F.col("any_start").isNotNull()
    broken = {
        "empty": at_start & (F.col("from_date") >= F.col("to_date")),
        "orphan": at_start & F.col("_lost"),
        "before_hire": at_start & (F.col("from_date") < F.col("_hired")),
        "overlap": F.col("start").isNotNull()
        & ((F.col("_before") > F.col("from_date")) | (F.col("_same_day") > 1) | (F.col("_next") < F.col("to_date"))),
        "gap": ~at_start
        & (F.col("to_date") != F.lit(OPEN))
        & (F.coalesce("_reached", "to_date") <= F.col("to_date"))
        & (F.col("_last") > F.col("to_date")),
    }
    rules = F.array_compact(F.array(*[F.when(broken[rule], F.lit(rule)) for rule in RULES]))
    return found.withColumn("rule", F.explode(rules)).withColumn("table_name", F.lit(name)).select(*QUARANTINE_COLUMNS)


def _with_hire_date(history: DataFrame, hr: HrTables, hot: HotKeys) -> DataFrame:
    """Add ``_hired`` and ``_known`` (NULL for unknown people).

    Hot people meet their own few employee rows by broadcast, so their history is not gathered in one task.
    """
    people = hr.employee.groupBy(F.col("id").alias("employee_id")).agg(
        F.min("hire_date").alias("_hired"), F.count("*").alias("_known")
    )
    if hot.table is None:
        return history.join(people, "employee_id", "left")
    busy = F.coalesce(hot.holds("employee_id"), F.lit(False))
    split_up = history.where(busy).join(F.broadcast(people.where(busy)), "employee_id", "left")
    return split_up if hot.alone else history.where(~busy).join(people, "employee_id", "left").unionByName(split_up)


def _swept(points: DataFrame, owner: str, hot: HotKeys) -> DataFrame:
    """What the owner's other periods do around the day of each point.

    A hot owner's points are first summed up by day, so the pass sees one row for each day, and the
    outcome is joined back to the points by owner and day.
    """
    if hot.table is None:
        return _sweep(points, owner)
    busy = F.coalesce(hot.holds(owner), F.lit(False))
    days = points.where(busy).groupBy(owner, "day").agg(
        F.max("any_start").alias("any_start"), F.max("start").alias("start"),
        F.max("reach").alias("reach"), F.sum("starts").alias("starts"),
    )
    around = _sweep(days, owner).drop("any_start", "start", "reach", "starts")
    split_up = points.where(busy).join(around, [owner, "day"])
    return split_up if hot.alone else _sweep(points.where(~busy), owner).unionByName(split_up)


def _sweep(points: DataFrame, owner: str) -> DataFrame:
    """The latest end of periods that start before the day, or on it, and the starts around it."""
    day = F.unix_date("day")
    whole = Window.partitionBy(owner)
    onwards = whole.orderBy(day)
    backwards = whole.orderBy(-day)
    return points.withColumns(
        {
            "_before": F.max("reach").over(onwards.rangeBetween(Window.unboundedPreceding, -1)),
            "_reached": F.max("reach").over(onwards.rangeBetween(Window.unboundedPreceding, 0)),
            "_same_day": F.sum("starts").over(onwards.rangeBetween(0, 0)),
            "_next": F.min("start").over(backwards.rangeBetween(Window.unboundedPreceding, -1)),
            "_last": F.max("any_start").over(whole),
        }
    )


def integrity_summary(offending: DataFrame) -> DataFrame:
    """Rows and distinct owners that break each rule in each history; pairs without any count 0."""
    grid = offending.sparkSession.createDataFrame(
        [(name, rule) for name in HISTORY_NAMES for rule in RULES], "table_name string, rule string"
    )
    owner = F.col("employee_id").cast("string")
    for name, column in OWNERS.items():
        owner = F.when(F.col("table_name") == name, F.col(column)).otherwise(owner)
    counts = offending.groupBy("table_name", "rule").agg(
        F.count("*").alias("row_count"), F.count_distinct(owner).alias("owner_count")
    )
    return grid.join(counts, ["table_name", "rule"], "left").na.fill(0)
