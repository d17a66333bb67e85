"""How people move on: waits for the next title, and positions in the years to come."""

from __future__ import annotations

import datetime
from collections import defaultdict

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staffline.functions.dates import whole_months
from staffline.model import DEFAULT_AS_OF, HrTables
from staffline.operators.joins import join_small
from staffline.operators.skew import hot_keys
from staffline.operators.temporal import latest_on_days, yearly_days
from staffline.plans.base import deal_by_person, departments

# The projection is worked out on one machine from one count for each pair of positions.
MOST_MOVES = 1_000_000


def next_title_wait(hr: HrTables, as_of: datetime.date = DEFAULT_AS_OF) -> DataFrame:
    """How long women and men in each title wait for their next title (Kaplan-Meier).

    Each title period is a wait.  It ends in a move if the person starts another title on its last
    day; people who left or still hold the title are watched until then or ``as_of``, without a
    move.  ``still_waiting`` is the estimated share still in the title after ``wait_months``.  Waits
    are first counted by title, gender and month, so the running totals add up a few hundred rows a
    group.  Columns: ``title, gender, wait_months, waiting_count, moved_count, still_waiting``.
    """
    started = hr.title.groupBy("employee_id", F.col("from_date").alias("to_date")).agg(
        F.min("title").alias("_first"), F.max("title").alias("_last")
    )
    waits = hr.title.where((F.col("from_date") < F.col("to_date")) & (F.col("from_date") < F.lit(as_of)))
    another = (F.col("_first") != F.col("title")) | (F.col("_last") != F.col("title"))
    moved = (F.col("to_date") <= F.lit(as_of)) & F.coalesce(another, F.lit(False))
    genders = hr.employee.select(F.col("id").alias("employee_id"), "gender").distinct()
    months = whole_months(F.col("from_date"), F.least("to_date", F.lit(as_of)))
    counts = (
        waits.join(started, ["employee_id", "to_date"], "left")
        .join(genders, "employee_id", "left")
        .groupBy("title", "gender", months.alias("wait_months"))
        .agg(F.count("*").alias("waits"), F.count_if(moved).alias("moved_count"))
    )
    group = Window.partitionBy("title", "gender")
    waiting = F.sum("waits").over(group.orderBy(F.desc("wait_months")))
    steps = counts.withColumn("waiting_count", waiting).where("moved_count > 0")
    stay = 1 - F.col("moved_count") / F.col("waiting_count")
    return steps.select(
        "title", "gender", "wait_months", "waiting_count", "moved_count",
        F.product(stay).over(group.orderBy("wait_months")).alias("still_waiting"),
    )


def yearly_moves(hr: HrTables, as_of: datetime.date = DEFAULT_AS_OF, years: int = 5) -> DataFrame:
    """People by year and by their position then and a year later, up to ``as_of``.

    A position is a struct of department and title.  ``earlier`` is NULL for people who had none a
    year before, ``later`` for those who have none a year on.  Moves into the first year and out of the
    last are not known: the first has no arrivals, the last has ``year`` = ``as_of``'s and no ``later``.
    """
    source = hr.statistics_source()
    hot = hot_keys(source.title.select("employee_id").union(source.department_employee.select("employee_id")), ["employee_id"])
    deal = (lambda rows: deal_by_person(rows, hot)) if hot.table is None else None
    days = yearly_days(as_of, as_of.year - years)
    states = latest_on_days(days, deal, title=hr.title, department_id=hr.department_employee)
    held = join_small(states.where("title is not null"), departments(hr), "department_id").where("department is not null")
    person = Window.partitionBy("employee_id").orderBy("year")
    position, year = F.struct("department", "title"), F.col("year")
    place = held.select("employee_id", F.year("day").alias("year"), position.alias("position"))
    beside = place.withColumns(
        {
            "next": F.when(F.lead("year").over(person) == year + 1, F.lead("position").over(person)),
            "new": (year > as_of.year - years) & ~F.coalesce(F.lag("year").over(person) == year - 1, F.lit(False)),
        }
    )
    nowhere = F.lit(None).cast(place.schema["position"].dataType)
    onward = F.struct(year.alias("year"), F.col("position").alias("earlier"), F.col("next").alias("later"))
    arrival = F.struct((year - 1).alias("year"), nowhere.alias("earlier"), F.col("position").alias("later"))
    moves = beside.select(F.inline(F.when(F.col("new"), F.array(onward, arrival)).otherwise(F.array(onward))))
    return moves.groupBy("year", "earlier", "later").agg(F.count("*").alias("people"))


def headcount_projection(hr: HrTables, as_of: datetime.date = DEFAULT_AS_OF, years: int = 5) -> DataFrame:
    """Expected staff of each department and title in the next ``years`` if moves go on as before.

    The moves between positions of the last ``years`` years are pooled.  Every year the same share of
    a position's people goes to each other position or leaves, and the mean number of people joins.
    A position that nobody held at the start of any of those years keeps its people.  Columns:
    ``department, title, year, expected_count, expected_exits``; exits are NULL in the first year.
    """
    moves = yearly_moves(hr, as_of, years).limit(MOST_MOVES + 1).collect()
    if len(moves) > MOST_MOVES:
        raise ValueError(f"more than {MOST_MOVES} kinds of moves between positions")
    positions = sorted({p for move in moves for p in (move.earlier, move.later) if p})
    now, joins, before, onward = (defaultdict(int) for _ in range(4))
    for move in moves:
        if move.year == as_of.year:
            now[move.earlier] += move.people
        elif move.earlier is None:
            joins[move.later] += move.people
        else:
            before[move.earlier] += move.people
            onward[move.earlier, move.later] += move.people
    onward |= {(p, p): 1 for p in positions if not before[p]}

    rows = [(*p, as_of.year, float(now[p]), None) for p in positions]
    count = {p: float(now[p]) for p in positions}
    for year in range(as_of.year + 1, as_of.year + years + 1):
        following = {p: joins[p] / years for p in positions} | {None: 0.0}
        exits = dict.fromkeys(positions, 0.0)
        for (p, q), people in onward.items():
            part = count[p] * people / (before[p] or 1)
            following[q] += part
            exits[p] += part if q is None else 0.0
        count = following
        rows += [(*p, year, count[p], exits[p]) for p in positions]
    return hr.title.sparkSession.createDataFrame(
        rows, "department string, title string, year bigint, expected_count double, expected_exits double"
    )
