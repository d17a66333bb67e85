"""Looking up people: their whole deep-dive page, read from their own rows only."""

from __future__ import annotations

import dataclasses
import datetime
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staffline.model import DEFAULT_AS_OF, HrTables
from staffline.plans.audits import past_period_lengths
from staffline.plans.base import people
from staffline.plans.records import BENCHMARK_ORDER, employee_deep_dive, historic_employee_records
from staffline.plans.reports import employee_event_feed, employee_profile_card, select_people

# Up to so many ids are written into the filters of the scans; beyond that they are joined.
MOST_LISTED = 1_000


def only_people(hr: HrTables, wanted: DataFrame) -> HrTables:
    """The tables with the rows of the people in ``wanted`` (``employee_id``) only.

    Departments and manager terms stay whole, and so do the names of managers.
    """
    listed = [row.employee_id for row in wanted.limit(MOST_LISTED + 1).collect()]

    def keep(table: DataFrame, key: str) -> DataFrame:
        if len(listed) <= MOST_LISTED:
            return table.where(F.col(key).isin(listed))
        return table.join(wanted.withColumnRenamed("employee_id", key), key, "left_semi")

    source = hr.statistics_source()
    own = {name: keep(getattr(hr, name), "employee_id") for name in ("title", "salary", "department_employee")}
    part = hr.replace(employee=keep(hr.employee, "id"), **own)
    return dataclasses.replace(part, source=source.replace(salary=keep(source.salary, "employee_id")))


def employee_lookup_report(
    hr: HrTables,
    employee_name: str | None = None,
    employee_id: int | None = None,
    as_of: datetime.date = DEFAULT_AS_OF,
) -> DataFrame:
    """The whole page of everyone with this exact name, or of one id.

    Columns ``employee_id, section, position, line_1, line_2, from_date, to_date``.  Sections are
    ``card`` (the two lines of the profile card), ``benchmark`` (positions 1 to 4 for tenure, title,
    department and gender: the peers' mean salary and the comparison), ``event`` (the latest events
    with their day) and ``title`` and ``department`` (closed periods with their whole months, latest
    first).  A section without source rows is absent.

    The ids are found first, so every history is read for these people only; benchmarks still cover
    all current staff, so each row equals the one in the full reports.
    """
    wanted = select_people(people(hr), employee_name, employee_id).select("employee_id").distinct()
    own = only_people(hr, wanted)
    records = employee_deep_dive(historic_employee_records(own, as_of, staff=hr))
    records = select_people(records, employee_name, employee_id)
    card = employee_profile_card(records)
    peers = F.array(
        *[
            F.struct(
                F.lit(place).alias("position"),
                F.col(f"{kind}_benchmark_salary").alias("line_1"),
                F.col(f"{kind}_comparison").cast("string").alias("line_2"),
            )
            for place, kind in enumerate(BENCHMARK_ORDER, start=1)
        ]
    )
    latest_first = Window.partitionBy("employee_id", "kind").orderBy(F.desc("from_date"), F.desc("to_date"), "value")
    periods = past_period_lengths(own).withColumn("position", F.row_number().over(latest_first))
    no_date = F.lit(None).cast("date")
    sections = [
        _section(card, F.lit("card"), F.lit(1), "line_1", "line_2", no_date, no_date),
        _section(card.select("employee_id", F.inline(peers)), F.lit("benchmark"), F.col("position"), "line_1", "line_2", no_date, no_date),
        _section(employee_event_feed(records), F.lit("event"), F.col("event_order"), "line_1", "line_2", F.col("event_date"), no_date),
        _section(periods, F.col("kind"), F.col("position"), "value", "period_months", F.col("from_date"), F.col("to_date")),
    ]
    return reduce(DataFrame.unionByName, sections)


def _section(rows: DataFrame, section, position, line_1: str, line_2: str, from_date, to_date) -> DataFrame:
    return rows.select(
        "employee_id",
        section.alias("section"),
        position.cast("bigint").alias("position"),
        F.col(line_1).alias("line_1"),
        F.col(line_2).cast("string").alias("line_2"),
        from_date.alias("from_date"),
        to_date.alias("to_date"),
    )


def name_of(hr: HrTables, employee_id: int) -> str | None:
    """The name of one person, or None if there is none with this id."""
    found = people(hr).where(F.col("employee_id") == employee_id).orderBy("employee_name").first()
    return found.employee_name if found else None
