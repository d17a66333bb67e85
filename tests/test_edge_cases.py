"""Edge cases of the timeline, snapshot, dashboards and audits on hand-built rows."""

import datetime

from staffline.model import OPEN
from staffline.operators.repair import repair_tables
from staffline.plans import dashboards, records, reports, snapshot, timeline
from tests.hrdata import D, periods, raw_tables

AS_OF = datetime.date(2021, 9, 25)
MGR = [(900001, "d001", D(1990, 1, 1), OPEN)]
MGR_PERSON = [(900001, D(1960, 1, 1), "Ana", "Brook", "F", D(1990, 1, 1))]


def test_same_day_changes_give_zero_length_slices(spark):
    employee = [(1, D(1970, 1, 1), "Pat", "Quill", "M", D(2000, 1, 1))] + MGR_PERSON
    title = periods(1, ["Staff", "Senior Staff"], [D(2000, 1, 1), D(2005, 1, 1)])
    salary = periods(1, [100, 200], [D(2000, 1, 1), D(2005, 1, 1)])
    dept = periods(1, ["d001"], [D(2000, 1, 1)])
    hr = repair_tables(raw_tables(spark, employee, title, salary, dept, MGR))
    kept = timeline.historic_join_table(hr).where("employee_id = 1")
    starts = kept.where(kept.effective_date == D(2005, 1, 1)).orderBy("expiry_date").collect()
    assert len(starts) == 3
    assert (starts[-1].title, starts[-1].salary, starts[-1].expiry_date) == ("Senior Staff", 200, OPEN)
    strict = timeline.historic_join_table(hr, keep_empty=False).where("employee_id = 1")
    assert strict.count() == 2
    assert strict.where(strict.effective_date == D(2005, 1, 1)).count() == 1


def test_single_salary_row_and_zero_base(spark):
    employee = [
        (1, D(1970, 1, 1), "Pat", "Quill", "M", D(2000, 1, 1)),
        (2, D(1971, 1, 1), "Rae", None, "F", D(2000, 1, 1)),
    ] + MGR_PERSON
    title = periods(1, ["Staff"], [D(2000, 1, 1)]) + periods(2, ["Staff"], [D(2000, 1, 1)])
    salary = periods(1, [50000], [D(2000, 1, 1)]) + periods(2, [0, 20201], [D(2000, 1, 1), D(2001, 1, 1)])
    dept = periods(1, ["d001"], [D(2000, 1, 1)]) + periods(2, ["d001"], [D(2000, 1, 1)])
    hr = repair_tables(raw_tables(spark, employee, title, salary, dept, MGR))
    rows = {r.employee_id: r for r in snapshot.current_employee_snapshot(hr, AS_OF).collect()}
    assert rows[1].salary_percentage_change is None
    assert rows[2].salary_percentage_change is None
    # A NULL last name is left out together with its space.
    assert rows[2].employee_name == "Rae"


def test_raise_rounding_tie(spark):
    employee = [(1, D(1970, 1, 1), "Pat", "Quill", "M", D(2000, 1, 1))] + MGR_PERSON
    hr = repair_tables(
        raw_tables(
            spark,
            employee,
            periods(1, ["Staff"], [D(2000, 1, 1)]),
            periods(1, [20000, 20201], [D(2000, 1, 1), D(2001, 1, 1)]),
            periods(1, ["d001"], [D(2000, 1, 1)]),
            MGR,
        )
    )
    assert snapshot.current_employee_snapshot(hr, AS_OF).first().salary_percentage_change == 1.01


def test_dashboard_rounding_and_group_of_one(spark):
    employee = [
        (1, D(1970, 1, 1), "A", "A", "M", D(2000, 1, 1)),
        (2, D(1970, 1, 1), "B", "B", "M", D(2000, 1, 1)),
        (3, D(1970, 1, 1), "C", "C", "F", D(2000, 1, 1)),
    ] + MGR_PERSON
    title = [(i, "Staff", D(2000, 1, 1), OPEN) for i in (1, 2, 3)]
    salary = [(1, 50000, D(2000, 1, 1), OPEN), (2, 50001, D(2000, 1, 1), OPEN), (3, 70000, D(2000, 1, 1), OPEN)]
    dept = [(i, "d001", D(2000, 1, 1), OPEN) for i in (1, 2, 3)]
    hr = repair_tables(raw_tables(spark, employee, title, salary, dept, MGR))
    snap = snapshot.snapshot_detail(hr, AS_OF)
    rows = {r.gender: r for r in dashboards.company_level_dashboard(snap).collect()}
    assert rows["M"].median_salary == 50000
    assert rows["M"].avg_salary == 50001
    assert rows["M"].stddev_salary == 1
    assert rows["F"].stddev_salary is None
    assert rows["F"].inter_quartile_range == 0
    assert rows["M"].employee_percentage == 67 and rows["F"].employee_percentage == 33


def test_department_without_open_manager_leaves_snapshot(spark):
    employee = [(1, D(1970, 1, 1), "Pat", "Quill", "M", D(2000, 1, 1))] + MGR_PERSON
    closed = [(900001, "d001", D(1990, 1, 1), D(2010, 1, 1))]
    hr = repair_tables(
        raw_tables(
            spark,
            employee,
            periods(1, ["Staff"], [D(2000, 1, 1)]),
            periods(1, [100], [D(2000, 1, 1)]),
            periods(1, ["d001"], [D(2000, 1, 1)]),
            closed,
        )
    )
    assert snapshot.current_join_table(hr).count() == 1
    assert snapshot.current_employee_snapshot(hr, AS_OF).count() == 0


def test_female_card_label_and_namesake_managers(spark):
    employee = [
        (1, D(1975, 3, 3), "Mia", "Stone", "F", D(2000, 1, 1)),
        (900001, D(1960, 1, 1), "Al", "Smith", "M", D(1990, 1, 1)),
        (900002, D(1961, 1, 1), "Al", "Smith", "M", D(1990, 1, 1)),
    ]
    managers = [(900001, "d001", D(1990, 1, 1), D(2010, 1, 1)), (900002, "d001", D(2010, 1, 1), OPEN)]
    hr = repair_tables(
        raw_tables(
            spark,
            employee,
            periods(1, ["Staff"], [D(2000, 1, 1)]),
            periods(1, [100], [D(2000, 1, 1)]),
            periods(1, ["d001"], [D(2000, 1, 1)]),
            managers,
        )
    )
    events = timeline.change_events(hr).orderBy("event_order").collect()
    assert [e.event_name for e in events] == [None, None]
    deep = records.employee_deep_dive(records.historic_employee_records(hr, AS_OF))
    card = reports.employee_profile_card(deep).first()
    assert card.line_2 == "FEMALE 46, BIRTHDAY 1975-03-03"


def test_leaver_without_current_peer_loses_final_slice(spark):
    employee = [
        (1, D(1970, 1, 1), "Pat", "Quill", "M", D(2000, 1, 1)),
        (2, D(1970, 1, 1), "Lee", "Ward", "M", D(2000, 1, 1)),
    ] + MGR_PERSON
    title = periods(1, ["Staff"], [D(2000, 1, 1)]) + periods(2, ["Staff", "Technique Leader"], [D(2000, 1, 1), D(2005, 1, 1)], D(2008, 1, 1))
    salary = periods(1, [100], [D(2000, 1, 1)]) + periods(2, [100], [D(2000, 1, 1)], D(2008, 1, 1))
    dept = periods(1, ["d001"], [D(2000, 1, 1)]) + periods(2, ["d001"], [D(2000, 1, 1)], D(2008, 1, 1))
    hr = repair_tables(raw_tables(spark, employee, title, salary, dept, MGR))
    recs = records.historic_employee_records(hr, AS_OF).where("employee_id = 2").collect()
    assert [r.event_order for r in recs] == [2]
