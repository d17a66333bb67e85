"""Two documented people: a snapshot row and a full timeline with its reports.

Names are made up for the test; dates and amounts follow the documented cases.
"""

import datetime

from pyspark.sql import functions as F

from staffline.model import OPEN
from staffline.operators.repair import repair_tables
from staffline.plans import records, reports, snapshot, timeline
from tests.hrdata import D, periods, raw_tables

AS_OF = datetime.date(2021, 9, 25)


def _person_11669(spark):
    employee = [
        (11669, D(1975, 3, 3), "Lena", "Amaro", "M", D(2004, 4, 7)),
        (11670, D(1980, 1, 1), "Otto", "Peers", "M", D(2004, 1, 1)),
        (900001, D(1960, 1, 1), "Ana", "Brook", "F", D(1990, 1, 1)),
        (900002, D(1961, 1, 1), "Cyril", "Dane", "M", D(1990, 1, 1)),
    ]
    title = periods(11669, ["Engineer", "Senior Engineer"], [D(2015, 5, 12), D(2020, 5, 12)]) + periods(
        11670, ["Engineer"], [D(2010, 1, 1)]
    )
    starts = [D(2015, 5, 12), D(2016, 5, 12), D(2017, 5, 12), D(2018, 5, 11), D(2019, 5, 11), D(2020, 5, 11)]
    salary = periods(11669, [41183, 43577, 43930, 43681, 47046, 47373], starts) + periods(11670, [60000], [D(2010, 1, 1)])
    dept = periods(11669, ["d004", "d009"], [D(2015, 5, 12), D(2019, 6, 12)]) + periods(11670, ["d004"], [D(2010, 1, 1)])
    managers = [(900001, "d004", D(2010, 1, 1), OPEN), (900002, "d009", D(2010, 1, 1), OPEN)]
    return repair_tables(raw_tables(spark, employee, title, salary, dept, managers))


def test_timeline_events_of_11669(spark):
    hr = _person_11669(spark)
    rows = timeline.change_events(hr).where("employee_id = 11669").orderBy("event_order").collect()
    got = [
        (r.event_order, r.effective_date, r.expiry_date, r.salary, r.event_name, r.salary_amount_change,
         r.salary_percentage_change)
        for r in rows
    ]
    assert got == [
        (1, D(2020, 5, 12), OPEN, 47373, "Title Change", 0, 0.0),
        (2, D(2020, 5, 11), D(2020, 5, 12), 47373, "Salary Increase", 327, 0.7),
        (3, D(2019, 6, 12), D(2020, 5, 11), 47046, "Dept Transfer", 0, 0.0),
        (4, D(2019, 5, 11), D(2019, 6, 12), 47046, "Salary Increase", 3365, 7.7),
        (5, D(2018, 5, 11), D(2019, 5, 11), 43681, "Salary Decrease", -249, -0.57),
        (6, D(2017, 5, 12), D(2018, 5, 11), 43930, "Salary Increase", 353, 0.81),
        (7, D(2016, 5, 12), D(2017, 5, 12), 43577, "Salary Increase", 2394, 5.81),
        (8, D(2015, 5, 12), D(2016, 5, 12), 41183, None, None, None),
    ]


def test_records_card_and_feed_of_11669(spark):
    hr = _person_11669(spark)
    recs = records.historic_employee_records(hr, AS_OF)
    latest = recs.where("employee_id = 11669 AND event_order = 1").first()
    assert latest.employee_age == 46
    assert latest.previous_latest_salary == 47046
    assert latest.latest_salary_percentage_change == 0.7
    assert latest.latest_salary_amount_change == 327
    assert (latest.company_tenure_years, latest.title_tenure_years, latest.title_tenure_months) == (17, 1, 4)
    assert latest.department_tenure_years == 2
    assert recs.where("employee_id = 11669").count() == 8

    deep = records.employee_deep_dive(recs)
    card = reports.employee_profile_card(deep, employee_id=11669).first()
    assert card.line_1 == "SENIOR ENGINEER - CUSTOMER SERVICE"
    assert card.line_2 == "MALE 46, BIRTHDAY 1975-03-03"
    assert card.salary == "$47,373"

    feed = reports.employee_event_feed(deep, employee_name="Lena Amaro").orderBy("event_order").collect()
    assert [(r.event_order, r.line_1, r.line_2) for r in feed] == [
        (1, "To: Senior Engineer", "To: Engineer"),
        (2, "New salary: $47,373", "Increase: $327 (+0.7 %)"),
        (3, "To: Customer Service", "From: Production"),
        (4, "New salary: $47,046", "Increase: $3,365 (+7.7 %)"),
        (5, "New salary: $43,681", "Decrease: $-249 (-0.6 %)"),
    ]


def test_snapshot_of_10005_from_raw_dates(spark):
    employee = [
        (10005, D(1973, 1, 21), "Kim", "Marlow", "M", D(2007, 9, 12)),
        (900003, D(1960, 1, 1), "Ida", "Roe", "F", D(1990, 1, 1)),
    ]
    title = periods(10005, ["Staff", "Senior Staff"], [D(2007, 9, 12), D(2014, 9, 12)])
    starts = [
        D(2007, 9, 12), D(2008, 9, 12), D(2009, 9, 12), D(2010, 9, 11), D(2011, 9, 11), D(2012, 9, 11),
        D(2013, 9, 11), D(2014, 9, 10), D(2015, 9, 10), D(2016, 9, 10), D(2017, 9, 10), D(2018, 9, 9),
        D(2019, 9, 9),
    ]
    amounts = [78228, 82621, 83735, 85572, 85076, 86050, 88448, 88063, 89724, 90392, 90531, 91453, 94692]
    salary = periods(10005, amounts, starts)
    dept = periods(10005, ["d003"], [D(2007, 9, 12)])
    managers = [(900003, "d003", D(2000, 1, 1), OPEN)]
    hr = repair_tables(raw_tables(spark, employee, title, salary, dept, managers))
    row = snapshot.current_employee_snapshot(hr, AS_OF).where(F.col("employee_id") == 10005).first()
    assert (row.title, row.salary, row.department) == ("Senior Staff", 94692, "Human Resources")
    assert row.salary_percentage_change == 3.54
    assert (row.company_tenure_years, row.title_tenure_years, row.department_tenure_years) == (14, 7, 14)
    assert row.employee_name == "Kim Marlow" and row.manager == "Ida Roe"
