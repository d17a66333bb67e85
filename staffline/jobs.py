"""Ready-to-run jobs: one function per query, each taking ``(spark, source_dir)``.

``source_dir`` holds the six raw tables as ``<name>.parquet``.  Each job reads
and repairs them and returns a DataFrame.  Jobs over pay histories first run a
few small Spark jobs, which count rows per person and check table sizes.  Jobs
that write (the store jobs) write below the session's warehouse folder.
The as-of day for age and tenure is :data:`staffline.model.DEFAULT_AS_OF`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staffline.model import DEFAULT_AS_OF
from staffline.operators import profiling
from staffline.operators.repair import repair_entity_dates, repair_period_dates
from staffline.plans import audits, careers, churn, current_questions as cq, dashboards as dash, equity, exits
from staffline.plans import integrity, lookup
from staffline.plans import management as mgmt, movement, payroll, retention
from staffline.plans import records as rec
from staffline.plans import reports, snapshot as snap, timeline, warehouse
from staffline.plans.base import load_repaired
from staffline.sources.raw import read_table
from staffline.sources.store import cut_lineage

AS_OF = DEFAULT_AS_OF


# --- repair -----------------------------------------------------------------


def repair_employee_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct employee rows with birth and hire dates moved 18 years later."""
    return repair_entity_dates(read_table(spark, source_dir, "employee"))


def repair_title_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Title history with dates moved 18 years later, open periods kept open."""
    return repair_period_dates(read_table(spark, source_dir, "title"))


def repair_salary_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Salary history with dates moved 18 years later, open periods kept open."""
    return repair_period_dates(read_table(spark, source_dir, "salary"))


def repair_department_employee_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Department history with dates moved 18 years later, open periods kept open."""
    return repair_period_dates(read_table(spark, source_dir, "department_employee"))


def repair_department_manager_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Manager terms with dates moved 18 years later, open terms kept open."""
    return repair_period_dates(read_table(spark, source_dir, "department_manager"))


# --- current state ------------------------------------------------------------


def current_join_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """Open title, salary and department rows per person, with the department name."""
    return snap.current_join_table(load_repaired(spark, source_dir))


def previous_salary_current(spark: SparkSession, source_dir: str) -> DataFrame:
    """The salary before each open salary row."""
    return snap.previous_salary_current(load_repaired(spark, source_dir))


def previous_salary_latest(spark: SparkSession, source_dir: str) -> DataFrame:
    """The salary before each person's latest salary row."""
    return snap.previous_salary_latest(load_repaired(spark, source_dir))


def current_employee_snapshot(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per current employee with manager, raise and tenures."""
    return snap.current_employee_snapshot(load_repaired(spark, source_dir), AS_OF)


def _snapshot(spark: SparkSession, source_dir: str) -> DataFrame:
    """Snapshot rows for questions that never read the raise."""
    return snap.current_staff(load_repaired(spark, source_dir), AS_OF)


def _detail(spark: SparkSession, source_dir: str) -> DataFrame:
    return snap.snapshot_detail(load_repaired(spark, source_dir), AS_OF)


# --- dashboards and benchmarks -----------------------------------------------


def company_level_dashboard(spark: SparkSession, source_dir: str) -> DataFrame:
    """Company dashboard by gender."""
    return dash.company_level_dashboard(_detail(spark, source_dir))


def department_level_dashboard(spark: SparkSession, source_dir: str) -> DataFrame:
    """Department dashboard by gender and department."""
    return dash.department_level_dashboard(_detail(spark, source_dir))


def title_level_dashboard(spark: SparkSession, source_dir: str) -> DataFrame:
    """Title dashboard by gender and title."""
    return dash.title_level_dashboard(_detail(spark, source_dir))


def tenure_benchmark(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean current salary by company tenure."""
    return dash.tenure_benchmark(_snapshot(spark, source_dir))


def gender_benchmark(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean current salary by gender."""
    return dash.gender_benchmark(_snapshot(spark, source_dir))


def department_benchmark(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean current salary by department."""
    return dash.department_benchmark(_snapshot(spark, source_dir))


def title_benchmark(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean current salary by title."""
    return dash.title_benchmark(_snapshot(spark, source_dir))


def title_company_tenure(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean company tenure of current staff per title."""
    return dash.title_company_tenure(_snapshot(spark, source_dir))


def average_raise_amount(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean latest raise amount by gender for company, departments and titles."""
    return dash.average_raise_amount(_detail(spark, source_dir))


def raise_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current employees of each department by band of latest raise percentage."""
    return dash.raise_distribution(_detail(spark, source_dir))


def pay_equity_review(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each current salary beside what department, title and tenure predict.

    The mean pay ratio of each department and gender is kept as the table ``pay_ratio_by_gender``.
    """
    review = equity.pay_equity_review(cut_lineage(_snapshot(spark, source_dir)))
    warehouse.keep_beside_store(equity.pay_ratio_by_gender(review), "pay_ratio_by_gender", warehouse.REPORTS_NAMESPACE)
    return review


# --- timeline and event history ----------------------------------------------


def historic_join_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every person's timeline slices with previous-slice values."""
    return timeline.historic_join_table(load_repaired(spark, source_dir))


def change_events(spark: SparkSession, source_dir: str) -> DataFrame:
    """Timeline slices with event order, event name and pay change."""
    return timeline.change_events(load_repaired(spark, source_dir))


def benchmark_comparison(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each slice's salary against its four peer benchmarks."""
    return rec.benchmark_comparison(load_repaired(spark, source_dir), AS_OF)


def historic_employee_records(spark: SparkSession, source_dir: str) -> DataFrame:
    """Full event history of every person."""
    return rec.historic_employee_records(load_repaired(spark, source_dir), AS_OF)


def _records(spark: SparkSession, source_dir: str) -> DataFrame:
    return rec.historic_employee_records(load_repaired(spark, source_dir), AS_OF)


def employee_deep_dive(spark: SparkSession, source_dir: str) -> DataFrame:
    """Latest five events of every person."""
    return rec.employee_deep_dive(_records(spark, source_dir))


def employee_profile_card(spark: SparkSession, source_dir: str) -> DataFrame:
    """Display card per person from their latest event."""
    return reports.employee_profile_card(rec.employee_deep_dive(_records(spark, source_dir)))


def employee_event_feed(spark: SparkSession, source_dir: str) -> DataFrame:
    """Two display lines per recent event."""
    return reports.employee_event_feed(rec.employee_deep_dive(_records(spark, source_dir)))


# --- current workforce questions ---------------------------------------------


def highest_paid_employee(spark: SparkSession, source_dir: str) -> DataFrame:
    """The best-paid current employee."""
    return cq.highest_paid_employee(_snapshot(spark, source_dir))


def longest_title_tenure(spark: SparkSession, source_dir: str) -> DataFrame:
    """Headcounts of the five longest current title tenures."""
    return cq.longest_title_tenure(_snapshot(spark, source_dir))


def smallest_departments(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five smallest departments."""
    return cq.smallest_departments(_snapshot(spark, source_dir))


def salary_range(spark: SparkSession, source_dir: str) -> DataFrame:
    """Spread between the highest and lowest current salary."""
    return cq.salary_range(_snapshot(spark, source_dir))


def above_department_average(spark: SparkSession, source_dir: str) -> DataFrame:
    """Men in Production paid above the department mean."""
    return cq.above_department_average(_snapshot(spark, source_dir))


def top_titles_male_salary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Five titles with the highest mean male salary."""
    return cq.top_titles_male_salary(_snapshot(spark, source_dir))


def top_departments_female_salary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Five departments with the highest mean female salary."""
    return cq.top_departments_female_salary(_snapshot(spark, source_dir))


def top_departments_female_count(spark: SparkSession, source_dir: str) -> DataFrame:
    """Five departments with the most women."""
    return cq.top_departments_female_count(_snapshot(spark, source_dir))


def top_department_male_salary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Department with the highest mean male salary."""
    return cq.top_department_male_salary(_snapshot(spark, source_dir))


def department_gender_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Women and men in the department with the highest mean male salary."""
    return cq.department_gender_counts(_snapshot(spark, source_dir))


def male_average_raise(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean latest raise percentage of current men."""
    return cq.male_average_raise(_detail(spark, source_dir))



def longest_department_tenure(spark: SparkSession, source_dir: str) -> DataFrame:
    """Longest open department period in days and how many share it."""
    return cq.longest_department_tenure(load_repaired(spark, source_dir), AS_OF)


def longest_current_position_days(spark: SparkSession, source_dir: str) -> DataFrame:
    """Longest time in the current title in days and how many share it."""
    hr = load_repaired(spark, source_dir)
    return cq.longest_current_position_days(snap.snapshot_detail(hr, AS_OF, with_raise=False), AS_OF)


def current_manager_tenure(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each department's current manager and years in the role."""
    return cq.current_manager_tenure(load_repaired(spark, source_dir), AS_OF)


# --- churn --------------------------------------------------------------------


def churn_count(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many people left."""
    return churn.churn_count(_records(spark, source_dir))


def churn_gender_share(spark: SparkSession, source_dir: str) -> DataFrame:
    """Male leavers and their share."""
    return churn.churn_gender_share(_records(spark, source_dir))


def churn_top_title(spark: SparkSession, source_dir: str) -> DataFrame:
    """Most common final title of leavers."""
    return churn.churn_top_title(_records(spark, source_dir))


def churn_top_department(spark: SparkSession, source_dir: str) -> DataFrame:
    """Most common final department of leavers."""
    return churn.churn_top_department(_records(spark, source_dir))


def churn_top_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Year with the most exits."""
    return churn.churn_top_year(_records(spark, source_dir))


def churn_average_salary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean final salary of leavers."""
    return churn.churn_average_salary(_records(spark, source_dir))


def churn_median_tenure(spark: SparkSession, source_dir: str) -> DataFrame:
    """Median company tenure of leavers."""
    return churn.churn_median_tenure(_records(spark, source_dir))


def churn_average_titles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean number of distinct titles per leaver."""
    return churn.churn_average_titles(_records(spark, source_dir))


def churn_last_raise(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean raise on leavers' final slice, raises only."""
    return churn.churn_last_raise(_records(spark, source_dir))


def churn_recent_pay_cut(spark: SparkSession, source_dir: str) -> DataFrame:
    """Leavers with a pay cut among their last five events."""
    return churn.churn_recent_pay_cut(_records(spark, source_dir))


def churn_pay_cut_share(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of leavers with a pay cut among their last five events."""
    return churn.churn_pay_cut_share(_records(spark, source_dir))


# --- management ---------------------------------------------------------------


def current_manager_count(spark: SparkSession, source_dir: str) -> DataFrame:
    """People with an open manager term."""
    return mgmt.current_manager_count(load_repaired(spark, source_dir))


def ever_manager_count(spark: SparkSession, source_dir: str) -> DataFrame:
    """People who ever held the Manager title."""
    return mgmt.ever_manager_count(load_repaired(spark, source_dir))


def days_to_manager(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean days from hire to first Manager title."""
    return mgmt.days_to_manager(load_repaired(spark, source_dir))


def titles_before_manager(spark: SparkSession, source_dir: str) -> DataFrame:
    """Titles held just before becoming a Manager."""
    return mgmt.titles_before_manager(load_repaired(spark, source_dir))


def hired_as_manager(spark: SparkSession, source_dir: str) -> DataFrame:
    """Manager rows that are a person's first title."""
    return mgmt.hired_as_manager(load_repaired(spark, source_dir))


def manager_pay_premium(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean Manager salary minus everyone else's."""
    return mgmt.manager_pay_premium(_snapshot(spark, source_dir))


def largest_manager_team(spark: SparkSession, source_dir: str) -> DataFrame:
    """Manager with the most current staff."""
    return mgmt.largest_manager_team(_snapshot(spark, source_dir))


def department_rank_gap(spark: SparkSession, source_dir: str) -> DataFrame:
    """Headcount gap between the third and fourth largest departments."""
    return mgmt.department_rank_gap(_snapshot(spark, source_dir))


def department_transfer_flows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Number of moves from each department to each other department."""
    return movement.department_transfer_flows(load_repaired(spark, source_dir))


def title_transition_flows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Number of moves from each title to each other title."""
    return movement.title_transition_flows(load_repaired(spark, source_dir))


def salary_by_calendar_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Headcount and mean salary on the payroll at each year-end."""
    return payroll.salary_by_calendar_year(load_repaired(spark, source_dir), AS_OF)


def manager_span_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each department's manager and staff count at every year-end."""
    return payroll.manager_span_history(load_repaired(spark, source_dir), AS_OF)


def headcount_movement(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly headcount of each department with hires, transfers, exits and turnover."""
    return movement.headcount_movement(load_repaired(spark, source_dir), AS_OF)


def hire_cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of each year's hires still employed after one, two and more years."""
    return retention.hire_cohort_retention(load_repaired(spark, source_dir), AS_OF)


def payroll_cost(spark: SparkSession, source_dir: str) -> DataFrame:
    """Salary cost and paid days of each department in each month."""
    return payroll.payroll_cost(load_repaired(spark, source_dir), AS_OF)


def next_title_wait(spark: SparkSession, source_dir: str) -> DataFrame:
    """How long women and men in each title wait for their next title."""
    return careers.next_title_wait(load_repaired(spark, source_dir), AS_OF)


def headcount_projection(spark: SparkSession, source_dir: str) -> DataFrame:
    """Expected staff of each department and title over the next five years."""
    return careers.headcount_projection(load_repaired(spark, source_dir), AS_OF)


def exit_risk(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each current employee's chance of leaving within a year.

    The expected and actual numbers of leavers of earlier years are kept as the table ``leavers_by_year``.
    """
    rated = exits.exit_risk(cut_lineage(exits.yearly_staff(load_repaired(spark, source_dir), AS_OF)))
    warehouse.keep_beside_store(exits.leavers_by_year(rated), "leavers_by_year", warehouse.REPORTS_NAMESPACE)
    return rated.where(F.col("year") == AS_OF.year).select("employee_id", "department", "title", "service_years", "exit_risk")


def employee_lookup_report(
    spark: SparkSession, source_dir: str, employee_name: str | None = None, employee_id: int | None = None
) -> DataFrame:
    """The whole page of everyone with a name, or of one id; by default namesakes of person 5000010008."""
    hr = load_repaired(spark, source_dir)
    if employee_name is None and employee_id is None:
        employee_name = lookup.name_of(hr, 5000010008) or ""
    return lookup.employee_lookup_report(hr, employee_name, employee_id, AS_OF)


# --- profiling, audits and the store -----------------------------------------


def table_preview(spark: SparkSession, source_dir: str, table: str = "employee", n: int = 10) -> DataFrame:
    """A few raw rows of a table."""
    return profiling.preview(read_table(spark, source_dir, table), n)


def key_multiplicity(spark: SparkSession, source_dir: str, table: str = "employee", key: tuple[str, ...] = ("id",)) -> DataFrame:
    """Histogram of rows per key value of a raw table."""
    return profiling.key_multiplicity(read_table(spark, source_dir, table), key)


def expiry_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Five latest to_date values of the title, salary and department histories."""
    return audits.expiry_profiles(load_repaired(spark, source_dir))


def most_versioned_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Five people with the most raw department rows."""
    raw = read_table(spark, source_dir, "department_employee")
    return profiling.most_versioned_keys(raw, "employee_id", "department_count")


HISTORY_VALUE_COLUMN = {
    "salary": "amount",
    "title": "title",
    "department_employee": "department_id",
    "department_manager": "department_id",
}


def entity_history(
    spark: SparkSession,
    source_dir: str,
    employee_id: int | str = 5000010001,
    table: str = "salary",
    key: str = "employee_id",
) -> DataFrame:
    """One person's (or, with ``key="department_id"``, one department's) raw periods in date order.

    The key predicate is pushed into the Parquet scan.
    """
    raw = read_table(spark, source_dir, table)
    order = ("from_date", "to_date", HISTORY_VALUE_COLUMN[table])
    return profiling.entity_history(raw, key, employee_id, order)


def unique_key_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Violations of the seven unique keys after the date repair, kept as a table beside the store."""
    return warehouse.store_unique_key_audit(spark, source_dir)


def current_count_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Open-row counts of the three histories beside their current join."""
    hr = load_repaired(spark, source_dir)
    return audits.current_count_reconciliation(hr, snap.current_join_table(hr))


def headcount_balance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Everyone should be current or a leaver; reports the remainder."""
    hr = load_repaired(spark, source_dir)
    leavers = churn.churn_count(rec.historic_employee_records(hr, AS_OF))
    return audits.headcount_balance(hr, snap.current_join_table(hr), leavers)


def past_period_lengths(spark: SparkSession, source_dir: str) -> DataFrame:
    """Length in whole months of every closed title and department period."""
    return audits.past_period_lengths(load_repaired(spark, source_dir))


def history_integrity_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows and owners that break each rule of the histories; the rows are kept as ``history_quarantine``."""
    found = integrity.offending_rows(load_repaired(spark, source_dir))
    return integrity.integrity_summary(
        warehouse.keep_beside_store(found, "history_quarantine", warehouse.REPORTS_NAMESPACE)
    )


def rebuild_repaired_store(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rebuild the derived store and report the rows of each stored table."""
    return warehouse.rebuild_repaired_store(spark, source_dir)


def history_layout_by_key(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the repaired histories clustered by person and department."""
    return warehouse.history_layout_by_key(spark, source_dir)


def publish_analytics_views(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rebuild the store from ``source_dir`` and publish the ten analytic views over it."""
    warehouse.rebuild_repaired_store(spark, source_dir)
    return warehouse.publish_analytics_views(spark)


def stored_analytics_views(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the ten analytic views for all sessions; returns their data dictionary, read from another one."""
    warehouse.rebuild_repaired_store(spark, source_dir)
    warehouse.store_analytics_views(spark)
    dictionary = warehouse.stored_view(spark.newSession(), "data_dictionary")
    return spark.createDataFrame(dictionary.collect(), dictionary.schema)
