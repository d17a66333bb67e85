"""Workforce history analytics on Spark.

The library reads six effective-dated HR tables (employee, department, title,
salary, department_employee, department_manager), repairs their dates, and
derives a current snapshot, dashboards, salary benchmarks, a per-person event
timeline, display reports and answers to questions about pay, churn and
management.  Every step is a DataFrame transformation built from Spark's own
functions, so Catalyst plans it and the work is distributed over the cluster.

Layout:

* ``staffline.model``      -- schemas, the open-period marker, the table bundle
* ``staffline.sources``    -- reading raw tables, writing the derived store
* ``staffline.functions``  -- column expressions (dates, exact rounding, text)
* ``staffline.operators``  -- reusable DataFrame operators (repair, joins,
  ordered neighbours, exact statistics, profiling)
* ``staffline.plans``      -- the analytical datasets and question queries
* ``staffline.jobs``       -- one ``(spark, source_dir)`` function per query
"""

from staffline.model import DEFAULT_AS_OF, OPEN, REPAIR_YEARS, HrTables

__all__ = ["DEFAULT_AS_OF", "OPEN", "REPAIR_YEARS", "HrTables"]
