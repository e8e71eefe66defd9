"""Timesheet analytics on Spark.

Reports over four source tables of a timesheet system (employees, projects,
assignments of employees to projects, and time entries): project summaries with
managers and lifetime hours, billable and non-billable utilization per employee
over a period, billed hours and amounts per project and employee, data-quality
audits, streaming totals and publication of each report as a replaceable
snapshot.  Everything is expressed with DataFrame operations so that Catalyst
plans it and the work stays distributed from scan to write.
"""

from hourglass.sources.tables import Tables, load_tables

__all__ = ["Tables", "load_tables"]
