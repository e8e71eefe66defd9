"""Dimension-side operators: roster, managers, rates and project categories.

These read only the small tables (employees, projects, assignments).  Joins
between them are left to Spark's planner: with adaptive execution a side that
turns out small at run time is broadcast, and a large one is sort-merge joined,
so nothing is broadcast on a guess about its size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourglass.functions.columns import display_name, flag_is, name_order_key, utilization_category


def roster(user_details: DataFrame) -> DataFrame:
    """Active employees (active exactly 1) with their display names."""
    return user_details.where(flag_is("active", 1)).select(
        "user_id", display_name().alias("Employee_Name")
    )


def qualifying_manager_rows(project_user_mapping: DataFrame, user_details: DataFrame) -> DataFrame:
    """Assignment rows with manager exactly 1 whose user exists; repeated rows stay."""
    users = user_details.select("user_id")
    return project_user_mapping.where(flag_is("manager", 1)).join(users, "user_id", "left_semi")


def project_managers(
    project_details: DataFrame, project_user_mapping: DataFrame, user_details: DataFrame
) -> DataFrame:
    """Each project with each of its managers, by id and display name."""
    managers = project_user_mapping.where(flag_is("manager", 1)).select("project_id", "user_id")
    users = user_details.select("user_id", display_name().alias("Manager"))
    projects = project_details.select("project_id", "project_name")
    return managers.join(projects, "project_id").join(users, "user_id").select(
        "project_id", "project_name", "user_id", "Manager"
    )


def projects_without_manager(
    project_details: DataFrame, project_user_mapping: DataFrame, user_details: DataFrame
) -> DataFrame:
    """Projects with no qualifying manager row; exactly those absent from the summary."""
    managed = qualifying_manager_rows(project_user_mapping, user_details).select("project_id")
    return project_details.select("project_id", "project_name").join(managed, "project_id", "left_anti")


def projects_with_multiple_managers(
    project_details: DataFrame, project_user_mapping: DataFrame, user_details: DataFrame
) -> DataFrame:
    """Projects with two or more qualifying manager rows, and how many."""
    counts = (
        qualifying_manager_rows(project_user_mapping, user_details)
        .groupBy("project_id")
        .agg(F.count(F.lit(1)).alias("manager_rows"))
        .where(F.col("manager_rows") >= 2)
    )
    return project_details.select("project_id", "project_name").join(counts, "project_id").select(
        "project_id", "project_name", "manager_rows"
    )


def employee_project_rates(project_user_mapping: DataFrame) -> DataFrame:
    """One row per assigned (project_id, user_id): row count and lowest non-NULL rate."""
    return (
        project_user_mapping.where(F.col("project_id").isNotNull() & F.col("user_id").isNotNull())
        .groupBy("project_id", "user_id")
        .agg(F.count(F.lit(1)).alias("assignments"), F.min("hourly_rate").alias("hourly_rate"))
    )


def project_assignment_rates(project_user_mapping: DataFrame) -> DataFrame:
    """Per project: all its assignment rows (any user, repeats included) and lowest rate."""
    return (
        project_user_mapping.where(F.col("project_id").isNotNull())
        .groupBy("project_id")
        .agg(F.count(F.lit(1)).alias("assignments"), F.min("hourly_rate").alias("lowest_rate"))
    )


def project_categories(project_details: DataFrame) -> DataFrame:
    """The utilization bucket of each project: billable, non_billable_utilization or other."""
    return project_details.select("project_id", utilization_category().alias("category"))


def billable_projects(project_details: DataFrame) -> DataFrame:
    """Projects with billable exactly 1, id and name."""
    return project_details.where(flag_is("billable", 1)).select("project_id", "project_name")


def projects_by_name(project_details: DataFrame) -> DataFrame:
    """All projects ordered by name ignoring case and accents, NULL first, ties by id."""
    return project_details.select("project_id", "project_name").orderBy(
        name_order_key("project_name").asc_nulls_first(), F.col("project_id").asc()
    )
