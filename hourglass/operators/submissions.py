"""The log of submitted time entries: double submissions, late entries and restated reports.

Each row of the log is one version of a time entry; the version with the highest submission id is
the valid one. Reports published earlier used the versions submitted until then.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hourglass.functions.columns import (
    BILLABLE,
    NON_BILLABLE_UTILIZATION,
    amount_from_seconds,
    duration_seconds,
    flag_is,
    hours_from_seconds,
    utilization_category,
)
from hourglass.operators.lookups import employee_project_rates

UTILIZATION_REPORT = "employee_utilization"
BILLING_REPORT = "project_billing"
ENTRY_COLUMNS = ["user_id", "project_id", "task_date", "task_hours", "calc_allocated_hours", "status"]


def double_submissions(submissions: DataFrame) -> DataFrame:
    """Groups of equal submissions: how many there are, of how many entries, and how many repeat one.

    ``repeats`` counts double submissions; it is 0 where separate entries happen to be equal.
    """
    per_entry = submissions.groupBy(*ENTRY_COLUMNS, "entry_id").agg(F.count("*").alias("sent"))
    groups = per_entry.groupBy(*ENTRY_COLUMNS).agg(F.sum("sent").alias("submissions"), F.count("*").alias("entries"))
    return groups.where("submissions > 1").withColumn("repeats", F.col("submissions") - F.col("entries"))


def _published_days(publications: DataFrame) -> DataFrame:
    """For each day, the utilization reports published over periods that contain it.

    Entries then find their reports by an equality of days instead of a comparison of ranges.
    """
    valid = publications.where((F.col("report") == UTILIZATION_REPORT) & (F.col("period_start") <= F.col("period_end")))
    days = valid.select(
        F.explode(F.sequence("period_start", "period_end")).alias("task_date"), "published_at", "publication_id"
    )
    return days.groupBy("task_date").agg(F.collect_list(F.struct("published_at", "publication_id")).alias("published"))


def late_entries(submissions: DataFrame, publications: DataFrame) -> DataFrame:
    """Submissions that came after utilization had been published for a period with their day.

    Counts the publications each one misses and gives the first. Submissions that repeat the
    version before them are left out, since they change no report.
    """
    version = F.struct(*ENTRY_COLUMNS)
    before = F.lag(version).over(Window.partitionBy("entry_id").orderBy("submission_id"))
    changes = submissions.withColumn("_repeats", before.eqNullSafe(version)).where(~F.col("_repeats"))
    return missed_publications(changes, publications)


def missed_publications(submissions: DataFrame, publications: DataFrame) -> DataFrame:
    """Submissions that came after a report with their day, with how many they miss and the first one's time.

    Each submission is looked at by itself, so they may also arrive as a stream.
    """
    missed = F.filter("published", lambda p: p["published_at"] < F.col("submitted_at"))
    late = submissions.join(_published_days(publications), "task_date").withColumn("_missed", missed)
    return late.where(F.size("_missed") > 0).select(
        "submission_id",
        "entry_id",
        "submitted_at",
        *ENTRY_COLUMNS,
        F.size("_missed").cast("bigint").alias("missed_publications"),
        F.array_min("_missed")["published_at"].alias("first_published_at"),
    )


def entry_history(submissions: DataFrame) -> DataFrame:
    """Every version of each entry: its number, how long it was valid and the columns that it changed.

    Submissions that repeat the version before them are left out. Versions follow each other by
    ``submission_id``, whenever they were submitted.
    """
    order = Window.partitionBy("entry_id").orderBy("submission_id")
    version = F.struct(*ENTRY_COLUMNS)
    marked = submissions.withColumn("_before", F.lag(version).over(order))
    differs = [F.when(~F.col(c).eqNullSafe(F.col("_before")[c]), c) for c in ENTRY_COLUMNS]
    changed = F.when(F.col("_before").isNull(), F.array().cast("array<string>")).otherwise(F.array_compact(F.array(*differs)))
    kept = marked.withColumn("changed", changed).where(F.col("_before").isNull() | (F.size("changed") > 0))
    return kept.select(
        "entry_id",
        F.row_number().over(order).cast("bigint").alias("version"),
        "submission_id",
        F.col("submitted_at").alias("valid_from"),
        F.lead("submitted_at").over(order).alias("valid_to"),
        *ENTRY_COLUMNS,
        "changed",
    )


def utilization_restatement(
    submissions: DataFrame, publications: DataFrame, user_details: DataFrame, project_details: DataFrame
) -> DataFrame:
    """Measures of published utilization reports that late or corrected entries have changed since.

    One row per publication and active employee with any difference: each measure as it stood at
    publication and as it is today.
    """
    # A version holds from its submission until a later version of the entry arrives.
    later = Window.partitionBy("entry_id").orderBy(F.desc("submission_id")).rowsBetween(Window.unboundedPreceding, -1)
    versions = submissions.withColumn("_until", F.min("submitted_at").over(later)).select(
        "user_id",
        "project_id",
        "task_date",
        "submitted_at",
        "_until",
        duration_seconds("task_hours").alias("seconds"),
        F.when(flag_is("status", 1), duration_seconds("calc_allocated_hours")).alias("allocated"),
    )
    versions = versions.where("_until is null or _until > submitted_at").where("user_id is not null")
    published = versions.join(_published_days(publications), "task_date")

    def used_at(at: Column) -> Column:
        return (F.col("submitted_at") <= at) & (F.col("_until").isNull() | (F.col("_until") > at))

    # Most reports hold for most employees. An entry goes only to those that some entry of the employee has changed.
    changed = F.explode(F.filter("published", lambda p: used_at(p["published_at"]) != F.col("_until").isNull()))
    reports = published.select("user_id", changed.alias("p")).groupBy("user_id").agg(F.collect_set("p.publication_id").alias("_reports"))
    restated = F.filter("published", lambda p: F.array_contains("_reports", p["publication_id"]))
    uses = published.join(reports, "user_id").withColumn("p", F.explode(restated))
    used = {"published": used_at(F.col("p.published_at")), "current": F.col("_until").isNull()}
    # Entries are summed per project first, so that a busy project's entries never meet in one join task.
    pairs = uses.groupBy(F.col("p.publication_id").alias("publication_id"), "user_id", "project_id").agg(
        *(
            how(F.when(valid, F.col(column))).alias(f"{side}_{column}_{name}")
            for side, valid in used.items()
            for how, name, column in (
                (F.sum, "sum", "seconds"),
                (F.sum, "sum", "allocated"),
                (F.min, "min", "task_date"),
                (F.max, "max", "task_date"),
            )
        )
    )
    categories = project_details.select("project_id", utilization_category().alias("category"))
    per_user = pairs.join(categories, "project_id", "left").groupBy("publication_id", "user_id").agg(
        *(
            column
            for side in used
            for column in (
                F.sum(F.when(F.col("category") == BILLABLE, F.col(f"{side}_seconds_sum"))).alias(f"{side}_billable"),
                F.sum(F.when(F.col("category") == NON_BILLABLE_UTILIZATION, F.col(f"{side}_seconds_sum"))).alias(
                    f"{side}_non_billable"
                ),
                F.min(f"{side}_task_date_min").alias(f"{side}_date_from"),
                F.max(f"{side}_task_date_max").alias(f"{side}_date_to"),
                F.sum(f"{side}_allocated_sum").alias(f"{side}_allocated_seconds"),
            )
        )
    )
    measures = ["billable", "non_billable", "date_from", "date_to", "allocated_seconds"]
    same = F.struct(*(f"published_{m}" for m in measures)).eqNullSafe(F.struct(*(f"current_{m}" for m in measures)))
    active = user_details.where(flag_is("active", 1)).select("user_id")
    return per_user.where(~same).join(active, "user_id").select(
        "publication_id",
        "user_id",
        *(
            hours_from_seconds(f"{side}_{m}").alias(f"{side}_{m}_hours")
            for m in ("billable", "non_billable")
            for side in used
        ),
        *(f"{side}_{m}" for m in measures[2:] for side in used),
    )


def incremental_billing(
    submissions: DataFrame, publications: DataFrame, project_details: DataFrame, user_details: DataFrame, project_user_mapping: DataFrame
) -> DataFrame:
    """What each published billing report adds to the one before, per billable project and known employee.

    A report bills the versions submitted until it was published. So each submission adds its own seconds to the
    first report after it and takes away those of the version it replaces; the sums per report, project and
    employee are the differences sought. ``amount`` is at the employee's lowest rate on the project, NULL without one.
    """
    versions = _with_first_report(submissions.withColumn("seconds", F.coalesce(duration_seconds("task_hours"), F.lit(0))), publications)
    # Of an entry's versions between two reports the last counts, unless an earlier report had a later one.
    newest = F.row_number().over(Window.partitionBy("entry_id", "report").orderBy(F.desc("submission_id")))
    order = Window.partitionBy("entry_id").orderBy("report")
    last = versions.withColumn("_nth", newest).where("_nth = 1")
    highest = F.max("submission_id").over(order.rowsBetween(Window.unboundedPreceding, -1))
    last = last.withColumn("_highest", highest).where("_highest is null or submission_id > _highest")
    billed = F.struct("project_id", "user_id", "seconds")
    last = last.select(F.col("report.publication_id").alias("publication_id"), billed.alias("now"), F.lag(billed).over(order).alias("before"))
    sides = F.array(
        F.col("now"), F.struct(F.col("before.project_id"), F.col("before.user_id"), (-F.col("before.seconds")).alias("seconds"))
    )
    changes = last.select("publication_id", F.explode(sides).alias("change")).select("publication_id", "change.*")
    sums = changes.groupBy("publication_id", "project_id", "user_id").agg(F.sum("seconds").alias("seconds")).where("seconds <> 0")
    billable = project_details.where(flag_is("billable", 1)).select("project_id")
    known = sums.join(billable, "project_id").join(user_details.select("user_id"), "user_id")
    rates = employee_project_rates(project_user_mapping).select("project_id", "user_id", "hourly_rate")
    return known.join(rates, ["project_id", "user_id"], "left").select(
        "publication_id",
        "project_id",
        "user_id",
        "seconds",
        hours_from_seconds("seconds").alias("hours"),
        amount_from_seconds("seconds", "hourly_rate").alias("amount"),
    )


def _with_first_report(submissions: DataFrame, publications: DataFrame) -> DataFrame:
    """Submissions with the first billing ``report`` (published_at, publication_id) at or after them; others are left out.

    Each report answers for the days since the one before, so that submissions find it by an equality of days.
    """
    place = F.struct("published_at", "publication_id")
    reports = publications.where(F.col("report") == BILLING_REPORT).select("published_at", place.alias("report"))
    reports = reports.withColumn("since", F.lag("published_at").over(Window.orderBy("report")))
    first_day = F.lit(reports.agg(F.to_date(F.min("published_at"))).first()[0]).cast("date")
    last_day = F.to_date("published_at")
    days = reports.withColumn("day", F.explode(F.sequence(F.coalesce(F.to_date("since"), last_day), last_day)))
    dated = submissions.withColumn("day", F.greatest(F.to_date("submitted_at"), first_day))
    inside = (F.col("submitted_at") <= F.col("published_at")) & (F.col("since").isNull() | (F.col("submitted_at") > F.col("since")))
    return dated.join(days, "day").where(inside).drop("day", "since", "published_at")
