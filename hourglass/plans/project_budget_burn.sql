-- Every project's logged hours (all entries) and billed amount (corrected billing, per-pair
-- amounts summed) against its planned hours and budget.
WITH entries AS (
  SELECT user_id, project_id,
         CASE WHEN regexp_full_match(task_hours, '-?[0-9]+:[0-5][0-9]:[0-5][0-9](\.[0-9]+)?')
              THEN (CASE WHEN starts_with(task_hours, '-') THEN -1 ELSE 1 END)
                   * (CAST(regexp_extract(task_hours, '([0-9]+):([0-9]{2}):([0-9]{2})', 1) AS BIGINT) * 3600
                      + CAST(regexp_extract(task_hours, '([0-9]+):([0-9]{2}):([0-9]{2})', 2) AS BIGINT) * 60
                      + CAST(regexp_extract(task_hours, '([0-9]+):([0-9]{2}):([0-9]{2})', 3) AS BIGINT))
         END AS task_seconds
  FROM timesheet
), logged AS (
  SELECT project_id, CAST(round(sum(task_seconds) / 3600.0, 4) AS DECIMAL(18,4)) AS logged_hours
  FROM entries GROUP BY project_id
), rates AS (
  SELECT project_id, user_id, min(hourly_rate) AS rate FROM project_user_mapping GROUP BY project_id, user_id
), pairs AS (
  SELECT e.project_id, e.user_id, sum(e.task_seconds) AS seconds
  FROM entries e
  JOIN project_details p ON p.project_id = e.project_id
  JOIN user_details u ON u.user_id = e.user_id
  WHERE p.billable = 1
  GROUP BY e.project_id, e.user_id
), billed AS (
  SELECT pr.project_id,
         CAST(sum(CAST(round(pr.seconds * CAST(r.rate AS DOUBLE) / 3600.0, 6) AS DECIMAL(24,6))) AS DECIMAL(24,6))
           AS billed_amount
  FROM pairs pr LEFT JOIN rates r ON r.project_id = pr.project_id AND r.user_id = pr.user_id
  GROUP BY pr.project_id
)
SELECT p.project_id, p.project_name, p.total_hours, l.logged_hours,
       CAST(p.total_hours - l.logged_hours AS DECIMAL(19,4)) AS hours_remaining,
       p.budget, b.billed_amount,
       CAST(p.budget - b.billed_amount AS DECIMAL(25,6)) AS budget_remaining,
       coalesce(p.total_hours - l.logged_hours < 0, false) OR coalesce(p.budget - b.billed_amount < 0, false)
         AS over_plan
FROM project_details p
LEFT JOIN logged l ON l.project_id = p.project_id
LEFT JOIN billed b ON b.project_id = p.project_id
