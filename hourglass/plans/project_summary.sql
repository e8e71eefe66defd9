-- Project summary: one row per manager assignment of a known project and user,
-- with the project's lifetime worked hours.  Durations [-]H:MM:SS[.f] become
-- seconds; anything else is NULL.
WITH entries AS (
  SELECT project_id,
         CASE WHEN regexp_full_match(task_hours, '-?[0-9]+:[0-5][0-9]:[0-5][0-9](\.[0-9]+)?')
              THEN (CASE WHEN starts_with(task_hours, '-') THEN -1 ELSE 1 END)
                   * (CAST(regexp_extract(task_hours, '([0-9]+):([0-9]{2}):([0-9]{2})', 1) AS BIGINT) * 3600
                      + CAST(regexp_extract(task_hours, '([0-9]+):([0-9]{2}):([0-9]{2})', 2) AS BIGINT) * 60
                      + CAST(regexp_extract(task_hours, '([0-9]+):([0-9]{2}):([0-9]{2})', 3) AS BIGINT))
         END AS task_seconds
  FROM timesheet
), totals AS (
  SELECT project_id, CAST(sum(task_seconds) AS BIGINT) AS seconds
  FROM entries GROUP BY project_id
)
SELECT p.project_name AS Project_name,
       p.sow_id AS Sow_id,
       p.total_hours AS Total_hours,
       u.first_name || ' ' || u.last_name AS Manager,
       p.start_date AS Start_date,
       p.end_date AS End_date,
       p.project_classification AS Project_classification,
       p.budget AS Budget,
       p.billable AS Billable,
       p.utilization AS Utilization,
       CAST(round(t.seconds / 3600.0, 4) AS DECIMAL(18,4)) AS utilizedHours
FROM project_user_mapping m
JOIN project_details p ON p.project_id = m.project_id
JOIN user_details u ON u.user_id = m.user_id
LEFT JOIN totals t ON t.project_id = p.project_id
WHERE m.manager = 1
ORDER BY p.project_name
