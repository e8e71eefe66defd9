-- Project summary as published: optional columns as text, blanks for NULL.
WITH entries AS (
  SELECT user_id, project_id, task_date, task_hours, calc_allocated_hours, status,
         CASE WHEN regexp_full_match(task_hours, '-?[0-9]+:[0-5][0-9]:[0-5][0-9](\.[0-9]+)?')
              THEN (CASE WHEN starts_with(task_hours, '-') THEN -1 ELSE 1 END)
                   * (CAST(regexp_extract(task_hours, '([0-9]+):([0-9]{2}):([0-9]{2})', 1) AS BIGINT) * 3600
                      + CAST(regexp_extract(task_hours, '([0-9]+):([0-9]{2}):([0-9]{2})', 2) AS BIGINT) * 60
                      + CAST(regexp_extract(task_hours, '([0-9]+):([0-9]{2}):([0-9]{2})', 3) AS BIGINT))
         END AS task_seconds,
         CASE WHEN regexp_full_match(calc_allocated_hours, '-?[0-9]+:[0-5][0-9]:[0-5][0-9](\.[0-9]+)?')
              THEN (CASE WHEN starts_with(calc_allocated_hours, '-') THEN -1 ELSE 1 END)
                   * (CAST(regexp_extract(calc_allocated_hours, '([0-9]+):([0-9]{2}):([0-9]{2})', 1) AS BIGINT) * 3600
                      + CAST(regexp_extract(calc_allocated_hours, '([0-9]+):([0-9]{2}):([0-9]{2})', 2) AS BIGINT) * 60
                      + CAST(regexp_extract(calc_allocated_hours, '([0-9]+):([0-9]{2}):([0-9]{2})', 3) AS BIGINT))
         END AS allocated_seconds
  FROM timesheet
), totals AS (
  SELECT project_id, sum(task_seconds) AS seconds FROM entries GROUP BY project_id
)
SELECT p.project_name AS Project_name,
       coalesce(p.sow_id, '') AS Sow_id,
       coalesce(CAST(p.total_hours AS VARCHAR), '') AS Total_hours,
       u.first_name || ' ' || u.last_name AS Manager,
       p.start_date AS Start_date,
       p.end_date AS End_date,
       coalesce(p.project_classification, '') AS Project_classification,
       p.budget AS Budget,
       p.billable AS Billable,
       p.utilization AS Utilization,
       coalesce(CAST(CAST(round(t.seconds / 3600.0, 4) AS DECIMAL(18,4)) AS VARCHAR), '') AS utilizedHours
FROM project_user_mapping m
JOIN project_details p ON p.project_id = m.project_id
JOIN user_details u ON u.user_id = m.user_id
LEFT JOIN totals t ON t.project_id = p.project_id
WHERE m.manager = 1
