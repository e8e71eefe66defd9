-- Project billing at each employee's own rate: hours and amount per billable
-- project and known employee, with the project's total hours.
WITH entries AS (
  SELECT user_id, project_id,
         CASE WHEN regexp_full_match(task_hours, '-?[0-9]+:[0-5][0-9]:[0-5][0-9](\.[0-9]+)?')
              THEN (CASE WHEN starts_with(task_hours, '-') THEN -1 ELSE 1 END)
                   * (CAST(regexp_extract(task_hours, '([0-9]+):([0-9]{2}):([0-9]{2})', 1) AS BIGINT) * 3600
                      + CAST(regexp_extract(task_hours, '([0-9]+):([0-9]{2}):([0-9]{2})', 2) AS BIGINT) * 60
                      + CAST(regexp_extract(task_hours, '([0-9]+):([0-9]{2}):([0-9]{2})', 3) AS BIGINT))
         END AS task_seconds
  FROM timesheet
), pairs AS (
  SELECT p.project_id, u.user_id, p.project_name,
         u.first_name || ' ' || u.last_name AS Employee_name,
         CAST(sum(e.task_seconds) AS BIGINT) AS seconds
  FROM entries e
  JOIN project_details p ON p.project_id = e.project_id
  JOIN user_details u ON u.user_id = e.user_id
  WHERE p.billable = 1
  GROUP BY p.project_id, u.user_id, p.project_name, u.first_name, u.last_name
), rates AS (
  SELECT project_id, user_id, min(hourly_rate) AS hourly_rate
  FROM project_user_mapping GROUP BY project_id, user_id
)
SELECT pr.project_name AS Project_name,
       pr.Employee_name,
       CAST(round(pr.seconds / 3600.0, 4) AS DECIMAL(18,4)) AS Hours_logged_for_billable_utilization_for_project,
       CAST(round(pr.seconds * CAST(r.hourly_rate AS DOUBLE) / 3600.0, 6) AS DECIMAL(24,6)) AS Billing_rate_for_employee,
       CAST(round(sum(pr.seconds) OVER (PARTITION BY pr.project_id) / 3600.0, 4) AS DECIMAL(18,4))
         AS Total_hours_logged_to_project
FROM pairs pr
LEFT JOIN rates r ON r.project_id = pr.project_id AND r.user_id = pr.user_id
