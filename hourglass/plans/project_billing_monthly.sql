-- Corrected billing per month of the work, 2021-01 to 2024-12.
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
), pairs AS (
  SELECT CAST(date_trunc('month', e.task_date) AS DATE) AS month, e.project_id, e.user_id,
         CAST(sum(e.task_seconds) AS BIGINT) AS seconds
  FROM entries e
  JOIN project_details p ON p.project_id = e.project_id
  JOIN user_details u ON u.user_id = e.user_id
  WHERE p.billable = 1 AND e.task_date BETWEEN DATE '2021-01-01' AND DATE '2024-12-31'
  GROUP BY 1, 2, 3
), rates AS (
  SELECT project_id, user_id, min(hourly_rate) AS rate FROM project_user_mapping GROUP BY project_id, user_id
)
SELECT pr.month, pr.project_id, pr.user_id,
       CAST(round(pr.seconds / 3600.0, 4) AS DECIMAL(18,4)) AS hours,
       CAST(round(pr.seconds * CAST(r.rate AS DOUBLE) / 3600.0, 6) AS DECIMAL(24,6)) AS amount,
       CAST(round(sum(pr.seconds) OVER (PARTITION BY pr.month, pr.project_id) / 3600.0, 4) AS DECIMAL(18,4)) AS project_hours
FROM pairs pr
LEFT JOIN rates r ON r.project_id = pr.project_id AND r.user_id = pr.user_id
