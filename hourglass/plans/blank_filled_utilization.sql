-- Employee utilization 2023-01-01 to 2023-06-30 as published: measures as text, blanks for NULL.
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
), period AS (
  SELECT e.*, CASE WHEN p.billable = 1 THEN 'B'
                   WHEN p.utilization = 1 AND p.billable = 0 THEN 'N' END AS bucket
  FROM entries e LEFT JOIN project_details p ON p.project_id = e.project_id
  WHERE e.task_date BETWEEN DATE '2023-01-01' AND DATE '2023-06-30'
), measures AS (
  SELECT user_id,
         sum(CASE WHEN bucket = 'B' THEN task_seconds END) AS b,
         sum(CASE WHEN bucket = 'N' THEN task_seconds END) AS n,
         min(task_date) AS first_date, max(task_date) AS last_date,
         CAST(sum(CASE WHEN status = 1 THEN allocated_seconds END) AS BIGINT) AS alloc
  FROM period GROUP BY user_id
)
SELECT u.first_name || ' ' || u.last_name AS Employee_Name,
       coalesce(CAST(CAST(round(m.b / 3600.0, 4) AS DECIMAL(18,4)) AS VARCHAR), '') AS Hours_logged_to_Billable_utilization,
       coalesce(CAST(CAST(round(m.n / 3600.0, 4) AS DECIMAL(18,4)) AS VARCHAR), '') AS Hours_logged_to_Non_Billable_utilization,
       coalesce(strftime(m.first_date, '%Y-%m-%d'), '') AS Date_Range_From,
       coalesce(strftime(m.last_date, '%Y-%m-%d'), '') AS Date_Range_To,
       coalesce(CAST(m.alloc AS VARCHAR), '') AS Calc_Allocated_Hours
FROM user_details u LEFT JOIN measures m ON m.user_id = u.user_id
WHERE u.active = 1
