-- Employee utilization per active employee and month, 2021-01 to 2024-12.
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
), ranged AS (
  SELECT e.*, CAST(date_trunc('month', e.task_date) AS DATE) AS month,
         CASE WHEN p.billable = 1 THEN 'B'
              WHEN p.utilization = 1 AND p.billable = 0 THEN 'N' END AS bucket
  FROM entries e LEFT JOIN project_details p ON p.project_id = e.project_id
  WHERE e.task_date BETWEEN DATE '2021-01-01' AND DATE '2024-12-31'
), measures AS (
  SELECT user_id, month,
         sum(CASE WHEN bucket = 'B' THEN task_seconds END) AS b,
         sum(CASE WHEN bucket = 'N' THEN task_seconds END) AS n,
         min(task_date) AS first_date, max(task_date) AS last_date,
         CAST(sum(CASE WHEN status = 1 THEN allocated_seconds END) AS BIGINT) AS alloc
  FROM ranged GROUP BY user_id, month
), months AS (
  SELECT CAST(unnest(generate_series(DATE '2021-01-01', DATE '2024-12-01', INTERVAL 1 MONTH)) AS DATE) AS month
)
SELECT u.user_id, mo.month,
       u.first_name || ' ' || u.last_name AS Employee_Name,
       CAST(round(m.b / 3600.0, 4) AS DECIMAL(18,4)) AS Hours_logged_to_Billable_utilization,
       CAST(round(m.n / 3600.0, 4) AS DECIMAL(18,4)) AS Hours_logged_to_Non_Billable_utilization,
       m.first_date AS Date_Range_From,
       m.last_date AS Date_Range_To,
       m.alloc AS Calc_Allocated_Hours
FROM user_details u CROSS JOIN months mo
LEFT JOIN measures m ON m.user_id = u.user_id AND m.month = mo.month
WHERE u.active = 1
