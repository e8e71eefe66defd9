-- Hours by category, employee and month at every level.
WITH entries AS (
  SELECT CASE WHEN p.billable = 1 THEN 'billable' WHEN p.utilization = 1 AND p.billable = 0 THEN 'non_billable_utilization' ELSE 'other' END AS category,
         t.user_id, CAST(date_trunc('month', t.task_date) AS DATE) AS month,
         CASE WHEN regexp_full_match(task_hours, '-?[0-9]+:[0-5][0-9]:[0-5][0-9](\.[0-9]+)?')
              THEN (CASE WHEN starts_with(task_hours, '-') THEN -1 ELSE 1 END)
                   * (CAST(ltrim(split_part(task_hours, ':', 1), '-') AS BIGINT) * 3600
                      + CAST(split_part(task_hours, ':', 2) AS BIGINT) * 60 + CAST(left(split_part(task_hours, ':', 3), 2) AS BIGINT))
         END AS seconds
  FROM timesheet t JOIN user_details u ON u.user_id = t.user_id AND u.active = 1 LEFT JOIN project_details p ON p.project_id = t.project_id
  WHERE t.task_date BETWEEN DATE '2021-01-01' AND DATE '2024-12-31'
)
SELECT category, user_id, month, CAST(round(CAST(sum(seconds) AS DECIMAL(20, 0)) / 3600, 4) AS DECIMAL(18, 4)) AS hours
FROM entries GROUP BY CUBE (category, user_id, month) HAVING count(*) > 0
