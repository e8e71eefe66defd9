-- Per user: allocated seconds of approved entries, 2023-01-01 to 2023-06-30.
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
)
SELECT user_id, CAST(sum(allocated_seconds) AS BIGINT) AS allocated_seconds
FROM entries
WHERE task_date BETWEEN DATE '2023-01-01' AND DATE '2023-06-30' AND user_id IS NOT NULL AND status = 1
GROUP BY user_id
