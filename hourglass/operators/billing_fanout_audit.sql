-- Per billable project with entries by known users: assignment rows and inflated seconds.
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
), per_project AS (
  SELECT e.project_id, CAST(sum(e.task_seconds) AS BIGINT) AS seconds
  FROM entries e
  JOIN project_details p ON p.project_id = e.project_id
  WHERE p.billable = 1 AND e.user_id IN (SELECT user_id FROM user_details)
  GROUP BY e.project_id
)
SELECT pp.project_id,
       (SELECT count(*) FROM project_user_mapping m WHERE m.project_id = pp.project_id) AS assignments,
       pp.seconds,
       CAST((SELECT count(*) FROM project_user_mapping m WHERE m.project_id = pp.project_id) * pp.seconds AS BIGINT)
         AS as_written_seconds
FROM per_project pp
