-- Every project with the total worked time ever logged to it.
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
SELECT p.project_id, p.project_name,
       (SELECT CAST(sum(e.task_seconds) AS BIGINT) FROM entries e WHERE e.project_id = p.project_id) AS seconds,
       CAST(round((SELECT sum(e.task_seconds) FROM entries e WHERE e.project_id = p.project_id) / 3600.0, 4) AS DECIMAL(18,4)) AS utilizedHours
FROM project_details p
