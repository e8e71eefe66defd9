-- The first day at whose end a project had more hours than planned.
WITH entries AS (
  SELECT project_id, task_date,
         CASE WHEN regexp_full_match(task_hours, '-?[0-9]+:[0-5][0-9]:[0-5][0-9](\.[0-9]+)?')
              THEN (CASE WHEN starts_with(task_hours, '-') THEN -1 ELSE 1 END)
                   * (CAST(ltrim(split_part(task_hours, ':', 1), '-') AS BIGINT) * 3600
                      + CAST(split_part(task_hours, ':', 2) AS BIGINT) * 60 + CAST(left(split_part(task_hours, ':', 3), 2) AS BIGINT))
         END AS seconds
  FROM timesheet WHERE task_date IS NOT NULL
), running AS (
  -- All entries of a day count together.
  SELECT p.project_id, e.task_date, sum(e.seconds) OVER (PARTITION BY p.project_id ORDER BY e.task_date RANGE UNBOUNDED PRECEDING) AS so_far, p.total_hours
  FROM project_details p JOIN entries e USING (project_id) WHERE e.seconds IS NOT NULL
), crossed AS (
  SELECT project_id, min(task_date) AS crossed_on, arg_min(so_far, task_date) AS so_far
  FROM running WHERE so_far > total_hours * 3600 GROUP BY project_id
)
SELECT p.project_id, p.total_hours, c.crossed_on, CAST(round(CAST(c.so_far AS DECIMAL(20, 0)) / 3600, 4) AS DECIMAL(18, 4)) AS hours_logged
FROM project_details p LEFT JOIN crossed c USING (project_id) WHERE p.total_hours IS NOT NULL
