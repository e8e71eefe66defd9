-- Per manager, 2023-01-01 to 2023-06-30: projects managed, employees who logged time on
-- them, and the billable and non-billable-utilization hours logged there.
WITH managed AS (
  SELECT DISTINCT m.user_id AS manager_id, p.project_id, p.billable, p.utilization
  FROM project_user_mapping m
  JOIN project_details p ON p.project_id = m.project_id
  WHERE m.manager = 1 AND m.user_id IN (SELECT user_id FROM user_details)
), logged AS (
  SELECT t.project_id, t.user_id, CASE WHEN regexp_full_match(t.task_hours, '-?[0-9]+:[0-5][0-9]:[0-5][0-9](\.[0-9]+)?')
              THEN (CASE WHEN starts_with(t.task_hours, '-') THEN -1 ELSE 1 END)
                   * (CAST(regexp_extract(t.task_hours, '([0-9]+):([0-9]{2}):([0-9]{2})', 1) AS BIGINT) * 3600
                      + CAST(regexp_extract(t.task_hours, '([0-9]+):([0-9]{2}):([0-9]{2})', 2) AS BIGINT) * 60
                      + CAST(regexp_extract(t.task_hours, '([0-9]+):([0-9]{2}):([0-9]{2})', 3) AS BIGINT))
         END AS secs
  FROM timesheet t
  WHERE t.task_date BETWEEN DATE '2023-01-01' AND DATE '2023-06-30'
    AND t.user_id IN (SELECT user_id FROM user_details)
), per_manager AS (
  SELECT g.manager_id,
         sum(l.secs) FILTER (WHERE g.billable = 1) AS b,
         sum(l.secs) FILTER (WHERE g.utilization = 1 AND g.billable = 0) AS n,
         count(DISTINCT l.user_id) AS team
  FROM managed g JOIN logged l ON l.project_id = g.project_id
  GROUP BY g.manager_id
)
SELECT u.user_id,
       u.first_name || ' ' || u.last_name AS Manager,
       (SELECT count(*) FROM managed x WHERE x.manager_id = u.user_id) AS projects,
       coalesce(pm.team, 0) AS team_size,
       CAST(round(pm.b / 3600.0, 4) AS DECIMAL(18,4)) AS billable_hours,
       CAST(round(pm.n / 3600.0, 4) AS DECIMAL(18,4)) AS non_billable_hours
FROM user_details u
LEFT JOIN per_manager pm ON pm.manager_id = u.user_id
WHERE u.user_id IN (SELECT manager_id FROM managed)
