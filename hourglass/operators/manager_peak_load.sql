-- The most projects running at once for each manager, from the days on which one starts.
WITH runs AS (
  SELECT DISTINCT m.user_id, p.project_id, p.start_date, coalesce(p.end_date, DATE '9999-12-31') AS end_date
  FROM project_user_mapping m JOIN project_details p USING (project_id)
  WHERE m.manager = 1 AND p.start_date <= coalesce(p.end_date, DATE '9999-12-31')
), loads AS (
  SELECT a.user_id, a.start_date AS day, count(DISTINCT b.project_id) AS projects
  FROM runs a JOIN runs b ON a.user_id = b.user_id AND b.start_date <= a.start_date AND b.end_date >= a.start_date
  GROUP BY a.user_id, a.start_date
), peaks AS (
  SELECT user_id, max(projects) AS peak_projects, arg_min(day, (-projects, day)) AS peak_from FROM loads GROUP BY user_id
), ends AS (
  -- The number falls on the first later day after which more projects have ended than started.
  SELECT k.user_id, min(r.end_date) AS peak_to
  FROM peaks k JOIN runs r ON r.user_id = k.user_id AND r.end_date >= k.peak_from
  WHERE k.peak_projects <> (SELECT count(*) FROM runs x WHERE x.user_id = k.user_id AND x.start_date <= r.end_date + 1 AND x.end_date >= r.end_date + 1)
  GROUP BY k.user_id
)
SELECT u.user_id, u.first_name || ' ' || u.last_name AS Manager, k.peak_projects, k.peak_from,
       CASE WHEN e.peak_to < DATE '9999-12-31' THEN e.peak_to END AS peak_to
FROM peaks k JOIN user_details u USING (user_id) LEFT JOIN ends e USING (user_id)
