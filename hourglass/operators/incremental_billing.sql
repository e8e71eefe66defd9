-- Billed seconds of each pair at every billing report, less those at the report before.
WITH reports AS (
  SELECT publication_id, published_at, row_number() OVER (ORDER BY published_at, publication_id) AS place
  FROM report_publications WHERE report = 'project_billing'
), valid AS (
  SELECT r.place, s.entry_id, arg_max(row(s.project_id, s.user_id, s.task_hours), s.submission_id) AS entry
  FROM reports r JOIN time_entry_submissions s ON s.submitted_at <= r.published_at GROUP BY ALL
), billed AS (
  SELECT place, entry[1] AS project_id, entry[2] AS user_id,
         sum(CASE WHEN regexp_full_match(entry[3], '-?[0-9]+:[0-5][0-9]:[0-5][0-9](\.[0-9]+)?')
              THEN (CASE WHEN starts_with(entry[3], '-') THEN -1 ELSE 1 END)
                   * (CAST(ltrim(split_part(entry[3], ':', 1), '-') AS BIGINT) * 3600
                      + CAST(split_part(entry[3], ':', 2) AS BIGINT) * 60 + CAST(left(split_part(entry[3], ':', 3), 2) AS BIGINT))
              ELSE 0 END) AS seconds
  FROM valid GROUP BY ALL
), changes AS (
  SELECT place, project_id, user_id, sum(seconds) AS seconds
  FROM (FROM billed UNION ALL SELECT place + 1, project_id, user_id, -seconds FROM billed) GROUP BY ALL HAVING sum(seconds) <> 0
), rates AS (SELECT project_id, user_id, min(hourly_rate) AS rate FROM project_user_mapping GROUP BY ALL)
SELECT r.publication_id, c.project_id, c.user_id, CAST(c.seconds AS BIGINT) AS seconds,
       CAST(round(CAST(c.seconds AS DECIMAL(20, 0)) / 3600, 4) AS DECIMAL(18, 4)) AS hours,
       CAST(round(CAST(c.seconds AS DECIMAL(20, 0)) * x.rate / 3600, 6) AS DECIMAL(24, 6)) AS amount
FROM changes c JOIN reports r USING (place) JOIN project_details p ON p.project_id = c.project_id AND p.billable = 1
JOIN user_details u ON u.user_id = c.user_id LEFT JOIN rates x ON x.project_id = c.project_id AND x.user_id = c.user_id
