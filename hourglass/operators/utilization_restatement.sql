-- Utilization per publication and active employee, as published and as of today, where the two differ.
WITH durations AS (
    SELECT txt, CASE WHEN starts_with(txt, '-') THEN -1 ELSE 1 END
               * (CAST(part[1] AS BIGINT) * 3600 + CAST(part[2] AS BIGINT) * 60 + CAST(part[3] AS BIGINT)) AS secs
    FROM (SELECT DISTINCT txt, string_split(regexp_extract(txt, '[0-9:]+'), ':') AS part
          FROM (SELECT task_hours AS txt FROM time_entry_submissions UNION SELECT calc_allocated_hours FROM time_entry_submissions)
          WHERE regexp_full_match(txt, '-?[0-9]+:[0-5][0-9]:[0-5][0-9](\.[0-9]+)?'))
), used AS (
    SELECT p.publication_id, side.name AS side, s.*
    FROM report_publications p
    CROSS JOIN (VALUES ('published'), ('current')) AS side(name)
    JOIN time_entry_submissions s ON side.name = 'current' OR s.submitted_at <= p.published_at
    WHERE p.report = 'employee_utilization'
    QUALIFY row_number() OVER (PARTITION BY p.publication_id, side.name, s.entry_id ORDER BY s.submission_id DESC) = 1
), measured AS (
    SELECT u.publication_id, u.user_id, u.side,
           sum(h.secs) FILTER (d.billable = 1) AS billable,
           sum(h.secs) FILTER (d.utilization = 1 AND d.billable = 0) AS other,
           min(u.task_date) AS date_from, max(u.task_date) AS date_to,
           sum(a.secs) FILTER (u.status = 1) AS allocated
    FROM used u
    JOIN report_publications p ON p.publication_id = u.publication_id AND u.task_date BETWEEN p.period_start AND p.period_end
    JOIN user_details e ON e.user_id = u.user_id AND e.active = 1
    LEFT JOIN project_details d ON d.project_id = u.project_id
    LEFT JOIN durations h ON h.txt = u.task_hours
    LEFT JOIN durations a ON a.txt = u.calc_allocated_hours
    GROUP BY ALL
)
SELECT publication_id, user_id,
       CAST(round(CAST(p.billable AS DECIMAL(20, 0)) / 3600, 4) AS DECIMAL(18, 4)) AS published_billable_hours,
       CAST(round(CAST(c.billable AS DECIMAL(20, 0)) / 3600, 4) AS DECIMAL(18, 4)) AS current_billable_hours,
       CAST(round(CAST(p.other AS DECIMAL(20, 0)) / 3600, 4) AS DECIMAL(18, 4)) AS published_non_billable_hours,
       CAST(round(CAST(c.other AS DECIMAL(20, 0)) / 3600, 4) AS DECIMAL(18, 4)) AS current_non_billable_hours,
       p.date_from AS published_date_from, c.date_from AS current_date_from,
       p.date_to AS published_date_to, c.date_to AS current_date_to,
       CAST(p.allocated AS BIGINT) AS published_allocated_seconds, CAST(c.allocated AS BIGINT) AS current_allocated_seconds
FROM (FROM measured WHERE side = 'published') p
FULL JOIN (FROM measured WHERE side = 'current') c USING (publication_id, user_id)
WHERE (p.billable, p.other, p.date_from, p.date_to, p.allocated)
      IS DISTINCT FROM (c.billable, c.other, c.date_from, c.date_to, c.allocated)
