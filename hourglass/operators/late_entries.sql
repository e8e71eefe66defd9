-- Submissions that change a day whose utilization had been published before they came.
SELECT s.submission_id, s.entry_id, s.submitted_at, s.user_id, s.project_id, s.task_date, s.task_hours,
       s.calc_allocated_hours, s.status, count(*) AS missed_publications, min(p.published_at) AS first_published_at
FROM time_entry_submissions s
JOIN report_publications p
  ON p.report = 'employee_utilization' AND s.task_date BETWEEN p.period_start AND p.period_end
 AND p.published_at < s.submitted_at
WHERE NOT EXISTS (
    SELECT 1 FROM time_entry_submissions b
    WHERE b.entry_id = s.entry_id
      AND b.submission_id = (SELECT max(m.submission_id) FROM time_entry_submissions m
                             WHERE m.entry_id = s.entry_id AND m.submission_id < s.submission_id)
      AND b.user_id IS NOT DISTINCT FROM s.user_id AND b.project_id IS NOT DISTINCT FROM s.project_id
      AND b.task_date IS NOT DISTINCT FROM s.task_date AND b.task_hours IS NOT DISTINCT FROM s.task_hours
      AND b.calc_allocated_hours IS NOT DISTINCT FROM s.calc_allocated_hours
      AND b.status IS NOT DISTINCT FROM s.status)
GROUP BY ALL
