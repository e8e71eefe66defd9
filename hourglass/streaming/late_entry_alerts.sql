-- Submissions that came after utilization had been published for a period with their day.
SELECT s.submission_id, s.entry_id, s.submitted_at, s.user_id, s.project_id, s.task_date, s.task_hours, s.calc_allocated_hours, s.status,
       count(*) AS missed_publications, min(p.published_at) AS first_published_at
FROM time_entry_submissions s JOIN report_publications p
  ON p.report = 'employee_utilization' AND s.task_date BETWEEN p.period_start AND p.period_end AND p.published_at < s.submitted_at
GROUP BY ALL
