-- Equal submissions, and how many of them repeat an entry already sent.
SELECT user_id, project_id, task_date, task_hours, calc_allocated_hours, status,
       count(*) AS submissions, count(DISTINCT entry_id) AS entries, count(*) - count(DISTINCT entry_id) AS repeats
FROM time_entry_submissions GROUP BY ALL HAVING count(*) >= 2
