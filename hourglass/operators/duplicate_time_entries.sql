-- Groups of entries equal in all six columns, with two or more rows.
SELECT user_id, project_id, task_date, task_hours, calc_allocated_hours, status, count(*) AS copies
FROM timesheet
GROUP BY ALL
HAVING count(*) >= 2
