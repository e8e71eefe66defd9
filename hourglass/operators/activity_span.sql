-- Per user: first and last day with an entry, 2023-01-01 to 2023-06-30.
SELECT user_id, min(task_date) AS first_date, max(task_date) AS last_date
FROM timesheet
WHERE task_date BETWEEN DATE '2023-01-01' AND DATE '2023-06-30' AND user_id IS NOT NULL
GROUP BY user_id
