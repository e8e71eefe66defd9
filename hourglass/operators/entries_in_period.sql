-- Time entries dated 2023-01-01 to 2023-06-30, both inclusive.
SELECT user_id, project_id, task_date, task_hours, calc_allocated_hours, status
FROM timesheet
WHERE task_date BETWEEN DATE '2023-01-01' AND DATE '2023-06-30'
