-- Active employees with no entry dated 2023-01-01 to 2023-06-30.
SELECT u.user_id, u.first_name || ' ' || u.last_name AS Employee_Name
FROM user_details u
WHERE u.active = 1
  AND NOT EXISTS (SELECT 1 FROM timesheet t
                  WHERE t.user_id = u.user_id AND t.task_date BETWEEN DATE '2023-01-01' AND DATE '2023-06-30')
