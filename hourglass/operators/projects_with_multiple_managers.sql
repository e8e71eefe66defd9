-- Projects with two or more manager rows naming existing users.
WITH qualifying AS (
  SELECT m.project_id FROM project_user_mapping m
  WHERE m.manager = 1 AND m.user_id IN (SELECT user_id FROM user_details)
)
SELECT p.project_id, p.project_name, count(*) AS manager_rows
FROM project_details p JOIN qualifying q ON q.project_id = p.project_id
GROUP BY p.project_id, p.project_name
HAVING count(*) >= 2
