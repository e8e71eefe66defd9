-- Each project with each manager row whose user exists.
SELECT p.project_id, p.project_name, u.user_id, u.first_name || ' ' || u.last_name AS Manager
FROM project_user_mapping m
JOIN project_details p ON p.project_id = m.project_id
JOIN user_details u ON u.user_id = m.user_id
WHERE m.manager = 1
