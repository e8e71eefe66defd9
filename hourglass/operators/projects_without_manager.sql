-- Projects without a manager row naming an existing user.
WITH qualifying AS (
  SELECT m.project_id FROM project_user_mapping m
  WHERE m.manager = 1 AND m.user_id IN (SELECT user_id FROM user_details)
)
SELECT p.project_id, p.project_name
FROM project_details p
WHERE p.project_id NOT IN (SELECT project_id FROM qualifying WHERE project_id IS NOT NULL)
