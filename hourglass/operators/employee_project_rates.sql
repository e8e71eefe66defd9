-- Per assigned (project, employee) pair: row count and lowest rate.
SELECT project_id, user_id, count(*) AS assignments, min(hourly_rate) AS hourly_rate
FROM project_user_mapping
WHERE project_id IS NOT NULL AND user_id IS NOT NULL
GROUP BY project_id, user_id
