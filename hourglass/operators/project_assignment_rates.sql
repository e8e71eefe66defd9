-- Per project: all assignment rows and the lowest rate.
SELECT project_id, count(*) AS assignments, min(hourly_rate) AS lowest_rate
FROM project_user_mapping
WHERE project_id IS NOT NULL
GROUP BY project_id
