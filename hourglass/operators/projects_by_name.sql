-- All projects by name, ignoring case and accents, NULL first, ties by id.
SELECT project_id, project_name
FROM project_details
ORDER BY lower(strip_accents(project_name)) NULLS FIRST, project_id
