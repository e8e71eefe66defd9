-- Row counts of the three published reports (utilization for 2023-01-01 to 2023-06-30).
SELECT 'project_summary' AS snapshot, count(*) AS row_count
FROM project_user_mapping m
JOIN project_details p ON p.project_id = m.project_id
JOIN user_details u ON u.user_id = m.user_id
WHERE m.manager = 1
UNION ALL
SELECT 'employee_utilization', count(*) FROM user_details WHERE active = 1
UNION ALL
SELECT 'project_billing', count(*) FROM (
  SELECT DISTINCT t.project_id, t.user_id
  FROM timesheet t
  JOIN project_details p ON p.project_id = t.project_id
  JOIN user_details u ON u.user_id = t.user_id
  WHERE p.billable = 1
) pairs
