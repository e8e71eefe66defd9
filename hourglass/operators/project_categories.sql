-- Utilization bucket of each project.
SELECT project_id,
       CASE WHEN billable = 1 THEN 'billable'
            WHEN utilization = 1 AND billable = 0 THEN 'non_billable_utilization'
            ELSE 'other' END AS category
FROM project_details
