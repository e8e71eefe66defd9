-- The valid version of every entry: the one submitted with the highest number.
SELECT entry_id, submission_id, submitted_at, user_id, project_id, task_date, task_hours, calc_allocated_hours, status,
       count(*) OVER (PARTITION BY entry_id) AS submissions
FROM time_entry_submissions
QUALIFY row_number() OVER (PARTITION BY entry_id ORDER BY submission_id DESC) = 1
