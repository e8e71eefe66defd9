-- Versions of each submitted entry, repeats left out.
WITH versions AS (
  SELECT *, row(user_id, project_id, task_date, task_hours, calc_allocated_hours, status) AS now,
         lag(row(user_id, project_id, task_date, task_hours, calc_allocated_hours, status)) OVER w AS before, row_number() OVER w AS place
  FROM time_entry_submissions WINDOW w AS (PARTITION BY entry_id ORDER BY submission_id)
), kept AS (
  SELECT *, list_filter([CASE WHEN user_id IS DISTINCT FROM before[1] THEN 'user_id' END, CASE WHEN project_id IS DISTINCT FROM before[2] THEN 'project_id' END,
                         CASE WHEN task_date IS DISTINCT FROM before[3] THEN 'task_date' END, CASE WHEN task_hours IS DISTINCT FROM before[4] THEN 'task_hours' END,
                         CASE WHEN calc_allocated_hours IS DISTINCT FROM before[5] THEN 'calc_allocated_hours' END,
                         CASE WHEN status IS DISTINCT FROM before[6] THEN 'status' END], lambda c: c IS NOT NULL) AS differs
  FROM versions WHERE place = 1 OR now IS DISTINCT FROM before
)
SELECT entry_id, row_number() OVER w AS version, submission_id, submitted_at AS valid_from, lead(submitted_at) OVER w AS valid_to,
       user_id, project_id, task_date, task_hours, calc_allocated_hours, status, CASE WHEN place = 1 THEN [] ELSE differs END AS changed
FROM kept WINDOW w AS (PARTITION BY entry_id ORDER BY submission_id)
