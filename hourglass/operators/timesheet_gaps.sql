-- Runs of weekdays from January to June 2023 without an entry of an active employee.
WITH weekdays AS (
    SELECT CAST(d AS DATE) AS day, row_number() OVER (ORDER BY d) AS nth
    FROM generate_series(DATE '2023-01-01', DATE '2023-06-30', INTERVAL 1 DAY) AS g(d) WHERE isodow(d) < 6
), missing AS (
    SELECT u.user_id, w.day, w.nth - row_number() OVER (PARTITION BY u.user_id ORDER BY w.day) AS run
    FROM user_details u CROSS JOIN weekdays w
    WHERE u.active = 1
      AND NOT EXISTS (SELECT 1 FROM timesheet t WHERE t.user_id = u.user_id AND t.task_date = w.day)
)
SELECT user_id, min(day) AS gap_start, max(day) AS gap_end, count(*) AS missing_days FROM missing GROUP BY user_id, run
