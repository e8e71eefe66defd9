-- Different employees per project, counted anew for each calendar month, quarter, half-year and year.
WITH months AS (SELECT CAST(unnest(generate_series(DATE '2021-01-01', DATE '2024-12-01', INTERVAL 1 MONTH)) AS DATE) AS first_month),
ranges AS (
  SELECT first_month, CAST(first_month + to_months(n - 1) AS DATE) AS last_month
  FROM months, (VALUES (1), (3), (6), (12)) AS lengths(n) WHERE (month(first_month) - 1) % n = 0
)
SELECT t.project_id, r.first_month, r.last_month, count(DISTINCT t.user_id) AS employees
FROM ranges r JOIN timesheet t ON t.task_date >= r.first_month AND t.task_date < r.last_month + INTERVAL 1 MONTH
JOIN project_details p ON p.project_id = t.project_id JOIN user_details u ON u.user_id = t.user_id
GROUP BY ALL
