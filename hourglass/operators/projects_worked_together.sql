-- Sets of projects that share at least 100 employee-weeks, each made from a smaller one.
WITH RECURSIVE worked AS (
  SELECT DISTINCT user_id, date_trunc('week', task_date) AS week, project_id
  FROM timesheet JOIN project_details USING (project_id) JOIN user_details USING (user_id) WHERE task_date IS NOT NULL
), baskets AS (SELECT list_sort(list(project_id)) AS items FROM worked GROUP BY user_id, week),
sets AS (
  SELECT [unnest(items)] AS projects, items FROM baskets
  UNION ALL
  SELECT list_append(projects, next), items
  FROM (SELECT projects, items, unnest(list_filter(items, lambda i: i > projects[-1])) AS next FROM sets WHERE len(projects) < 12)
)
SELECT projects, count(*) AS employee_weeks FROM sets WHERE len(projects) > 1 GROUP BY projects HAVING count(*) >= 100
