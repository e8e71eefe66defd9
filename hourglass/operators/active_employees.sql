-- Active employees (active exactly 1) with their display names.
SELECT user_id, first_name || ' ' || last_name AS Employee_Name
FROM user_details
WHERE active = 1
