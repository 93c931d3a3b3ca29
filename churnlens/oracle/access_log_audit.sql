-- User, action and object groups with more than 100 updates or deletes since 2024-10-01.
SELECT user_name, upper(trim(action)) AS action, object_name, count(*) AS events,
       CAST(timezone('UTC', max(occurred_at)) AS TIMESTAMP) AS last_event_at
FROM access_log
WHERE occurred_at >= TIMESTAMPTZ '2024-10-01 00:00:00+00' AND upper(trim(action)) IN ('UPDATE', 'DELETE')
GROUP BY 1, 2, 3
HAVING count(*) > 100
