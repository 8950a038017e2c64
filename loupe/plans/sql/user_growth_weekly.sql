-- Weekly active users as new, retained and returned ones, and those lost.
WITH a AS (SELECT DISTINCT user_id, CAST(date_trunc('week', event_ts) AS DATE) AS week FROM app_events WHERE user_id IS NOT NULL),
f AS (SELECT user_id, min(week) AS first_week FROM a GROUP BY user_id),
w AS (SELECT CAST(unnest(generate_series(min(week), max(week), INTERVAL 7 DAY)) AS DATE) AS week FROM a),
c AS (SELECT a.week, count(*) AS active,
             count(*) FILTER (WHERE a.week = f.first_week) AS new_users,
             count(*) FILTER (WHERE p.user_id IS NOT NULL) AS retained,
             count(*) FILTER (WHERE a.week > f.first_week AND p.user_id IS NULL) AS returned
      FROM a JOIN f USING (user_id)
      LEFT JOIN a p ON p.user_id = a.user_id AND p.week = a.week - 7 GROUP BY a.week),
l AS (SELECT a.week + 7 AS week, count(*) AS lost FROM a
      WHERE NOT EXISTS (SELECT 1 FROM a n WHERE n.user_id = a.user_id AND n.week = a.week + 7) GROUP BY 1)
SELECT w.week, coalesce(active, 0) AS active, coalesce(new_users, 0) AS new_users, coalesce(retained, 0) AS retained,
       coalesce(returned, 0) AS returned, coalesce(lost, 0) AS lost,
       CASE WHEN lost > 0 THEN (coalesce(new_users, 0) + coalesce(returned, 0)) / CAST(lost AS DOUBLE) END AS quick_ratio
FROM w LEFT JOIN c ON c.week = w.week LEFT JOIN l ON l.week = w.week
