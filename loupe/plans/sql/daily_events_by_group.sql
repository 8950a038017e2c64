-- Attributed events per day, group and event name.
WITH p AS (SELECT test_name, user_id,
                  upper(regexp_replace(grp, '^[\s\x{00A0}]+|[\s\x{00A0}]+$', '', 'g')) AS grp
           FROM test_participants),
u AS (SELECT user_id, max(grp) AS grp FROM p WHERE test_name = 'recommender_system_test'
      GROUP BY user_id HAVING count(DISTINCT grp) = 1),
units AS (SELECT u.user_id, u.grp, t.first_date FROM u JOIN test_users t USING (user_id)),
e AS (SELECT DISTINCT * FROM test_events)
SELECT CAST(e.event_ts AS DATE) AS day, units.grp, e.event_name, count(*) AS n_events,
       count(DISTINCT units.user_id) AS n_users
FROM units JOIN e ON e.user_id = units.user_id AND e.event_ts >= units.first_date
                 AND e.event_ts < units.first_date + INTERVAL 14 DAY
GROUP BY 1, 2, 3
