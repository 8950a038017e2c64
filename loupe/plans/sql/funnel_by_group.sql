-- Units of the recommender test that reach each step within fourteen days.
WITH p AS (SELECT user_id, upper(regexp_replace(grp, '^[\s\x{00A0}]+|[\s\x{00A0}]+$', '', 'g')) AS grp
           FROM test_participants WHERE test_name = 'recommender_system_test'),
u AS (SELECT user_id, max(grp) AS grp, any_value(first_date) AS first_date FROM p JOIN test_users USING (user_id)
      GROUP BY user_id HAVING count(DISTINCT grp) = 1),
steps AS (SELECT * FROM (VALUES ('login', 1), ('product_page', 2), ('product_cart', 3), ('purchase', 4)) t(step, place)),
units AS (SELECT grp, count(*) AS units FROM u GROUP BY grp),
reached AS (SELECT u.grp, e.event_name AS step, count(DISTINCT u.user_id) AS n FROM u JOIN test_events e
              ON e.user_id = u.user_id AND e.event_ts >= first_date AND e.event_ts < first_date + INTERVAL 14 DAY
            GROUP BY ALL),
f AS (SELECT grp, step, place, coalesce(n, 0) AS users, units,
             lag(coalesce(n, 0)) OVER (PARTITION BY grp ORDER BY place) AS previous
      FROM units CROSS JOIN steps LEFT JOIN reached USING (grp, step))
SELECT grp, step, users, units, users / units AS share_of_units, users / nullif(previous, 0) AS share_of_previous FROM f
