-- One row of outcome metrics per unit of the recommender test.
WITH p AS (SELECT test_name, user_id,
                  upper(regexp_replace(grp, '^[\s\x{00A0}]+|[\s\x{00A0}]+$', '', 'g')) AS grp
           FROM test_participants),
u AS (SELECT p.user_id, max(p.grp) AS grp FROM p WHERE test_name = 'recommender_system_test'
      GROUP BY p.user_id HAVING count(DISTINCT p.grp) = 1),
units AS (SELECT u.user_id, u.grp, t.first_date,
                 u.user_id IN (SELECT user_id FROM p WHERE test_name = 'interface_eu_test') AS in_other_test
          FROM u JOIN test_users t USING (user_id)),
e AS (SELECT DISTINCT * FROM test_events),
a AS (SELECT units.*, e.event_ts, e.event_name, e.details FROM units LEFT JOIN e
        ON e.user_id = units.user_id AND e.event_ts >= units.first_date
       AND e.event_ts < units.first_date + INTERVAL 14 DAY)
SELECT user_id, grp, count(event_ts) AS n_events,
       coalesce(bool_or(event_name = 'product_page'), false) AS viewed,
       coalesce(bool_or(event_name = 'product_cart'), false) AS carted,
       coalesce(bool_or(event_name = 'purchase'), false) AS purchased,
       count(*) FILTER (WHERE event_name = 'purchase') AS n_purchases,
       coalesce(sum(details) FILTER (WHERE event_name = 'purchase'), 0) AS revenue,
       in_other_test
FROM a GROUP BY user_id, grp, in_other_test
