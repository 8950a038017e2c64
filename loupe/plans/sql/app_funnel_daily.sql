-- Users per funnel step and day, with step-to-step shares.
WITH ev AS (
  SELECT CAST(event_ts AS DATE) AS day, user_id,
         lower(regexp_replace(event_name, '^[\s\x{00A0}]+|[\s\x{00A0}]+$', '', 'g')) AS name
  FROM app_events WHERE user_id IS NOT NULL),
steps AS (SELECT * FROM (VALUES (0, 'main_page'), (1, 'menu'), (2, 'cart'), (3, 'checkout'), (4, 'order')) t(i, step)),
days AS (SELECT DISTINCT day FROM ev),
cnt AS (SELECT day, name, count(DISTINCT user_id) AS users FROM ev GROUP BY day, name),
grid AS (SELECT d.day, s.i, s.step, coalesce(c.users, 0) AS users
         FROM days d CROSS JOIN steps s LEFT JOIN cnt c ON c.day = d.day AND c.name = s.step)
SELECT g.day, g.step, g.users,
       g.users / nullif(f.users, 0) AS share_of_first,
       CASE WHEN p.users > 0 THEN g.users / p.users END AS share_of_previous
FROM grid g JOIN grid f ON f.day = g.day AND f.i = 0
LEFT JOIN grid p ON p.day = g.day AND p.i = g.i - 1
