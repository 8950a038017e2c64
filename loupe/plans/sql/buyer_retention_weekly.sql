-- Share of first-time buyers who order again in each later week.
WITH ev AS (
  SELECT user_id, CAST(date_trunc('week', event_ts) AS DATE) AS week,
         lower(regexp_replace(event_name, '^[\s\x{00A0}]+|[\s\x{00A0}]+$', '', 'g')) = 'order'
           AND order_id IS NOT NULL AS is_order
  FROM app_events WHERE user_id IS NOT NULL),
o AS (SELECT DISTINCT user_id, week FROM ev WHERE is_order),
c AS (SELECT user_id, min(week) AS cohort FROM o GROUP BY user_id),
sizes AS (SELECT cohort, count(*) AS buyers FROM c GROUP BY cohort),
again AS (SELECT cohort, (week - cohort) // 7 AS age, count(*) AS n FROM o JOIN c USING (user_id) GROUP BY ALL),
grid AS (SELECT cohort, buyers, unnest(range(1, ((SELECT max(week) FROM ev) - cohort) // 7 + 1)) AS age FROM sizes)
SELECT cohort, CAST(age AS INT) AS age, buyers, coalesce(n, 0) AS repeat_buyers, coalesce(n, 0) / buyers AS rate
FROM grid LEFT JOIN again USING (cohort, age)
