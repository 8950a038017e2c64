-- Revenue and commission per user by the channel and month of the first event.
WITH ev AS (
  SELECT *, lower(regexp_replace(event_name, '^[\s\x{00A0}]+|[\s\x{00A0}]+$', '', 'g')) = 'order'
           AND order_id IS NOT NULL AS is_order
  FROM app_events WHERE user_id IS NOT NULL),
first AS (SELECT DISTINCT ON (user_id) user_id, source, CAST(date_trunc('month', event_ts) AS DATE) AS cohort
          FROM ev ORDER BY user_id, event_ts, event_id),
o AS (SELECT DISTINCT user_id, order_id, revenue, commission FROM ev WHERE is_order),
u AS (SELECT user_id, sum(revenue) AS revenue, sum(commission) AS commission FROM o GROUP BY user_id)
SELECT source, cohort, count(*) AS users, count(u.user_id) AS buyers,
       coalesce(sum(revenue), 0) AS revenue, coalesce(sum(commission), 0) AS commission,
       coalesce(sum(revenue), 0)::DOUBLE / count(*) AS ltv,
       coalesce(sum(commission), 0)::DOUBLE / count(*) AS commission_per_user
FROM first LEFT JOIN u USING (user_id) GROUP BY source, cohort
