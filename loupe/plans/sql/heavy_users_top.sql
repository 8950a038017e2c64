-- The twenty most active users with shares, ties at the cut kept.
WITH ev AS (
  SELECT user_id, event_id, CAST(event_ts AS DATE) AS day, order_id,
         lower(regexp_replace(event_name, '^[\s\x{00A0}]+|[\s\x{00A0}]+$', '', 'g')) = 'order'
           AND order_id IS NOT NULL AS is_order
  FROM app_events WHERE user_id IS NOT NULL),
u AS (SELECT user_id, count(DISTINCT event_id) AS n_events,
             count(DISTINCT CASE WHEN is_order THEN order_id END) AS orders,
             count(DISTINCT day) AS active_days FROM ev GROUP BY user_id),
r AS (SELECT *, CAST(rank() OVER (ORDER BY n_events DESC) AS INT) AS rank,
             n_events / sum(n_events) OVER () AS share_events FROM u)
SELECT user_id, n_events, share_events, orders, active_days, rank FROM r WHERE rank <= 20
