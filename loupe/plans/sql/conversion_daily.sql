-- Daily share of active users who placed an order.
WITH ev AS (
  SELECT CAST(event_ts AS DATE) AS day, user_id,
         lower(regexp_replace(event_name, '^[\s\x{00A0}]+|[\s\x{00A0}]+$', '', 'g')) = 'order'
           AND order_id IS NOT NULL AS is_order
  FROM app_events WHERE user_id IS NOT NULL)
SELECT day, count(DISTINCT user_id) AS active_users,
       count(DISTINCT CASE WHEN is_order THEN user_id END) AS buyers,
       count(DISTINCT CASE WHEN is_order THEN user_id END) / count(DISTINCT user_id) AS conversion_rate
FROM ev GROUP BY day
