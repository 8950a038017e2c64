-- Daily dashboard figures of known users.
WITH ev AS (
  SELECT CAST(event_ts AS DATE) AS day, user_id, order_id, revenue, commission,
         lower(regexp_replace(event_name, '^[\s\x{00A0}]+|[\s\x{00A0}]+$', '', 'g')) = 'order'
           AND order_id IS NOT NULL AS is_order
  FROM app_events WHERE user_id IS NOT NULL),
active AS (SELECT day, count(DISTINCT user_id) AS dau FROM ev GROUP BY day),
o AS (SELECT DISTINCT day, user_id, order_id, revenue, commission FROM ev WHERE is_order),
od AS (SELECT day, count(DISTINCT user_id) AS buyers, count(*) AS orders, count(revenue) AS priced,
              sum(revenue) AS revenue, sum(commission) AS commission FROM o GROUP BY day)
SELECT a.day, a.dau, coalesce(od.buyers, 0) AS buyers, coalesce(od.orders, 0) AS orders,
       coalesce(od.revenue, 0) AS revenue, coalesce(od.commission, 0) AS commission,
       coalesce(od.buyers, 0) / a.dau AS conversion_rate,
       CASE WHEN od.priced > 0 THEN od.revenue::DOUBLE / od.priced END AS aov
FROM active a LEFT JOIN od USING (day)
