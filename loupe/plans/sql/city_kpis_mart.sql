-- Daily figures by city with day, city and grand totals.
WITH ev AS (
  SELECT DISTINCT ON (event_id) user_id, CAST(event_ts AS DATE) AS day, revenue,
         lower(regexp_replace(regexp_replace(city, '[\s\x{00A0}]+', ' ', 'g'), '^ +| +$', '', 'g')) AS city,
         CASE WHEN lower(regexp_replace(event_name, '^[\s\x{00A0}]+|[\s\x{00A0}]+$', '', 'g')) = 'order' THEN order_id END AS order_id
  FROM app_events WHERE user_id IS NOT NULL)
SELECT CAST(grouping(day, city) AS INT) AS level_id, day, city, count(DISTINCT user_id) AS dau,
       count(DISTINCT user_id) FILTER (WHERE order_id IS NOT NULL) AS buyers, count(order_id) AS orders,
       coalesce(sum(revenue) FILTER (WHERE order_id IS NOT NULL), 0) AS revenue,
       count(DISTINCT user_id) FILTER (WHERE order_id IS NOT NULL) / count(DISTINCT user_id) AS conversion_rate,
       avg(revenue::DOUBLE) FILTER (WHERE order_id IS NOT NULL) AS aov
FROM ev GROUP BY GROUPING SETS ((day, city), (day), (city), ())
