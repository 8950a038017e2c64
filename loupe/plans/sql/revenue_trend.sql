-- Gap-filled daily revenue with change, running total and seven-day mean.
WITH o AS (
  SELECT DISTINCT order_id, CAST(event_ts AS DATE) AS day, revenue FROM app_events
  WHERE lower(regexp_replace(event_name, '^[\s\x{00A0}]+|[\s\x{00A0}]+$', '', 'g')) = 'order'
    AND order_id IS NOT NULL),
per_day AS (SELECT day, count(*) AS orders, sum(revenue) AS revenue FROM o GROUP BY day),
b AS (SELECT min(CAST(event_ts AS DATE)) AS lo, max(CAST(event_ts AS DATE)) AS hi FROM app_events),
days AS (SELECT CAST(d AS DATE) AS day FROM b, generate_series(b.lo, b.hi, INTERVAL 1 DAY) t(d)),
s AS (SELECT days.day, coalesce(orders, 0) AS orders, coalesce(revenue, 0) AS revenue
      FROM days LEFT JOIN per_day USING (day))
SELECT day, orders, revenue,
       revenue - lag(revenue) OVER (ORDER BY day) AS change,
       sum(revenue) OVER (ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running_revenue,
       avg(revenue::DOUBLE) OVER (ORDER BY day ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS mean_7d
FROM s
