-- Orders, revenue, commission and average order value per month and city.
WITH o AS (
  SELECT DISTINCT order_id, CAST(date_trunc('month', event_ts) AS DATE) AS month,
         lower(regexp_replace(regexp_replace(city, '[\s\x{00A0}]+', ' ', 'g'), '^ +| +$', '', 'g')) AS city,
         revenue, commission
  FROM app_events
  WHERE lower(regexp_replace(event_name, '^[\s\x{00A0}]+|[\s\x{00A0}]+$', '', 'g')) = 'order'
    AND order_id IS NOT NULL)
SELECT month, city, count(*) AS orders, count(revenue) AS priced_orders,
       sum(revenue) AS revenue, sum(commission) AS commission,
       CASE WHEN count(revenue) > 0 THEN sum(revenue)::DOUBLE / count(revenue) END AS aov
FROM o GROUP BY month, city
