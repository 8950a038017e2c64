-- Top ten restaurants by revenue in each city, ties sharing a rank.
WITH o AS (
  SELECT DISTINCT order_id, rest_id, revenue FROM app_events
  WHERE lower(regexp_replace(event_name, '^[\s\x{00A0}]+|[\s\x{00A0}]+$', '', 'g')) = 'order'
    AND order_id IS NOT NULL),
per AS (SELECT r.city, r.rest_id, r.chain, count(*) AS orders, sum(o.revenue) AS revenue
        FROM o JOIN restaurants r USING (rest_id) GROUP BY r.city, r.rest_id, r.chain),
ranked AS (SELECT *, CAST(rank() OVER (PARTITION BY city ORDER BY revenue DESC NULLS LAST) AS INT) AS rank FROM per)
SELECT city, rest_id, chain, orders, revenue, rank FROM ranked WHERE rank <= 10
