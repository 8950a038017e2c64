-- Platform commission by cuisine and month of 2023, with totals.
WITH o AS (
  SELECT DISTINCT order_id, rest_id, commission, CAST(date_trunc('month', event_ts) AS DATE) AS month
  FROM app_events
  WHERE lower(regexp_replace(event_name, '^[\s\x{00A0}]+|[\s\x{00A0}]+$', '', 'g')) = 'order'
    AND order_id IS NOT NULL)
SELECT r.cuisine,
       sum(CASE WHEN month = DATE '2023-05-01' THEN commission END) AS m2023_05,
       sum(CASE WHEN month = DATE '2023-06-01' THEN commission END) AS m2023_06,
       sum(CASE WHEN month = DATE '2023-07-01' THEN commission END) AS m2023_07,
       sum(commission) AS total
FROM o JOIN restaurants r USING (rest_id) GROUP BY r.cuisine
