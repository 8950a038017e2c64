-- Exact active users and buyers for every mix of month, city, device and channel.
WITH clean AS (
  SELECT user_id, CAST(date_trunc('month', event_ts) AS DATE) AS month,
         lower(trim(regexp_replace(city, '[\s\x{00A0}]+', ' ', 'g'))) AS city,
         lower(trim(regexp_replace(device_type, '[\s\x{00A0}]+', ' ', 'g'))) AS device_type,
         lower(trim(regexp_replace(source, '[\s\x{00A0}]+', ' ', 'g'))) AS source,
         lower(regexp_replace(event_name, '^[\s\x{00A0}]+|[\s\x{00A0}]+$', '', 'g')) = 'order' AND order_id IS NOT NULL AS is_order
  FROM app_events WHERE user_id IS NOT NULL)
SELECT CAST(GROUPING(month, city, device_type, source) AS INTEGER) AS level_id, month, city, device_type, source,
       count(DISTINCT user_id) AS users, count(DISTINCT CASE WHEN is_order THEN user_id END) AS buyers
FROM clean GROUP BY CUBE (month, city, device_type, source)
