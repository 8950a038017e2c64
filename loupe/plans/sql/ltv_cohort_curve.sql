-- Cumulative revenue per user of each monthly cohort by month of age.
WITH ev AS (
  SELECT user_id, CAST(date_trunc('month', event_ts) AS DATE) AS month, order_id, revenue,
         lower(regexp_replace(event_name, '^[\s\x{00A0}]+|[\s\x{00A0}]+$', '', 'g')) = 'order'
           AND order_id IS NOT NULL AS is_order
  FROM app_events WHERE user_id IS NOT NULL),
c AS (SELECT user_id, min(month) AS cohort FROM ev GROUP BY user_id),
o AS (SELECT DISTINCT cohort, month, order_id, revenue FROM ev JOIN c USING (user_id) WHERE is_order),
grid AS (SELECT cohort, count(*) AS cohort_size,
                unnest(range(0, date_diff('month', cohort, (SELECT max(month) FROM ev)) + 1)) AS age
         FROM c GROUP BY cohort)
SELECT g.cohort, CAST(g.age AS INT) AS age, g.cohort_size, coalesce(sum(o.revenue), 0) AS revenue_to_age,
       coalesce(sum(o.revenue), 0)::DOUBLE / g.cohort_size AS ltv
FROM grid g LEFT JOIN o ON o.cohort = g.cohort AND date_diff('month', o.cohort, o.month) <= g.age
GROUP BY g.cohort, g.age, g.cohort_size
