-- Monthly gap-filled new adverts with price per square metre.
WITH l AS (SELECT DISTINCT ON (listing_id) * FROM listings),
m AS (SELECT CAST(date_trunc('month', first_day_exposition) AS DATE) AS month, count(*) AS n,
             sum(last_price) AS sp, sum(total_area) AS sa FROM l GROUP BY 1),
b AS (SELECT min(month) AS lo, max(month) AS hi FROM m),
months AS (SELECT CAST(d AS DATE) AS month FROM b, generate_series(b.lo, b.hi, INTERVAL 1 MONTH) t(d)),
s AS (SELECT months.month, coalesce(n, 0) AS n_listings, coalesce(sp, 0) AS sum_price,
             coalesce(sa, 0) AS sum_area, CASE WHEN n > 0 THEN sp / sa END AS price_m2
      FROM months LEFT JOIN m USING (month))
SELECT month, n_listings, sum_price, sum_area, price_m2,
       n_listings - lag(n_listings) OVER (ORDER BY month) AS change,
       sum(n_listings) OVER (ORDER BY month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running_total,
       avg(n_listings) OVER (ORDER BY month ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS moving_mean
FROM s
