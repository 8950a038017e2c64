-- Calendar months in which adverts are published and removed.
WITH l AS (SELECT DISTINCT ON (listing_id) * FROM listings),
k AS (SELECT 'published' AS kind, month(first_day_exposition) AS month, * FROM l
      UNION ALL
      SELECT 'removed', month(CAST(first_day_exposition AS DATE) + CAST(days_exposition AS INT)), * FROM l
      WHERE days_exposition IS NOT NULL)
SELECT kind, CAST(month AS INT) AS month, count(*) AS n_listings, avg(last_price / nullif(total_area, 0)) AS avg_price_m2,
       avg(total_area) AS avg_area,
       CAST(dense_rank() OVER (PARTITION BY kind ORDER BY count(*) DESC) AS INT) AS month_rank
FROM k GROUP BY kind, month
