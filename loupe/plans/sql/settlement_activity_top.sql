-- The 15 oblast settlements with most adverts, ties at the cut included.
WITH l AS (SELECT DISTINCT ON (listing_id) * FROM listings)
SELECT settlement_id, name, settlement_type, count(*) AS n_listings,
       count(days_exposition) / count(*) AS share_removed, avg(last_price / nullif(total_area, 0)) AS avg_price_m2,
       avg(total_area) AS avg_area, avg(days_exposition) AS avg_days,
       CAST(rank() OVER (ORDER BY count(*) DESC) AS INT) AS rank
FROM l JOIN settlements s USING (settlement_id) WHERE region = 'oblast'
GROUP BY settlement_id, name, settlement_type QUALIFY rank() OVER (ORDER BY count(*) DESC) <= 15
