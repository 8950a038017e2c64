-- Advert counts and price statistics per settlement type.
WITH l AS (SELECT DISTINCT ON (listing_id) * FROM listings),
j AS (SELECT l.*, s.settlement_type FROM l JOIN settlements s USING (settlement_id))
SELECT settlement_type, count(*) AS n_listings, count(DISTINCT settlement_id) AS n_settlements,
       sum(last_price) AS sum_price, avg(last_price) AS mean_price,
       quantile_cont(last_price, 0.5) AS median_price, min(last_price) AS min_price,
       max(last_price) AS max_price, count(*) / sum(count(*)) OVER () AS share_of_listings
FROM j GROUP BY settlement_type
