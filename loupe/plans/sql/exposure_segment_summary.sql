-- Adverts of each region by time on the market.
WITH l AS (SELECT DISTINCT ON (listing_id) * FROM listings),
j AS (SELECT l.*, s.region, CASE WHEN days_exposition IS NULL THEN 'active' WHEN days_exposition <= 30 THEN 'month'
             WHEN days_exposition <= 90 THEN 'quarter' WHEN days_exposition <= 180 THEN 'half_year' ELSE 'long' END AS band
      FROM l JOIN settlements s USING (settlement_id))
SELECT region, band, count(*) AS n_listings, count(*) / sum(count(*)) OVER (PARTITION BY region) AS share,
       avg(last_price / nullif(total_area, 0)) AS avg_price_m2, avg(total_area) AS avg_area,
       quantile_cont(rooms::DOUBLE, 0.5) AS median_rooms, quantile_cont(ceiling_height, 0.5) AS median_ceiling,
       quantile_cont(floor::DOUBLE, 0.5) AS median_floor, avg((rooms = 0)::INT) AS share_studio
FROM j GROUP BY region, band
