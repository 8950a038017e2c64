-- Price band of each distinct advert.
SELECT DISTINCT listing_id, last_price,
       CASE WHEN last_price < 3000000 THEN 'budget'
            WHEN last_price >= 3000000 AND last_price < 6000000 THEN 'standard'
            WHEN last_price >= 6000000 AND last_price < 15000000 THEN 'premium'
            WHEN last_price >= 15000000 AND last_price < 100000000 THEN 'luxury' END AS band
FROM listings
