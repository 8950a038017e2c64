-- Adverts with the values a price analysis needs.
WITH l AS (SELECT DISTINCT ON (listing_id) * FROM listings)
SELECT listing_id,
       CAST((last_price IS NOT NULL)::INT + (total_area IS NOT NULL)::INT + (rooms IS NOT NULL)::INT
          + (floor IS NOT NULL)::INT + (floors_total IS NOT NULL)::INT + (living_area IS NOT NULL)::INT
          + (kitchen_area IS NOT NULL)::INT + (ceiling_height IS NOT NULL)::INT AS INT) AS n_present
FROM l
WHERE last_price IS NOT NULL AND total_area IS NOT NULL AND rooms IS NOT NULL AND floor IS NOT NULL
  AND floors_total IS NOT NULL
  AND (living_area IS NOT NULL)::INT + (kitchen_area IS NOT NULL)::INT + (ceiling_height IS NOT NULL)::INT >= 2
