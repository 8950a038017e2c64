-- Adverts priced within the Tukey fences of their settlement type.
WITH l AS (SELECT DISTINCT ON (listing_id) * FROM listings),
j AS (SELECT l.*, s.settlement_type FROM l JOIN settlements s USING (settlement_id)),
q AS (SELECT settlement_type, quantile_cont(last_price, 0.25) AS q1, quantile_cont(last_price, 0.75) AS q3
      FROM j GROUP BY settlement_type)
SELECT listing_id, settlement_type, last_price, q1 - 1.5 * (q3 - q1) AS lower, q3 + 1.5 * (q3 - q1) AS upper
FROM j JOIN q USING (settlement_type)
WHERE last_price BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1)
