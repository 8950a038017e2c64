-- Five adverts with the highest price per square metre in each settlement.
WITH l AS (SELECT DISTINCT listing_id, settlement_id, last_price / total_area AS price_m2 FROM listings),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY settlement_id
                                        ORDER BY price_m2 DESC NULLS LAST, listing_id) AS INT) AS row_num FROM l)
SELECT settlement_id, listing_id, price_m2, row_num FROM r WHERE row_num <= 5
