-- Adverts whose measures are missing or within percentile bounds.
WITH l AS (SELECT DISTINCT ON (listing_id) * FROM listings),
b AS (SELECT quantile_cont(total_area, 0.99) AS area, quantile_cont(rooms::DOUBLE, 0.99) AS rooms,
             quantile_cont(balcony::DOUBLE, 0.99) AS balcony, quantile_cont(ceiling_height, 0.99) AS high,
             quantile_cont(ceiling_height, 0.01) AS low FROM l)
SELECT l.listing_id, l.total_area, l.rooms, l.balcony, l.ceiling_height FROM l, b
WHERE coalesce(l.total_area <= b.area, true) AND coalesce(l.rooms <= b.rooms, true)
  AND coalesce(l.balcony <= b.balcony, true) AND coalesce(l.ceiling_height BETWEEN b.low AND b.high, true)
