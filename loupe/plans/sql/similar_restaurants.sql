-- For each restaurant, the ten others with the greatest share of common customers.
WITH v AS (SELECT DISTINCT user_id, rest_id FROM app_events
           WHERE user_id IS NOT NULL AND rest_id IS NOT NULL AND order_id IS NOT NULL
             AND lower(regexp_replace(event_name, '^[\s\x{00A0}]+|[\s\x{00A0}]+$', '', 'g')) = 'order'),
n AS (SELECT rest_id, count(*) AS size FROM v GROUP BY rest_id),
p AS (SELECT a.rest_id, b.rest_id AS other, count(*) AS common FROM v a JOIN v b USING (user_id)
      WHERE a.rest_id <> b.rest_id GROUP BY 1, 2),
s AS (SELECT p.*, common / CAST(na.size + nb.size - common AS DOUBLE) AS similarity
      FROM p JOIN n na ON na.rest_id = p.rest_id JOIN n nb ON nb.rest_id = p.other)
SELECT rest_id, CAST(row_number() OVER w AS INTEGER) AS rank, other AS similar_rest_id, common, similarity
FROM s WINDOW w AS (PARTITION BY rest_id ORDER BY similarity DESC, other)
QUALIFY rank <= 10
