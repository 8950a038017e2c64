-- Events that refer to a known restaurant or not, and restaurants never referred to.
WITH e AS (SELECT DISTINCT ON (event_id) rest_id,
                  lower(regexp_replace(event_name, '^[\s\x{00A0}]+|[\s\x{00A0}]+$', '', 'g')) AS event_name
           FROM app_events WHERE rest_id IS NOT NULL)
SELECT event_name, count(*) AS n_events, count(r.rest_id) AS n_matched, count(*) - count(r.rest_id) AS n_unmatched
FROM e LEFT JOIN restaurants r USING (rest_id) GROUP BY event_name
UNION ALL
SELECT NULL, 0, 0, count(*) FROM restaurants WHERE rest_id NOT IN (SELECT rest_id FROM e)
