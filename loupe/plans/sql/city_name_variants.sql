-- Every spelling of each city, and whether it is the usual one.
WITH e AS (SELECT DISTINCT ON (event_id) city AS raw_city FROM app_events),
n AS (SELECT raw_city, lower(regexp_replace(regexp_replace(raw_city, '[\s\x{00A0}]+', ' ', 'g'), '^ +| +$', '', 'g')) AS canonical,
             count(*) AS n_events FROM e GROUP BY raw_city)
SELECT raw_city, canonical, n_events,
       row_number() OVER (PARTITION BY canonical ORDER BY n_events DESC, raw_city) = 1 AS is_canonical_form
FROM n
