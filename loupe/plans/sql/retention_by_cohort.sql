-- Day-N retention of each daily first-activity cohort, observable ages only.
WITH a AS (SELECT DISTINCT user_id, CAST(event_ts AS DATE) AS day FROM app_events WHERE user_id IS NOT NULL),
c AS (SELECT user_id, min(day) AS cohort FROM a GROUP BY user_id),
last AS (SELECT max(day) AS last_day FROM a),
sizes AS (SELECT cohort, count(*) AS cohort_size FROM c GROUP BY cohort),
grid AS (SELECT s.cohort, CAST(r.range AS INT) AS age, s.cohort_size FROM sizes s, range(0, 31) r, last
         WHERE s.cohort + CAST(r.range AS INT) <= last.last_day),
ret AS (SELECT c.cohort, a.day - c.cohort AS age, count(*) AS retained FROM a JOIN c USING (user_id)
        GROUP BY 1, 2)
SELECT g.cohort, CAST(g.age AS INT) AS age, g.cohort_size, coalesce(r.retained, 0) AS retained,
       coalesce(r.retained, 0) / g.cohort_size AS retention
FROM grid g LEFT JOIN ret r ON r.cohort = g.cohort AND r.age = g.age
