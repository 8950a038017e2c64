-- Day-N retention pooled over users whose age N is observable.
WITH a AS (SELECT DISTINCT user_id, CAST(event_ts AS DATE) AS day FROM app_events WHERE user_id IS NOT NULL),
c AS (SELECT user_id, min(day) AS cohort FROM a GROUP BY user_id),
last AS (SELECT max(day) AS last_day FROM a),
ages AS (SELECT CAST(range AS INT) AS age FROM range(0, 31)),
elig AS (SELECT ages.age, count(*) AS eligible FROM c, ages, last
         WHERE c.cohort + ages.age <= last.last_day GROUP BY ages.age),
ret AS (SELECT a.day - c.cohort AS age, count(*) AS retained FROM a JOIN c USING (user_id)
        WHERE a.day - c.cohort BETWEEN 0 AND 30 GROUP BY 1)
SELECT CAST(e.age AS INT) AS age, e.eligible, coalesce(r.retained, 0) AS retained,
       coalesce(r.retained, 0) / e.eligible AS retention
FROM elig e LEFT JOIN ret r ON r.age = e.age
