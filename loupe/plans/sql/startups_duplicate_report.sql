-- Companies sent more than once.
WITH v AS (SELECT DISTINCT * FROM startups),
n AS (SELECT company_id, count(*) AS n_versions FROM v GROUP BY company_id)
SELECT company_id, count(*) AS n_rows, n_versions, min(updated_at) AS first_update, max(updated_at) AS last_update
FROM startups JOIN n USING (company_id) GROUP BY company_id, n_versions HAVING count(*) > 1
