-- Every company with its rounds, and one row for rounds of unknown companies.
WITH latest AS (SELECT DISTINCT ON (company_id) *,
                       nullif(lower(regexp_replace(category_code, '^[\s\x{00A0}]+|[\s\x{00A0}]+$', '', 'g')), '') AS category,
                       try_cast(replace(regexp_replace(funding_total, '^[\s\x{00A0}]+|[\s\x{00A0}]+$', '', 'g'), ',', '.') AS DOUBLE) AS stated
                FROM startups ORDER BY company_id, updated_at DESC),
c AS (SELECT * REPLACE (CASE WHEN isfinite(stated) THEN stated END AS funding_total) FROM latest),
r AS (SELECT c.company_id, count(*) AS n, sum(raised_amount) AS total, min(funded_at) AS first, max(funded_at) AS last
      FROM funding_rounds f LEFT JOIN c ON c.company_id = f.company_id GROUP BY c.company_id)
SELECT c.company_id, status, coalesce(n, 0) AS n_rounds, total AS total_raised, first AS first_funded, last AS last_funded,
       funding_rounds AS stated_rounds, coalesce(n, 0) = funding_rounds AS matches
FROM c LEFT JOIN r ON r.company_id = c.company_id
UNION ALL
SELECT NULL, NULL, n, total, first, last, NULL, NULL FROM r WHERE company_id IS NULL
