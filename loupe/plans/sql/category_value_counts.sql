-- Companies per status and category, and their share of the status.
WITH latest AS (SELECT DISTINCT ON (company_id) *,
                       nullif(lower(regexp_replace(category_code, '^[\s\x{00A0}]+|[\s\x{00A0}]+$', '', 'g')), '') AS category,
                       try_cast(replace(regexp_replace(funding_total, '^[\s\x{00A0}]+|[\s\x{00A0}]+$', '', 'g'), ',', '.') AS DOUBLE) AS stated
                FROM startups ORDER BY company_id, updated_at DESC),
c AS (SELECT * REPLACE (CASE WHEN isfinite(stated) THEN stated END AS funding_total) FROM latest)
SELECT status, category, count(*) AS n, count(*) / sum(count(*)) OVER (PARTITION BY status) AS share
FROM c GROUP BY status, category
