-- Missing funding filled by the category's median, else by that of all companies.
WITH latest AS (SELECT DISTINCT ON (company_id) *,
                       nullif(lower(regexp_replace(category_code, '^[\s\x{00A0}]+|[\s\x{00A0}]+$', '', 'g')), '') AS category,
                       try_cast(replace(regexp_replace(funding_total, '^[\s\x{00A0}]+|[\s\x{00A0}]+$', '', 'g'), ',', '.') AS DOUBLE) AS stated
                FROM startups ORDER BY company_id, updated_at DESC),
c AS (SELECT * REPLACE (CASE WHEN isfinite(stated) THEN stated END AS funding_total) FROM latest),
m AS (SELECT category, quantile_cont(funding_total, 0.5) AS own FROM c GROUP BY category)
SELECT company_id, c.category,
       coalesce(funding_total, own, (SELECT quantile_cont(funding_total, 0.5) FROM c)) AS funding_total,
       funding_total IS NULL AND (SELECT count(funding_total) FROM c) > 0 AS filled
FROM c JOIN m ON m.category IS NOT DISTINCT FROM c.category
