-- Acquisitions for nothing or one unit whose target had raised money.
WITH latest AS (SELECT DISTINCT ON (company_id) *,
                       nullif(lower(regexp_replace(category_code, '^[\s\x{00A0}]+|[\s\x{00A0}]+$', '', 'g')), '') AS category,
                       try_cast(replace(regexp_replace(funding_total, '^[\s\x{00A0}]+|[\s\x{00A0}]+$', '', 'g'), ',', '.') AS DOUBLE) AS stated
                FROM startups ORDER BY company_id, updated_at DESC),
c AS (SELECT * REPLACE (CASE WHEN isfinite(stated) THEN stated END AS funding_total) FROM latest)
SELECT acquisition_id, acquired_company_id, price_amount, funding_total, category, acquired_at
FROM acquisitions JOIN c ON company_id = acquired_company_id
WHERE price_amount IN (0, 1) AND funding_total > 0
