-- Typical price and its spread per category of the acquired company.
WITH latest AS (SELECT DISTINCT ON (company_id) *,
                       nullif(lower(regexp_replace(category_code, '^[\s\x{00A0}]+|[\s\x{00A0}]+$', '', 'g')), '') AS category,
                       try_cast(replace(regexp_replace(funding_total, '^[\s\x{00A0}]+|[\s\x{00A0}]+$', '', 'g'), ',', '.') AS DOUBLE) AS stated
                FROM startups ORDER BY company_id, updated_at DESC),
c AS (SELECT * REPLACE (CASE WHEN isfinite(stated) THEN stated END AS funding_total) FROM latest),
g AS (SELECT category, count(*) AS n_deals, quantile_cont(price_amount, 0.5) AS median_price,
             avg(price_amount) AS mean_price, stddev_samp(price_amount) AS std_price
      FROM acquisitions JOIN c ON company_id = acquired_company_id WHERE price_amount > 1 GROUP BY category)
SELECT *, CAST(dense_rank() OVER (ORDER BY median_price DESC) AS INT) AS rank FROM g
