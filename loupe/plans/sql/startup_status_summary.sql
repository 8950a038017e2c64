-- Companies, funding and rounds per status.
WITH latest AS (SELECT DISTINCT ON (company_id) *,
                       nullif(lower(regexp_replace(category_code, '^[\s\x{00A0}]+|[\s\x{00A0}]+$', '', 'g')), '') AS category,
                       try_cast(replace(regexp_replace(funding_total, '^[\s\x{00A0}]+|[\s\x{00A0}]+$', '', 'g'), ',', '.') AS DOUBLE) AS stated
                FROM startups ORDER BY company_id, updated_at DESC),
c AS (SELECT * REPLACE (CASE WHEN isfinite(stated) THEN stated END AS funding_total) FROM latest),
d AS (SELECT *, CAST(try_strptime(founded_at, '%d.%m.%Y') AS DATE) AS founded FROM c)
SELECT status, count(*) AS n_companies, count(*) / sum(count(*)) OVER () AS share,
       count(DISTINCT country_code) AS n_countries, avg(funding_rounds) AS mean_rounds,
       quantile_cont(funding_total, 0.5) AS median_funding, sum(funding_total) AS total_funding,
       avg((milestones > 0)::INT) AS share_with_milestones, min(founded) AS min_founded, max(founded) AS max_founded
FROM d GROUP BY status
