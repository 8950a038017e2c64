-- Sizes of all overlaps of listed, funded and acquired company sets.
WITH ids AS (
  SELECT company_id AS id, 1 AS bit FROM startups
  UNION ALL SELECT company_id, 2 FROM funding_rounds
  UNION ALL SELECT acquired_company_id, 4 FROM acquisitions),
m AS (SELECT id, bit_or(bit) AS mask FROM ids WHERE id IS NOT NULL GROUP BY id)
SELECT (mask & 1) > 0 AS in_listed, (mask & 2) > 0 AS in_funded, (mask & 4) > 0 AS in_acquired,
       count(*) AS n_companies
FROM m GROUP BY mask
