-- Round size and count per year with more than 50 rounds.
SELECT CAST(year(funded_at) AS INT) AS year, count(*) AS n_rounds,
       quantile_cont(raised_amount, 0.5) AS median_raised, sum(raised_amount) AS total_raised,
       count(DISTINCT company_id) AS n_companies
FROM funding_rounds WHERE funded_at IS NOT NULL
GROUP BY 1 HAVING count(*) > 50
