-- Kaplan-Meier share of adverts still on the market per region and number of days, at the export of 1 May 2019.
WITH a AS (SELECT region, days_exposition IS NOT NULL AS gone,
                  coalesce(days_exposition, DATE '2019-05-01' - CAST(first_day_exposition AS DATE)) AS days
           FROM (SELECT DISTINCT ON (listing_id) * FROM listings) JOIN settlements USING (settlement_id)),
d AS (SELECT region, days, count(*) AS n, count(*) FILTER (WHERE gone) AS removed FROM a
      WHERE days >= 0 AND NOT isnan(days) GROUP BY region, days),
r AS (SELECT *, sum(n) OVER (PARTITION BY region ORDER BY days DESC) AS at_risk FROM d)
SELECT region, days, CAST(at_risk AS BIGINT) AS at_risk, removed,
       product(1 - removed / CAST(at_risk AS DOUBLE)) OVER (PARTITION BY region ORDER BY days) AS share_on_market
FROM r WHERE removed > 0
