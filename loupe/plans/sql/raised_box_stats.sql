-- Box-plot figures of round sizes per round type.
WITH r AS (SELECT lower(regexp_replace(round_code, '^[\s\x{00A0}]+|[\s\x{00A0}]+$', '', 'g')) AS round_type, raised_amount AS x
           FROM funding_rounds WHERE raised_amount IS NOT NULL),
q AS (SELECT round_type, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median, quantile_cont(x, 0.75) AS q3
      FROM r GROUP BY round_type),
f AS (SELECT *, x BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1) AS inside
      FROM r JOIN q ON q.round_type IS NOT DISTINCT FROM r.round_type)
SELECT round_type, count(*) AS n, q1, median, q3, min(x) FILTER (WHERE inside) AS lower_whisker,
       max(x) FILTER (WHERE inside) AS upper_whisker, count(*) FILTER (WHERE NOT inside) AS n_outliers
FROM f GROUP BY round_type, q1, median, q3
