-- EU campaigns sharing a day with 2024-12-07 .. 2025-01-04.
SELECT name, start_dt, finish_dt,
       CAST(least(finish_dt, DATE '2025-01-04') - greatest(start_dt, DATE '2024-12-07') + 1 AS INT) AS overlap_days
FROM promo_calendar
WHERE list_contains(list_transform(string_split(regions, ','),
                                   lambda x: lower(regexp_replace(x, '^[\s\x{00A0}]+|[\s\x{00A0}]+$', '', 'g'))), 'eu')
  AND greatest(start_dt, DATE '2024-12-07') <= least(finish_dt, DATE '2025-01-04')
