-- Arrival lag per event day: late share, maximum and 99th percentile.
WITH ev AS (
  SELECT DISTINCT event_id, event_ts, received_ts FROM app_events),
l AS (SELECT CAST(event_ts AS DATE) AS day,
             (epoch_us(received_ts) - epoch_us(event_ts)) / 1e6 AS lag FROM ev)
SELECT day, count(*) AS n_events, count(*) FILTER (WHERE lag > 3600) AS n_late,
       count(*) FILTER (WHERE lag > 3600) / count(*) AS share_late,
       max(lag) AS max_lag_s, quantile_cont(lag, 0.99) AS p99_lag_s
FROM l GROUP BY day
