-- 30-day activity, value and age per customer and snapshot date, from raw events.
WITH known AS (
  SELECT DISTINCT * FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL
), dates AS (
  SELECT unnest(range(TIMESTAMP '2024-01-06', TIMESTAMP '2024-03-02', INTERVAL 5 DAY)) AS d
), customers AS (
  SELECT user_id, min(ts) AS since FROM known GROUP BY ALL
), windows AS (
  SELECT * FROM customers JOIN dates ON since < d
)
SELECT w.user_id, d AS snapshot_time,
       coalesce(sum(CASE WHEN isnan(value) THEN 0 ELSE value END) FILTER (event_type = 'purchase'), 0)::DOUBLE AS value,
       (epoch_us(d) - epoch_us(since)) / (30 * 86400000000) AS tenure,
       count(*) FILTER (event_type = 'click') AS click_l30, count(*) FILTER (event_type = 'view') AS view_l30,
       count(*) FILTER (event_type = 'signup') AS signup_l30, count(*) FILTER (event_type = 'purchase') AS purchase_l30,
       count(*) FILTER (event_type = 'error') AS error_l30
FROM windows w LEFT JOIN known k ON k.user_id = w.user_id AND ts >= d - INTERVAL 30 DAY AND ts < d
GROUP BY w.user_id, d, since
