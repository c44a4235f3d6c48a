-- Rows, entities, repeats, missing values and load delay per history date.
WITH hist AS (
  SELECT s.*, c.step FROM snapshots s
  JOIN calendar c ON c.role = 'history' AND s.snapshot_time = CAST(c.snapshot_date AS TIMESTAMP)
), d AS (
  SELECT CAST(snapshot_time AS DATE) AS snapshot_date, count(*) AS rows, count(DISTINCT entity_id) AS entities,
         count(*) FILTER (WHERE value IS NULL) AS null_value,
         count(*) FILTER (WHERE funnel IS NULL) AS null_funnel,
         max(epoch_us(loaded_at) - epoch_us(snapshot_time)) / 3.6e9 AS max_delay_hours
  FROM hist GROUP BY 1
), c AS (
  SELECT CAST(h.snapshot_time AS DATE) AS snapshot_date, count(*) AS nulls
  FROM hist h WHERE COLUMNS(lambda c: c LIKE '%\_l30' ESCAPE '\') IS NULL GROUP BY 1
), u AS (
  SELECT CAST(snapshot_time AS DATE) AS snapshot_date, count(*) AS distinct_rows
  FROM (SELECT DISTINCT * EXCLUDE (step) FROM hist) GROUP BY 1
)
SELECT d.snapshot_date, d.rows, d.entities, d.rows - u.distinct_rows AS repeated_rows, d.null_value,
       coalesce(c.nulls, 0) AS null_counters, d.null_funnel, d.max_delay_hours
FROM d JOIN u USING (snapshot_date) LEFT JOIN c USING (snapshot_date)
