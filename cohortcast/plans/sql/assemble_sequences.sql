-- Time-ordered history steps of each entity with 1 to 12 history rows.
WITH hist AS (
  SELECT s.*, c.step FROM snapshots s
  JOIN calendar c ON c.role = 'history' AND s.snapshot_time = CAST(c.snapshot_date AS TIMESTAMP)
), ok AS (
  SELECT entity_id FROM hist GROUP BY entity_id HAVING count(*) <= 12
), seq AS (
  SELECT h.entity_id, count(*) AS n,
         list(h.snapshot_time ORDER BY h.snapshot_time, h.loaded_at) AS times,
         list(list_value(h.value, h.trials, h.tenure, *COLUMNS(lambda c: c LIKE '%\_l30' ESCAPE '\')) ORDER BY h.snapshot_time, h.loaded_at) AS numerics,
         list([h.country, h.source_a, h.purpose_a, h.source_b, h.purpose_b, h.funnel] ORDER BY h.snapshot_time, h.loaded_at) AS categories
  FROM hist h JOIN ok USING (entity_id) GROUP BY h.entity_id
)
SELECT entity_id, CAST(n AS INTEGER) AS n, times, numerics, categories FROM seq
