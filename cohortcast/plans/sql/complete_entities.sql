-- Entities with exactly 12 history rows on 12 distinct history dates.
WITH hist AS (
  SELECT s.*, c.step FROM snapshots s
  JOIN calendar c ON c.role = 'history' AND s.snapshot_time = CAST(c.snapshot_date AS TIMESTAMP)
)
SELECT entity_id, count(*) AS n_rows FROM hist GROUP BY entity_id
HAVING count(*) = 12 AND count(DISTINCT snapshot_time) = 12
