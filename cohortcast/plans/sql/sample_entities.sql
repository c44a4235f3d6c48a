-- Reproducible sample of min(cap, total) complete entities, ranked by MD5 order.
WITH hist AS (
  SELECT s.*, c.step FROM snapshots s
  JOIN calendar c ON c.role = 'history' AND s.snapshot_time = CAST(c.snapshot_date AS TIMESTAMP)
), comp AS (
  SELECT entity_id FROM hist GROUP BY entity_id HAVING count(*) = 12 AND count(DISTINCT snapshot_time) = 12
), samp AS (
  SELECT entity_id, row_number() OVER (ORDER BY md5('3:sample:' || entity_id), entity_id) AS rank FROM comp
  QUALIFY rank <= 120000
)
SELECT entity_id, rank FROM samp
