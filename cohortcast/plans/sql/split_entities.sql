-- Exact 70/10/20 split of the sampled complete entities in MD5 order.
WITH hist AS (
  SELECT s.*, c.step FROM snapshots s
  JOIN calendar c ON c.role = 'history' AND s.snapshot_time = CAST(c.snapshot_date AS TIMESTAMP)
), comp AS (
  SELECT entity_id FROM hist GROUP BY entity_id HAVING count(*) = 12 AND count(DISTINCT snapshot_time) = 12
), samp AS (
  SELECT entity_id, row_number() OVER (ORDER BY md5('3:sample:' || entity_id), entity_id) AS rank FROM comp
  QUALIFY rank <= 120000
), spl AS (
  SELECT entity_id, row_number() OVER (ORDER BY md5('3:split:' || entity_id), entity_id) - 1 AS pos,
         count(*) OVER () AS n
  FROM samp
)
SELECT entity_id, CASE WHEN pos < floor(n * 7 / 10) THEN 'train'
                       WHEN pos < floor(n * 8 / 10) THEN 'validation' ELSE 'test' END AS split
FROM spl
