-- Entities moving between funnel states on consecutive history dates (latest-loaded row per date).
WITH hist AS (
  SELECT s.*, c.step FROM snapshots s
  JOIN calendar c ON c.role = 'history' AND s.snapshot_time = CAST(c.snapshot_date AS TIMESTAMP)
), latest AS (
  SELECT entity_id, step, coalesce(funnel, 'UNKNOWN') AS state FROM (
    SELECT entity_id, step, funnel,
           row_number() OVER (PARTITION BY entity_id, step ORDER BY loaded_at DESC, funnel DESC NULLS LAST) AS rn
    FROM hist) WHERE rn = 1
)
SELECT a.step, a.state AS from_state, b.state AS to_state, count(*) AS entities
FROM latest a JOIN latest b ON b.entity_id = a.entity_id AND b.step = a.step + 1
GROUP BY 1, 2, 3
