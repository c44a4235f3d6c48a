-- Distinct forecasts with the time and categories of the entity's latest history row.
WITH hist AS (
  SELECT s.* FROM snapshots s
  JOIN calendar c ON c.role = 'history' AND s.snapshot_time = CAST(c.snapshot_date AS TIMESTAMP)
), fact AS (
  SELECT * FROM (
    SELECT entity_id, snapshot_time AS fact_time, country, source_a, purpose_a, source_b, purpose_b, funnel,
           row_number() OVER (PARTITION BY entity_id ORDER BY snapshot_time DESC, loaded_at DESC) AS rn
    FROM hist) WHERE rn = 1
), fc AS (
  SELECT DISTINCT model, entity_id, horizon, y_pred FROM forecasts
)
SELECT fc.model, fc.entity_id, fc.horizon, fc.y_pred, f.fact_time, f.country, f.source_a, f.purpose_a,
       f.source_b, f.purpose_b, f.funnel
FROM fc LEFT JOIN fact f USING (entity_id)
