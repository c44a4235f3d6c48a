WITH panel AS (
  SELECT DISTINCT entity_id FROM snapshots
  WHERE snapshot_time IN (SELECT CAST(snapshot_date AS TIMESTAMP) FROM calendar WHERE role = 'history')
), made AS (
  SELECT DISTINCT f.model, f.horizon, f.entity_id, p.entity_id IS NOT NULL AS known
  FROM forecasts f LEFT JOIN panel p USING (entity_id) WHERE f.y_pred IS NOT NULL
), asked AS (
  SELECT model, step AS horizon
  FROM (SELECT DISTINCT model FROM forecasts) CROSS JOIN (SELECT step FROM calendar WHERE role = 'outcome')
), size AS (SELECT count(*) AS n FROM panel)
SELECT a.model, a.horizon, any_value(size.n) AS panel_entities, count(*) FILTER (m.known) AS forecast_entities,
       count(*) FILTER (m.known) / nullif(any_value(size.n), 0) AS coverage,
       count(*) FILTER (NOT m.known) AS without_history
FROM asked a CROSS JOIN size LEFT JOIN made m ON m.model = a.model AND m.horizon = a.horizon
GROUP BY a.model, a.horizon
