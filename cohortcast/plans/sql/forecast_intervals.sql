-- Forecast ranges from the errors of the other half of the customers.
WITH labels AS (
  SELECT entity_id, step AS horizon, sum(CASE WHEN isnan(value) THEN 0 ELSE value END) AS y
  FROM outcomes JOIN calendar ON role = 'outcome' AND snapshot_time = snapshot_date::TIMESTAMP GROUP BY ALL
), latest AS (
  SELECT * FROM snapshots
  WHERE entity_id <> '0000000000000000' AND snapshot_time IN (SELECT snapshot_date::TIMESTAMP FROM calendar WHERE role = 'history')
  QUALIFY rank() OVER (PARTITION BY entity_id ORDER BY snapshot_time DESC, loaded_at DESC) = 1
), states AS (
  SELECT entity_id, max(funnel) AS funnel FROM latest GROUP BY ALL
), known AS (
  SELECT model, entity_id, horizon, coalesce(funnel, 'UNKNOWN') AS funnel, CASE WHEN md5('3:half:' || entity_id) < '8' THEN 0 ELSE 1 END AS half,
         y_pred, abs(coalesce(y, 0) - y_pred) AS error
  FROM (SELECT DISTINCT * FROM forecasts WHERE y_pred IS NOT NULL AND NOT isnan(y_pred))
  LEFT JOIN labels USING (entity_id, horizon) LEFT JOIN states USING (entity_id)
), radii AS (
  SELECT model, horizon, funnel, 1 - half AS half, error AS radius FROM known
  QUALIFY row_number() OVER (PARTITION BY model, horizon, funnel, half ORDER BY error)
        = (9 * (count(*) OVER (PARTITION BY model, horizon, funnel, half) + 1) + 9) // 10
)
SELECT model, entity_id, horizon, funnel, half, y_pred, radius, y_pred - radius AS lower, y_pred + radius AS upper
FROM known LEFT JOIN radii USING (model, horizon, funnel, half)
