-- Customers by forecast value after the last snapshot, with past value, rank and running share.
WITH future AS (
  SELECT model, entity_id,
         round(sum(CASE WHEN horizon > 1 AND NOT isnan(coalesce(y_pred, 0)) THEN coalesce(y_pred, 0) ELSE 0 END), 4)::DECIMAL(28, 4) AS v
  FROM (SELECT DISTINCT * FROM forecasts) GROUP BY ALL
), latest AS (
  SELECT * FROM snapshots
  WHERE entity_id <> '0000000000000000' AND snapshot_time IN (SELECT snapshot_date::TIMESTAMP FROM calendar WHERE role = 'history')
  QUALIFY loaded_at = max(loaded_at) OVER (PARTITION BY entity_id, snapshot_time)
), past AS (
  SELECT entity_id, sum(CASE WHEN isnan(coalesce(v, 0)) THEN 0 ELSE coalesce(v, 0) END) AS v
  FROM (SELECT entity_id, snapshot_time, max(value) AS v FROM latest GROUP BY ALL) GROUP BY ALL
)
SELECT model, entity_id, coalesce(past.v, 0.0)::DOUBLE AS past_value, future.v::DOUBLE AS future_value,
       row_number() OVER best AS rank, sum(future.v) OVER best::DOUBLE / nullif(sum(future.v) OVER (PARTITION BY model), 0)::DOUBLE AS cumulative_share
FROM future LEFT JOIN past USING (entity_id)
WINDOW best AS (PARTITION BY model ORDER BY future.v DESC, entity_id ROWS UNBOUNDED PRECEDING)
