-- Totals, funnel table and funnel-by-source tables per model and horizon.
WITH lab AS (
  SELECT o.entity_id, c.step AS horizon, coalesce(sum(o.value), 0.0) AS y_true
  FROM outcomes o
  JOIN calendar c ON c.role = 'outcome' AND o.snapshot_time = CAST(c.snapshot_date AS TIMESTAMP)
  WHERE o.entity_id IS NOT NULL
  GROUP BY 1, 2
), fc AS (
  SELECT DISTINCT model, entity_id, horizon, y_pred FROM forecasts WHERE y_pred IS NOT NULL
), pred AS (
  SELECT fc.*, coalesce(lab.y_true, 0.0) AS y_true
  FROM fc LEFT JOIN lab USING (entity_id, horizon)
), hist AS (
  SELECT s.* FROM snapshots s
  JOIN calendar c ON c.role = 'history' AND s.snapshot_time = CAST(c.snapshot_date AS TIMESTAMP)
), fact AS (
  SELECT * FROM (
    SELECT entity_id, snapshot_time AS fact_time, country, source_a, purpose_a, source_b, purpose_b, funnel,
           row_number() OVER (PARTITION BY entity_id ORDER BY snapshot_time DESC, loaded_at DESC) AS rn
    FROM hist) WHERE rn = 1
), seg AS (
  SELECT pred.*, coalesce(f.country, 'UNKNOWN') AS country, coalesce(f.source_a, 'UNKNOWN') AS source_a,
         coalesce(f.purpose_a, 'UNKNOWN') AS purpose_a, coalesce(f.source_b, 'UNKNOWN') AS source_b,
         coalesce(f.purpose_b, 'UNKNOWN') AS purpose_b, coalesce(f.funnel, 'UNKNOWN') AS funnel
  FROM pred LEFT JOIN fact f USING (entity_id)
), rep AS (
  SELECT model, horizon, 'total' AS report, NULL::VARCHAR AS funnel, NULL::VARCHAR AS source, y_true, y_pred FROM seg
  UNION ALL
  SELECT model, horizon, 'funnel', funnel, NULL::VARCHAR, y_true, y_pred FROM seg
  UNION ALL
  SELECT model, horizon, 'source_a', funnel, source_a, y_true, y_pred FROM seg
  UNION ALL
  SELECT model, horizon, 'source_b', funnel, source_b, y_true, y_pred FROM seg
)
SELECT model, horizon, report, funnel, source, count(*) AS n_rows, sum(y_true) AS label_sum, sum(y_pred) AS pred_sum,
       abs(sum(y_pred - y_true)) / nullif(sum(y_true), 0) AS total_error_percentage,
       sum(abs(y_pred - y_true)) AS total_abs_error,
       sqrt(avg((y_pred - y_true) * (y_pred - y_true))) AS rmse,
       avg(abs(y_pred - y_true)) AS avg_abs_error,
       abs(sum(y_pred - y_true)) / nullif(sum(y_true), 0) AS mape,
       sqrt(avg((y_pred - y_true) * (y_pred - y_true))) / nullif(avg(y_true), 0) AS normalized_rmse,
       avg(abs(y_pred - y_true)) / nullif(avg(y_true), 0) AS normalized_mae
FROM rep GROUP BY model, horizon, report, funnel, source
