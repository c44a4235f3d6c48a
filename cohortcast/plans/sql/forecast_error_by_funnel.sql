-- Error of the history-mean forecast per horizon and last funnel state.
WITH hist AS (
  SELECT s.* FROM snapshots s
  JOIN calendar c ON c.role = 'history' AND s.snapshot_time = CAST(c.snapshot_date AS TIMESTAMP)
), per AS (
  SELECT entity_id, avg(value) AS y_pred FROM hist GROUP BY 1
), last AS (
  SELECT entity_id, funnel FROM (
    SELECT entity_id, funnel,
           row_number() OVER (PARTITION BY entity_id ORDER BY snapshot_time DESC, loaded_at DESC) AS rn
    FROM hist) WHERE rn = 1
), orow AS (
  SELECT o.entity_id, c.step AS horizon, o.value
  FROM outcomes o
  JOIN calendar c ON c.role = 'outcome' AND o.snapshot_time = CAST(c.snapshot_date AS TIMESTAMP)
  WHERE o.entity_id IS NOT NULL
), lab AS (
  SELECT entity_id, horizon, coalesce(sum(value), 0.0) AS y_true FROM orow GROUP BY 1, 2
), pred AS (
  SELECT p.entity_id, h.horizon, coalesce(l.funnel, 'UNKNOWN') AS funnel, p.y_pred,
         coalesce(lab.y_true, 0.0) AS y_true
  FROM per p
  JOIN last l USING (entity_id)
  CROSS JOIN (SELECT CAST(range AS INTEGER) AS horizon FROM range(1, 13)) h
  LEFT JOIN lab ON lab.entity_id = p.entity_id AND lab.horizon = h.horizon
  WHERE p.y_pred IS NOT NULL AND p.entity_id IN (SELECT entity_id FROM orow)
)
SELECT horizon, funnel, count(*) AS n_rows, sum(y_true) AS label_sum, sum(y_pred) AS pred_sum,
       abs(sum(y_pred - y_true)) / nullif(sum(y_true), 0) AS total_error_percentage,
       sum(abs(y_pred - y_true)) AS total_abs_error,
       sqrt(avg((y_pred - y_true) * (y_pred - y_true))) AS rmse,
       avg(abs(y_pred - y_true)) AS avg_abs_error,
       abs(sum(y_pred - y_true)) / nullif(sum(y_true), 0) AS mape,
       sqrt(avg((y_pred - y_true) * (y_pred - y_true))) / nullif(avg(y_true), 0) AS normalized_rmse,
       avg(abs(y_pred - y_true)) / nullif(avg(y_true), 0) AS normalized_mae
FROM pred GROUP BY horizon, funnel
