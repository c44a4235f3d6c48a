-- MSE, RMSE and MAE per model and horizon.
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
)
SELECT model, horizon, count(*) AS n_rows, avg((y_pred - y_true) * (y_pred - y_true)) AS mse,
       sqrt(avg((y_pred - y_true) * (y_pred - y_true))) AS rmse, avg(abs(y_pred - y_true)) AS mae
FROM pred GROUP BY model, horizon
