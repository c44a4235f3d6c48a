-- Error metrics per model, horizon and decile bin of the forecast (tied forecasts share a bin).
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
), edges AS (
  SELECT model, horizon,
         list_sort(list_distinct(quantile_cont(y_pred, [0.0, 0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9, 1.0]))) AS e
  FROM pred GROUP BY model, horizon
), binned AS (
  SELECT pred.*, edges.e,
         CAST(len(list_filter(e[2:len(e) - 1], lambda x: x < pred.y_pred)) AS INTEGER) AS bin
  FROM pred JOIN edges USING (model, horizon)
)
SELECT model, horizon, bin, e[bin + 1] AS lower, coalesce(e[bin + 2], e[bin + 1]) AS upper, count(*) AS n_rows, sum(y_true) AS label_sum, sum(y_pred) AS pred_sum,
       abs(sum(y_pred - y_true)) / nullif(sum(y_true), 0) AS total_error_percentage,
       sum(abs(y_pred - y_true)) AS total_abs_error,
       sqrt(avg((y_pred - y_true) * (y_pred - y_true))) AS rmse,
       avg(abs(y_pred - y_true)) AS avg_abs_error,
       abs(sum(y_pred - y_true)) / nullif(sum(y_true), 0) AS mape,
       sqrt(avg((y_pred - y_true) * (y_pred - y_true))) / nullif(avg(y_true), 0) AS normalized_rmse,
       avg(abs(y_pred - y_true)) / nullif(avg(y_true), 0) AS normalized_mae
FROM binned GROUP BY model, horizon, bin, e
