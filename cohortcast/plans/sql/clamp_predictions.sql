-- Reflected forecasts with negative values set to zero; nulls kept.
WITH r AS (
  SELECT model, entity_id, horizon, CASE WHEN y_pred < -0.6 THEN y_pred * -0.001 ELSE y_pred END AS y_pred
  FROM forecasts
)
SELECT model, entity_id, horizon, CASE WHEN y_pred < 0 THEN 0.0 ELSE y_pred END AS y_pred FROM r
