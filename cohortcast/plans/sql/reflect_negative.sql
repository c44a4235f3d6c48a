-- Forecasts below -0.6 multiplied by -0.001; repeats and nulls kept.
SELECT model, entity_id, horizon, CASE WHEN y_pred < -0.6 THEN y_pred * -0.001 ELSE y_pred END AS y_pred
FROM forecasts
