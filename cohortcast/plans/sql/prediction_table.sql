-- One wide row per model and entity: forecast and label for each of 12 horizons.
WITH lab AS (
  SELECT o.entity_id, c.step AS horizon, coalesce(sum(o.value), 0.0) AS y_true
  FROM outcomes o
  JOIN calendar c ON c.role = 'outcome' AND o.snapshot_time = CAST(c.snapshot_date AS TIMESTAMP)
  WHERE o.entity_id IS NOT NULL
  GROUP BY 1, 2
), fc AS (
  SELECT DISTINCT model, entity_id, horizon, y_pred FROM forecasts
), me AS (
  SELECT DISTINCT model, entity_id FROM fc
)
SELECT me.model, me.entity_id,
       (SELECT max(y_pred) FROM fc WHERE fc.model = me.model AND fc.entity_id = me.entity_id AND fc.horizon = 1) AS pred_1,
       (SELECT max(y_pred) FROM fc WHERE fc.model = me.model AND fc.entity_id = me.entity_id AND fc.horizon = 2) AS pred_2,
       (SELECT max(y_pred) FROM fc WHERE fc.model = me.model AND fc.entity_id = me.entity_id AND fc.horizon = 3) AS pred_3,
       (SELECT max(y_pred) FROM fc WHERE fc.model = me.model AND fc.entity_id = me.entity_id AND fc.horizon = 4) AS pred_4,
       (SELECT max(y_pred) FROM fc WHERE fc.model = me.model AND fc.entity_id = me.entity_id AND fc.horizon = 5) AS pred_5,
       (SELECT max(y_pred) FROM fc WHERE fc.model = me.model AND fc.entity_id = me.entity_id AND fc.horizon = 6) AS pred_6,
       (SELECT max(y_pred) FROM fc WHERE fc.model = me.model AND fc.entity_id = me.entity_id AND fc.horizon = 7) AS pred_7,
       (SELECT max(y_pred) FROM fc WHERE fc.model = me.model AND fc.entity_id = me.entity_id AND fc.horizon = 8) AS pred_8,
       (SELECT max(y_pred) FROM fc WHERE fc.model = me.model AND fc.entity_id = me.entity_id AND fc.horizon = 9) AS pred_9,
       (SELECT max(y_pred) FROM fc WHERE fc.model = me.model AND fc.entity_id = me.entity_id AND fc.horizon = 10) AS pred_10,
       (SELECT max(y_pred) FROM fc WHERE fc.model = me.model AND fc.entity_id = me.entity_id AND fc.horizon = 11) AS pred_11,
       (SELECT max(y_pred) FROM fc WHERE fc.model = me.model AND fc.entity_id = me.entity_id AND fc.horizon = 12) AS pred_12,
       coalesce((SELECT y_true FROM lab WHERE lab.entity_id = me.entity_id AND lab.horizon = 1), 0.0) AS true_1,
       coalesce((SELECT y_true FROM lab WHERE lab.entity_id = me.entity_id AND lab.horizon = 2), 0.0) AS true_2,
       coalesce((SELECT y_true FROM lab WHERE lab.entity_id = me.entity_id AND lab.horizon = 3), 0.0) AS true_3,
       coalesce((SELECT y_true FROM lab WHERE lab.entity_id = me.entity_id AND lab.horizon = 4), 0.0) AS true_4,
       coalesce((SELECT y_true FROM lab WHERE lab.entity_id = me.entity_id AND lab.horizon = 5), 0.0) AS true_5,
       coalesce((SELECT y_true FROM lab WHERE lab.entity_id = me.entity_id AND lab.horizon = 6), 0.0) AS true_6,
       coalesce((SELECT y_true FROM lab WHERE lab.entity_id = me.entity_id AND lab.horizon = 7), 0.0) AS true_7,
       coalesce((SELECT y_true FROM lab WHERE lab.entity_id = me.entity_id AND lab.horizon = 8), 0.0) AS true_8,
       coalesce((SELECT y_true FROM lab WHERE lab.entity_id = me.entity_id AND lab.horizon = 9), 0.0) AS true_9,
       coalesce((SELECT y_true FROM lab WHERE lab.entity_id = me.entity_id AND lab.horizon = 10), 0.0) AS true_10,
       coalesce((SELECT y_true FROM lab WHERE lab.entity_id = me.entity_id AND lab.horizon = 11), 0.0) AS true_11,
       coalesce((SELECT y_true FROM lab WHERE lab.entity_id = me.entity_id AND lab.horizon = 12), 0.0) AS true_12
FROM me
