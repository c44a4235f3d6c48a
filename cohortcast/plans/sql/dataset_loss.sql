-- Mean squared error per model in training-scaled label units, unclamped.
WITH hist AS (
  SELECT s.*, c.step FROM snapshots s
  JOIN calendar c ON c.role = 'history' AND s.snapshot_time = CAST(c.snapshot_date AS TIMESTAMP)
), lab AS (
  SELECT o.entity_id, c.step AS horizon, c.snapshot_date, coalesce(sum(o.value), 0.0) AS y
  FROM outcomes o
  JOIN calendar c ON c.role = 'outcome' AND o.snapshot_time = CAST(c.snapshot_date AS TIMESTAMP)
  WHERE o.entity_id IS NOT NULL
  GROUP BY 1, 2, 3
), kept AS (
  SELECT * FROM hist
  WHERE step >= 3 OR (step = 1 AND funnel IN ('GROSS_NEW_USER')) OR (step = 2 AND funnel IN ('ACTIVE_SUBSCRIBER'))
), comp AS (
  SELECT entity_id FROM kept WHERE entity_id IN (SELECT entity_id FROM lab)
  GROUP BY entity_id HAVING count(*) = 12 AND count(DISTINCT snapshot_time) = 12
), samp AS (
  SELECT entity_id, row_number() OVER (ORDER BY md5('3:sample:' || entity_id), entity_id) AS rank FROM comp
), spl AS (
  SELECT entity_id, row_number() OVER (ORDER BY md5('3:split:' || entity_id), entity_id) - 1 AS pos,
         count(*) OVER () AS n
  FROM samp
), split AS (
  SELECT entity_id, CASE WHEN pos < floor(n * 7 / 10) THEN 'train'
                         WHEN pos < floor(n * 8 / 10) THEN 'validation' ELSE 'test' END AS split
  FROM spl
), rows AS (
  SELECT kept.*, split.split FROM kept JOIN split USING (entity_id)
)
, train_ent AS (
  SELECT DISTINCT entity_id FROM rows WHERE split = 'train'
), lstat AS (
  SELECT c.step AS horizon, min(coalesce(lab.y, 0.0)) AS lo, max(coalesce(lab.y, 0.0)) AS hi
  FROM train_ent t
  CROSS JOIN (SELECT step FROM calendar WHERE role = 'outcome') c
  LEFT JOIN lab ON lab.entity_id = t.entity_id AND lab.horizon = c.step
  GROUP BY 1
), fc AS (
  SELECT DISTINCT model, entity_id, horizon, y_pred FROM forecasts WHERE y_pred IS NOT NULL
), pred AS (
  SELECT fc.model, fc.horizon, fc.y_pred, coalesce(lab.y, 0.0) AS y_true
  FROM fc LEFT JOIN lab ON lab.entity_id = fc.entity_id AND lab.horizon = fc.horizon
)
SELECT model, avg(power((y_pred - lo) / (hi - lo) - (y_true - lo) / (hi - lo), 2)) AS loss, count(*) AS n_rows
FROM pred JOIN lstat USING (horizon)
WHERE hi > lo
GROUP BY model
