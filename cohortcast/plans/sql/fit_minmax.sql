-- Training minimum and maximum of every numeric feature and label of the default cohort.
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
), train_num AS (
  SELECT value, trials, tenure, COLUMNS(lambda c: c LIKE '%\_l30' ESCAPE '\') FROM rows WHERE split = 'train'
), num AS (
  SELECT * FROM train_num UNPIVOT INCLUDE NULLS (v FOR feature IN (COLUMNS(*)))
), train_ent AS (
  SELECT DISTINCT entity_id FROM rows WHERE split = 'train'
), labs AS (
  SELECT 'label_' || strftime(c.snapshot_date, '%Y-%m-%d') AS feature, coalesce(lab.y, 0.0) AS v
  FROM train_ent t
  CROSS JOIN (SELECT step, snapshot_date FROM calendar WHERE role = 'outcome') c
  LEFT JOIN lab ON lab.entity_id = t.entity_id AND lab.horizon = c.step
), allv AS (
  SELECT feature, v FROM num UNION ALL SELECT feature, v FROM labs
  UNION ALL SELECT 'label_' || strftime(snapshot_date, '%Y-%m-%d'), NULL FROM calendar WHERE role = 'outcome'
)
SELECT feature, min(v) FILTER (WHERE NOT isnan(v)) AS min, max(v) FILTER (WHERE NOT isnan(v)) AS max
FROM allv GROUP BY feature
