-- Frequency-ordered code vocabulary of the six category columns on training rows.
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
), cats AS (
  UNPIVOT (SELECT country, source_a, purpose_a, source_b, purpose_b, funnel FROM rows WHERE split = 'train')
  ON COLUMNS(*) INTO NAME feature VALUE label
), counts AS (
  SELECT feature, label, count(*) AS n FROM cats GROUP BY 1, 2
)
SELECT feature, label, n,
       CAST(row_number() OVER (PARTITION BY feature ORDER BY n DESC, label ASC) - 1 AS INTEGER) AS code
FROM counts
