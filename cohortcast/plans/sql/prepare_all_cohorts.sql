-- Entities per split of every valid cohort rule; rules naming unknown states are invalid.
WITH hist AS (
  SELECT s.*, c.step FROM snapshots s
  JOIN calendar c ON c.role = 'history' AND s.snapshot_time = CAST(c.snapshot_date AS TIMESTAMP)
), lab AS (
  SELECT o.entity_id, c.step AS horizon, c.snapshot_date, coalesce(sum(o.value), 0.0) AS y
  FROM outcomes o
  JOIN calendar c ON c.role = 'outcome' AND o.snapshot_time = CAST(c.snapshot_date AS TIMESTAMP)
  WHERE o.entity_id IS NOT NULL
  GROUP BY 1, 2, 3
), rules AS (
  SELECT cohort, initial, converted,
         len(list_filter(list_concat(initial, converted), lambda s: s IS NULL OR s NOT IN
             ('NON_ACTIVE_USER', 'ACTIVE_USER', 'GROSS_NEW_USER', 'ACTIVE_SUBSCRIBER', 'PAST_SUBSCRIBER'))) = 0 AS valid
  FROM cohort_rules
), kept AS (
  SELECT r.cohort, h.entity_id, h.snapshot_time
  FROM rules r JOIN hist h
    ON r.valid AND (h.step >= 3 OR (h.step = 1 AND list_contains(r.initial, h.funnel))
                    OR (h.step = 2 AND list_contains(r.converted, h.funnel)))
), comp AS (
  SELECT cohort, entity_id FROM kept WHERE entity_id IN (SELECT entity_id FROM lab)
  GROUP BY cohort, entity_id HAVING count(*) = 12 AND count(DISTINCT snapshot_time) = 12
), samp AS (
  SELECT cohort, entity_id,
         row_number() OVER (PARTITION BY cohort ORDER BY md5('3:sample:' || entity_id), entity_id) AS rank
  FROM comp QUALIFY rank <= 120000
), spl AS (
  SELECT cohort, entity_id,
         row_number() OVER (PARTITION BY cohort ORDER BY md5('3:split:' || entity_id), entity_id) - 1 AS pos,
         count(*) OVER (PARTITION BY cohort) AS n
  FROM samp
), counts AS (
  SELECT cohort,
         count(*) FILTER (WHERE pos < floor(n * 7 / 10)) AS train,
         count(*) FILTER (WHERE pos >= floor(n * 7 / 10) AND pos < floor(n * 8 / 10)) AS validation,
         count(*) FILTER (WHERE pos >= floor(n * 8 / 10)) AS test
  FROM spl GROUP BY cohort
)
SELECT r.cohort, CASE WHEN r.valid THEN 'ok' ELSE 'invalid' END AS status,
       CASE WHEN r.valid THEN coalesce(c.train + c.validation + c.test, 0) END AS entities,
       CASE WHEN r.valid THEN coalesce(c.train, 0) END AS train,
       CASE WHEN r.valid THEN coalesce(c.validation, 0) END AS validation,
       CASE WHEN r.valid THEN coalesce(c.test, 0) END AS test
FROM rules r LEFT JOIN counts c USING (cohort)
