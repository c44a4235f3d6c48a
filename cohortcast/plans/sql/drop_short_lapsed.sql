-- Entities kept by the short-history rule, with length and first state.
WITH hist AS (
  SELECT DISTINCT s.* FROM snapshots s
  JOIN calendar c ON c.role = 'history' AND s.snapshot_time = CAST(c.snapshot_date AS TIMESTAMP)
), lab AS (
  SELECT DISTINCT o.entity_id FROM outcomes o
  JOIN calendar c ON c.role = 'outcome' AND o.snapshot_time = CAST(c.snapshot_date AS TIMESTAMP)
  WHERE o.entity_id IS NOT NULL
), mem AS (
  SELECT DISTINCT entity_id FROM hist WHERE entity_id IN (SELECT entity_id FROM lab)
), samp AS (
  SELECT entity_id, row_number() OVER (ORDER BY md5('3:sample:' || entity_id), entity_id) AS rank FROM mem
), spl AS (
  SELECT entity_id, row_number() OVER (ORDER BY md5('3:split:' || entity_id), entity_id) - 1 AS pos,
         count(*) OVER () AS n
  FROM samp
), split AS (
  SELECT entity_id, CASE WHEN pos < floor(n * 7 / 10) THEN 'train'
                         WHEN pos < floor(n * 8 / 10) THEN 'validation' ELSE 'test' END AS split
  FROM spl
), ordered AS (
  SELECT h.entity_id, s.split, coalesce(h.funnel, 'UNKNOWN') AS funnel,
         row_number() OVER (PARTITION BY h.entity_id ORDER BY h.snapshot_time, h.loaded_at) AS fwd,
         row_number() OVER (PARTITION BY h.entity_id ORDER BY h.snapshot_time DESC, h.loaded_at DESC) AS bwd
  FROM hist h JOIN split s USING (entity_id)
), stats AS (
  SELECT entity_id, any_value(split) AS split, count(*) AS n,
         max(CASE WHEN fwd = 1 THEN funnel END) AS first_funnel, max(CASE WHEN bwd = 1 THEN funnel END) AS last_funnel
  FROM ordered GROUP BY entity_id
)
SELECT entity_id, split, n, first_funnel
FROM stats
WHERE NOT (split <> 'test' AND n < 12 AND n < 10 AND first_funnel <> 'GROSS_NEW_USER')
