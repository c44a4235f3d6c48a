WITH panel AS (
  SELECT s.entity_id, c.step, s.funnel, s.value
  FROM snapshots s JOIN calendar c ON c.role = 'history' AND s.snapshot_time = CAST(c.snapshot_date AS TIMESTAMP)
  WHERE s.entity_id <> '0000000000000000'
  QUALIFY s.loaded_at = max(s.loaded_at) OVER (PARTITION BY s.entity_id, s.snapshot_time)
), merged AS (
  SELECT entity_id, step, max(funnel) AS funnel, max(value) AS value FROM panel GROUP BY ALL
), rules AS (
  SELECT * FROM cohort_rules
  WHERE list_has_all(['NON_ACTIVE_USER', 'ACTIVE_USER', 'GROSS_NEW_USER', 'ACTIVE_SUBSCRIBER', 'PAST_SUBSCRIBER'],
                     list_concat(initial, converted))
), members AS (
  SELECT r.cohort, a.entity_id
  FROM merged a JOIN merged b ON a.entity_id = b.entity_id AND a.step = 1 AND b.step = 2
  JOIN rules r ON list_contains(r.initial, a.funnel) AND list_contains(r.converted, b.funnel)
), worth AS (
  SELECT entity_id, step AS period, value FROM merged
  UNION ALL
  SELECT o.entity_id, c.step + 11, sum(o.value)
  FROM outcomes o JOIN calendar c ON c.role = 'outcome' AND c.step > 1 AND o.snapshot_time = CAST(c.snapshot_date AS TIMESTAMP)
  GROUP BY ALL
), periods AS (
  SELECT CASE role WHEN 'history' THEN step ELSE step + 11 END AS period, snapshot_date
  FROM calendar WHERE role = 'history' OR step > 1
), sums AS (
  SELECT r.cohort, p.period, p.snapshot_date, count(m.entity_id) AS entities,
         count(*) FILTER (w.value > 0) AS paying, coalesce(sum(w.value), 0.0) AS value
  FROM rules r CROSS JOIN periods p LEFT JOIN members m ON m.cohort = r.cohort
  LEFT JOIN worth w ON w.entity_id = m.entity_id AND w.period = p.period
  GROUP BY ALL
)
SELECT *, sum(value) OVER so_far AS cumulative_value,
       CASE WHEN entities > 0 THEN sum(value) OVER so_far / entities END AS value_per_entity
FROM sums WINDOW so_far AS (PARTITION BY cohort ORDER BY period)
