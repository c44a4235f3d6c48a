WITH panel AS (
  SELECT * FROM snapshots
  WHERE entity_id <> '0000000000000000'
    AND snapshot_time IN (SELECT CAST(snapshot_date AS TIMESTAMP) FROM calendar WHERE role = 'history')
), latest AS (
  SELECT * FROM panel
  QUALIFY loaded_at = max(loaded_at) OVER (PARTITION BY entity_id, snapshot_time)
), merged AS (
  SELECT entity_id, snapshot_time, max(COLUMNS(* EXCLUDE (entity_id, snapshot_time)))
  FROM latest GROUP BY entity_id, snapshot_time
), named AS (SELECT * FROM latest WHERE false UNION ALL SELECT * FROM merged)
SELECT entity_id, snapshot_time, loaded_at, value, trials, tenure,
       list_value(*COLUMNS('^(usage|visit_site|download)_')) AS counters,
       country, source_a, purpose_a, source_b, purpose_b, funnel
FROM named
