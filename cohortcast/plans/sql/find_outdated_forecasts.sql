-- Per model and customer: history dates that are new or have changed since the first scoring.
WITH scored AS (
  SELECT model, entity_id, min(scored_at) AS since FROM forecasts GROUP BY ALL
), versions AS (
  SELECT entity_id, snapshot_time, loaded_at, max(COLUMNS(* EXCLUDE (entity_id, snapshot_time, loaded_at))) AS 'max_\0'
  FROM snapshots
  WHERE entity_id <> '0000000000000000' AND snapshot_time IN (SELECT snapshot_date::TIMESTAMP FROM calendar WHERE role = 'history')
  GROUP BY entity_id, snapshot_time, loaded_at
), states AS (
  SELECT entity_id, snapshot_time, loaded_at, row(*COLUMNS('max_.*')) AS state FROM versions
), dates AS (
  SELECT model, entity_id, snapshot_time, arg_max(state, loaded_at) AS current,
         max(loaded_at) FILTER (loaded_at <= since) AS loaded, arg_max(state, loaded_at) FILTER (loaded_at <= since) AS known
  FROM states JOIN scored USING (entity_id) GROUP BY ALL
)
SELECT model, entity_id, count(loaded) AS known_dates, count(snapshot_time) AS current_dates,
       count(*) FILTER (snapshot_time IS NOT NULL AND loaded IS NULL) AS new_dates,
       count(*) FILTER (loaded IS NOT NULL AND known IS DISTINCT FROM current) AS changed_dates,
       new_dates + changed_dates > 0 AS rescore
FROM scored LEFT JOIN dates USING (model, entity_id) GROUP BY ALL
