-- Outcome rows on the calendar's outcome dates, all kept as they are.
SELECT o.entity_id, o.snapshot_time, o.value
FROM outcomes o
WHERE o.snapshot_time IN (SELECT CAST(snapshot_date AS TIMESTAMP) FROM calendar WHERE role = 'outcome')
