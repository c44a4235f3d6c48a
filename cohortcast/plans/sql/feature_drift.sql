-- Population stability index of every model input: newest history date against the earlier ones.
WITH dates AS (
  SELECT CAST(snapshot_date AS TIMESTAMP) AS t, step = max(step) OVER () AS is_new FROM calendar WHERE role = 'history'
), rows AS (
  SELECT is_new, s.* EXCLUDE (entity_id, snapshot_time, loaded_at) FROM snapshots s JOIN dates ON snapshot_time = t
), sizes AS (
  SELECT count(*) FILTER (NOT is_new) AS n_old, count(*) FILTER (is_new) AS n_new FROM rows
), numeric_rows AS (
  SELECT * EXCLUDE (country, source_a, purpose_a, source_b, purpose_b, funnel) FROM rows
), label_rows AS (
  SELECT is_new, country, source_a, purpose_a, source_b, purpose_b, funnel FROM rows
), numbers AS (
  FROM numeric_rows UNPIVOT INCLUDE NULLS (value FOR feature IN (* EXCLUDE (is_new)))
), labels AS (
  FROM label_rows UNPIVOT INCLUDE NULLS (value FOR feature IN (* EXCLUDE (is_new)))
), ranked AS (
  SELECT feature, value, row_number() OVER (PARTITION BY feature ORDER BY value) AS r, count(*) OVER (PARTITION BY feature) AS n
  FROM numbers WHERE NOT is_new AND value IS NOT NULL
), edges AS (
  SELECT feature, list(DISTINCT value) AS e FROM ranked, range(1, 10) k(k) WHERE r = (k * n + 9) // 10 GROUP BY feature
), binned AS (
  SELECT is_new, numbers.feature, CASE WHEN value IS NOT NULL THEN CAST(len(list_filter(coalesce(e, []), lambda x: x < value)) AS VARCHAR) END AS bin
  FROM numbers LEFT JOIN edges USING (feature)
  UNION ALL SELECT is_new, feature, value FROM labels
), bins AS (
  SELECT feature, bin, count(*) FILTER (NOT is_new) AS o, count(*) FILTER (is_new) AS w, count(*) OVER (PARTITION BY feature) AS bins
  FROM binned GROUP BY feature, bin
), shares AS (
  SELECT *, (o + 0.5) / (n_old + 0.5 * bins) AS p, (w + 0.5) / (n_new + 0.5 * bins) AS q FROM bins, sizes
)
SELECT feature, any_value(bins) AS bins, coalesce(sum(o) FILTER (bin IS NULL), 0) / any_value(n_old) AS null_baseline,
       coalesce(sum(w) FILTER (bin IS NULL), 0) / any_value(n_new) AS null_new, sum((q - p) * ln(q / p)) AS psi
FROM shares GROUP BY feature
