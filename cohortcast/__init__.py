"""Customer lifetime value forecasting on entity snapshot panels, built on Spark.

The package turns monthly customer snapshots and later outcome bookings into
cohorts, fixed-length sequences, forecasts and forecast-error reports. Every
step takes and returns Spark DataFrames; the work runs on the cluster.

Subpackages:

* ``sources``    readers and writers (Parquet tables, splits, sequences, weights)
* ``functions``  column expressions (metrics, scaling, hash-based randomness)
* ``operators``  table-in, table-out operators (cohort, features, sequences,
  evaluation, scoring, training, importance, profiling)
* ``plans``      end-to-end jobs over a folder of tables, one per report
* ``streaming``  incremental label maintenance with Structured Streaming
"""

from cohortcast.spec import PanelSpec, FUNNEL_STATES

__all__ = ["PanelSpec", "FUNNEL_STATES"]
