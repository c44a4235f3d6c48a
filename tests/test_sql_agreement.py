"""Every job with a SQL statement of its result matches DuckDB running that
statement over the same tables."""

from __future__ import annotations

from pathlib import Path

import pytest

import cohortcast
from cohortcast.plans import activity, cohorts, forecasts, panel, reports, sequence_sets

from tests.conftest import assert_same_rows, data_dir

SQL = Path(cohortcast.__file__).parent / "plans" / "sql"

# job, number of leading key columns used to order rows
JOBS = {
    "forecast_error_by_funnel": (reports.history_mean_error_by_funnel, 2),
    "regression_metrics": (reports.model_error_report, 1),
    "funnel_metrics": (reports.funnel_error_report, 3),
    "source_metrics": (reports.source_error_report, 4),
    "source_funnel_metrics": (reports.source_funnel_error_report, 5),
    "quantile_metrics": (reports.decile_error_report, 3),
    "horizon_totals": (reports.horizon_totals_report, 2),
    "horizon_errors": (reports.horizon_error_report, 2),
    "evaluation_report": (reports.full_evaluation_report, 5),
    "prediction_table": (reports.forecast_label_table, 2),
    "attach_facts": (reports.forecasts_with_facts, 3),
    "reflect_negative": (reports.reflected_forecasts, None),
    "clamp_predictions": (reports.clamped_forecasts, None),
    "snapshot_date_profile": (panel.date_quality_profile, 1),
    "funnel_transitions": (panel.funnel_transition_counts, 3),
    "complete_entities": (panel.complete_history_entities, 1),
    "sample_entities": (panel.sampled_complete_entities, 1),
    "split_entities": (panel.split_sampled_entities, 1),
    "read_outcomes": (panel.outcome_rows_on_dates, None),
    "assemble_sequences": (panel.raw_sequences, 1),
    "pad_numeric": (panel.zero_padded_numerics, 1),
    "pad_new_users": (panel.new_user_padded_categories, 1),
    "pad_lapsed_users": (panel.lapsed_user_padded_categories, 1),
    "entity_counts": (cohorts.cohort_split_counts, 1),
    "fit_index": (cohorts.category_vocabulary, 2),
    "fit_minmax": (cohorts.feature_ranges, 1),
    "prepare_all_cohorts": (cohorts.all_cohort_counts, 1),
    "sequence_audit": (sequence_sets.sequence_outcome_counts, 3),
    "write_splits": (cohorts.saved_split_counts, 2),
    "rank_customer_value": (forecasts.customer_value_ranking, 2),
    "find_outdated_forecasts": (forecasts.outdated_forecasts, 2),
    "forecast_intervals": (forecasts.forecast_ranges, 3),
    "build_activity_panel": (activity.activity_panel, 2),
    "split_label_balance": (cohorts.split_label_balance, 2),
    "dataset_loss": (cohorts.scaled_forecast_loss, 1),
    "inverse_scale": (cohorts.unscaled_labels, 3),
    "drop_short_lapsed": (sequence_sets.kept_short_histories, 1),
    "curate_snapshots": (panel.curated_snapshots, 2),
    "cohort_value_curves": (panel.cohort_value_curves, 2),
    "feature_drift": (panel.newest_date_drift, 1),
    "forecast_coverage": (reports.forecast_coverage, 2),
}


@pytest.mark.parametrize("sf", ["0.01"])
@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_sql(spark, duck, name, sf):
    path = SQL / f"{name}.sql"
    if not path.exists():
        pytest.skip("no statement for this job")
    job, nkey = JOBS[name]
    got = job(spark, data_dir(sf)).collect()
    want = duck(sf).sql(path.read_text()).fetchall()
    assert_same_rows(got, want, key=list(range(nkey)) if nkey else None)
