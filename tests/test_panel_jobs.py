"""Panel-level jobs: sketch accuracy, draw statistics and the rows with
nulls, repeats and repeated keys."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from cohortcast.operators import perturb
from cohortcast.plans import panel, reports, cohorts, sequence_sets

from tests.conftest import data_dir


def test_distinct_estimate_within_two_percent(spark):
    root = data_dir("0.1")
    est = {r[0]: r[1] for r in panel.distinct_entities_estimate(spark, root).collect()}
    p = panel.Panel.open(spark, root)
    exact = {r[0]: r[1] for r in p.history().groupBy(F.to_date("snapshot_time")).agg(
        F.count_distinct("entity_id")).collect()}
    assert est.keys() == exact.keys()
    for d, n in exact.items():
        assert (est[d] == n) if n < 100 else abs(est[d] - n) <= 0.02 * n


def test_numeric_draws_have_the_stated_moments(spark):
    seq = spark.range(4000).select(F.format_string("%016x", "id").alias("entity_id"),
                                   F.array(F.array(F.lit(1.0), F.lit(2.0)), F.array(F.lit(3.0), F.lit(4.0))).alias("numerics"))
    out = perturb.perturb_numeric(seq, 1, "trials", seed=7)
    vals = out.select(F.col("numerics")[0][1].alias("a"), F.col("numerics")[1][1].alias("b"),
                      F.col("numerics")[0][0].alias("c"))
    st = vals.agg(F.avg("a"), F.stddev("a"), F.max(F.abs(F.col("a") - F.col("b"))), F.min("c"), F.max("c")).collect()[0]
    assert abs(st[0] - 0.5) < 0.01 and abs(st[1] - 0.1) < 0.01 and st[2] == 0.0 and st[3] == st[4] == 1.0
    again = perturb.perturb_numeric(seq.repartition(5), 1, "trials", seed=7)
    assert sorted(again.collect()) == sorted(out.collect())


def test_category_draws_are_uniform(spark):
    k = 4
    seq = spark.range(3000).select(F.format_string("%016x", "id").alias("entity_id"),
                                   F.array(F.array(F.lit(9), F.lit(9)), F.array(F.lit(9), F.lit(9))).alias("codes"))
    out = perturb.perturb_categorical(seq, 0, "country", F.lit(k), seed=1)
    shares = {r[0]: r[1] / 3000 for r in out.groupBy(F.col("codes")[0][0]).count().collect()}
    assert set(shares) == set(range(k + 1))
    assert all(abs(s - 1 / (k + 1)) <= 0.03 for s in shares.values())


ODD = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
ODD_JOBS = [reports.history_mean_error_by_funnel, reports.full_evaluation_report, reports.decile_error_report,
            reports.forecast_label_table, panel.date_quality_profile, panel.funnel_transition_counts,
            panel.split_sampled_entities, panel.lapsed_user_padded_categories, cohorts.all_cohort_counts,
            cohorts.feature_ranges, sequence_sets.sequence_outcome_counts]


@pytest.mark.parametrize("job", ODD_JOBS, ids=lambda j: j.__name__)
def test_jobs_run_on_odd_rows(spark, job):
    job(spark, ODD).collect()


def test_small_distinct_counts_are_exact(spark):
    from pyspark.sql import functions as F

    from cohortcast.operators.profile import approx_distinct_entities
    from cohortcast.spec import PanelSpec

    rows = spark.range(300 * 95 * 2).select(
        F.expr("timestampadd(DAY, id % 300, TIMESTAMP'2020-01-01')").alias("snapshot_time"),
        F.concat(F.lit("e"), F.expr("id % (300 * 95)")).alias("entity_id"))
    counts = approx_distinct_entities(rows, PanelSpec(numerics=("value",))).collect()
    assert len(counts) == 300 and {r["entities"] for r in counts} == {95}
