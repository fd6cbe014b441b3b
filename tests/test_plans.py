"""Plan checks: bounds reach the scan, columns are pruned, native jobs stay in the JVM."""

from tsscope.plans import series_jobs, stats_jobs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_bounds_and_columns_reach_the_scan(spark, sf0001):
    plan = _plan(series_jobs.daily_base_series(spark, sf0001))
    assert "GreaterThanOrEqual(ts,2024-01-01T00:00)" in plan
    assert "LessThan(ts,2024-07-01T00:00)" in plan
    assert "ReadSchema: struct<source_id:bigint,ts:timestamp_ntz,score_var1:double>" in plan


def test_native_jobs_have_no_python_stage(spark, sf0001):
    for job in (series_jobs.monthly_quantiles, stats_jobs.reading_outliers, stats_jobs.yearly_distance,
                stats_jobs.monthly_best_split, series_jobs.ratio_to_reference_source):
        plan = _plan(job(spark, sf0001))
        assert "Python" not in plan and "ArrowEval" not in plan, job.__name__


def test_python_kernels_run_after_bucketing(spark, sf0001):
    plan = _plan(stats_jobs.daily_stl_anomalies(spark, sf0001))
    python_at = plan.index("FlatMapGroupsInPandas")
    assert "HashAggregate" in plan[python_at:], "readings are reduced to daily buckets before the kernel"
