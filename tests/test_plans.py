"""Physical-plan checks: the shapes that keep the jobs cheap at scale."""

from shelfcut.plans import jobs


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_latest_snapshot_limits_rows_before_the_shuffle(spark, small):
    text = plan_text(jobs.latest_snapshot(spark, small))
    assert "WindowGroupLimit" in text


def test_latest_snapshot_keeps_column_pruning(spark, small):
    text = plan_text(jobs.top_exposure_items(spark, small))
    scan = [line for line in text.splitlines() if "FileScan parquet" in line][0]
    assert "h_dow_fac" not in scan and "oh_breakage" not in scan


def test_scoring_uses_arrow_batches_not_row_udfs(spark, small):
    text = plan_text(jobs.score_ladders(spark, small))
    assert "MapInArrow" in text
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_rollup_is_one_expand(spark, small):
    text = plan_text(jobs.current_metrics(spark, small))
    assert text.count("Expand") == 1


def test_top_exposure_limits_each_chain_before_the_shuffle(spark, small):
    text = plan_text(jobs.top_exposure_items(spark, small))
    assert "WindowGroupLimit" in text


def test_changed_items_limits_rows_per_key_date_before_the_shuffle(spark, small):
    text = plan_text(jobs.changed_items(spark, small))
    assert "WindowGroupLimit" in text


def test_whatif_ladders_are_chosen_and_projected_where_they_were_scored(spark, small):
    """Items are dealt once; neither their ladders nor the weekly rows are shuffled again."""
    for job in (jobs.ladder_depths, jobs.scenario_partial_shift, jobs.season_totals, jobs.project_weeks, jobs.impute_scenarios):
        text = plan_text(job(spark, small))
        assert "Window" not in text and "Aggregate" not in text and "Join" not in text, job.__name__


def test_packed_columns_are_decoded_once_for_each_row(spark, small):
    lines = plan_text(jobs.item_week_factors(spark, small)).splitlines()
    assert [line.strip(" :+-*()0123456789").split()[0] for line in lines if "split(" in line] == ["Generate"]
