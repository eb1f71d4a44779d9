"""Physical plans keep the properties the jobs rely on at scale."""

from __future__ import annotations

import pytest

from calyx.plans import clusters, features, labels, profiles, readings, timeline


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def folder(data_root):
    return f"{data_root}/sf0.001"


def test_dedup_limits_before_the_shuffle(spark, folder):
    plan = plan_of(readings.reading_row_count(spark, folder)) + plan_of(
        features.feature_vectors(spark, folder))
    assert "WindowGroupLimit" in plan and "Partial" in plan


@pytest.mark.parametrize("job", [
    features.minmax_scaled_readings, features.standardised_readings, features.minmax_scaled_by_site,
    features.centred_zscores_by_taxon, features.zscore_outliers, features.feature_zscore_drift_by_month,
    features.instrument_drift_by_month])
def test_scaling_reads_the_deliveries_once(spark, folder, job):
    """The fit and the scaled rows share one written table of valid readings."""
    assert "specimen_readings" not in plan_of(job(spark, folder))


@pytest.mark.parametrize("job", [readings.reading_row_count, readings.revision_changes])
def test_one_shuffle_by_reading(spark, folder, job):
    assert plan_of(job(spark, folder)).count("Exchange hashpartitioning") == 1


def test_preview_finds_its_readings_before_reading_them_whole(spark, folder):
    plan = plan_of(readings.reading_preview(spark, folder))
    assert "LeftSemi, BuildRight" in plan and "TakeOrderedAndProject" in plan


def test_top_k_per_taxon_limits_before_the_shuffle(spark, folder):
    plan = plan_of(timeline.largest_petals_per_taxon(spark, folder))
    assert plan.count("WindowGroupLimit") >= 2 and "Partial" in plan


@pytest.mark.parametrize("job", [
    profiles.feature_correlation, profiles.profile_by_site, features.minmax_scaled_by_site,
    clusters.nearest_centre_assignment, clusters.cluster_sizes_by_model, timeline.rolling_site_means,
    readings.revision_changes])
def test_no_python_in_the_plan(spark, folder, job):
    plan = plan_of(job(spark, folder))
    assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan


@pytest.mark.parametrize("job", [clusters.model_inertia_comparison, clusters.cluster_sizes_by_model])
def test_each_distance_to_a_saved_centre_is_computed_once(spark, folder, job):
    """Distances repeated in a filter or generator make methods too long for the JVM to compile."""
    with_distances = [line for line in plan_of(job(spark, folder)).splitlines() if "array_min" in line]
    assert len(with_distances) == 1 and "Project" in with_distances[0]


def test_label_cleaning_runs_on_distinct_labels_only(spark, folder):
    # The cleaned map is written first; the job itself joins that small table.
    plan = plan_of(labels.canonical_label_counts(spark, folder))
    assert "ArrowEvalPython" not in plan
    assert "BroadcastHashJoin" in plan


def test_scan_reads_only_needed_columns(spark, folder):
    plan = plan_of(profiles.feature_correlation(spark, folder))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "note" not in scan and "instrument" not in scan and "label" not in scan


def test_assignment_needs_no_join(spark, folder):
    plan = plan_of(clusters.nearest_centre_assignment(spark, folder))
    assert "Join" not in plan


def test_site_statistics_are_broadcast(spark, folder):
    plan = plan_of(features.minmax_scaled_by_site(spark, folder))
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_previous_rows_are_shuffled_once(spark, folder):
    """The rows go through one range shuffle, are written, and only one row per partition is shuffled after that."""
    plan = plan_of(timeline.reading_gap_per_specimen(spark, folder))
    assert "rangepartitioning" not in plan and "previous-rows" in plan
    assert "hashpartitioning(specimen_id" not in plan and "BroadcastHashJoin" in plan
