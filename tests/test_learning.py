"""Tests that the models outperform their baselines on held-out data without data leakage."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from fwdlake.functions.sampling import in_sample
from fwdlake.functions.times import timestamp_literal
from fwdlake.learning.behaviour import (
    FEATURE_COLUMNS,
    cluster_directives,
    extract_features,
)
from fwdlake.learning.silence import SilenceModel, train_and_validate
from fwdlake.learning.switch_forecast import forecast_switches
from fwdlake.plans.learning.queries import FORECAST_CUTOFF
from fwdlake.schemas import HANDLE_KEY
from fwdlake.sources.archive import Archive
from tests.builders import directive, observations, rows_of, table
from tests.support import sample_archive_path, run_reference_query


@pytest.fixture
def archive(spark):
    return Archive(spark, sample_archive_path("sf0.01"))


def scores(scored_df, *key_cols):
    return {row[:-1]: row[-1] for row in rows_of(scored_df, *key_cols, "score")}


def test_switch_forecast_beats_baselines_without_temporal_leakage(archive):
    scored_df, metrics = forecast_switches(archive.decisions(), FORECAST_CUTOFF)
    assert metrics.roc_area > metrics.baseline_roc_area
    assert metrics.squared_error < 0.7 * metrics.baseline_squared_error
    switch_times = run_reference_query("fdh_switches", archive.folder.path)[
        "switch_time"
    ].to_pylist()
    assert scored_df.agg(F.sum("past_switches")).first()[0] == sum(
        time < FORECAST_CUTOFF for time in switch_times
    )

    pre_cutoff_scored_df, _ = forecast_switches(
        archive.decisions().filter(
            F.col("capture_time") < timestamp_literal(FORECAST_CUTOFF)
        ),
        FORECAST_CUTOFF,
    )
    assert scores(pre_cutoff_scored_df, *HANDLE_KEY) == pytest.approx(
        scores(scored_df, *HANDLE_KEY), abs=1e-6
    )


def test_silence_model_beats_baseline_without_holdout_leakage(
    spark, archive, warehouse
):
    scored_df, metrics = train_and_validate(
        warehouse, archive.observations(), archive.directives(), "model"
    )
    assert metrics.squared_error < 0.9 * metrics.baseline_squared_error

    masked_reply_addr = F.when(~in_sample("pd_id", 20, 0), F.col("near_reply_addr"))
    masked_scored_df, _ = train_and_validate(
        warehouse,
        archive.observations().withColumn("near_reply_addr", masked_reply_addr),
        archive.directives(),
        "muted",
    )
    assert scores(masked_scored_df, "pd_id") == pytest.approx(
        scores(scored_df, "pd_id"), abs=1e-6
    )

    unseen_df = table(
        spark,
        "directives",
        [directive(1, "new", ttl=2), directive(2, "new", ttl=14, protocol=17)],
    )
    probabilities = dict(
        rows_of(
            SilenceModel.load(warehouse, "model").score(unseen_df), "pd_id", "score"
        )
    )
    assert 0 < probabilities[1] < probabilities[2] < 1


def test_features_count_only_usable_replies(spark):
    rows = [
        (1, 0, "10.0.0.1", far_addr)
        for far_addr in ("10.0.0.2", "::ffff:10.0.0.2", "10.0.0.3", "0.0.0.0")
    ] + [(2, 0, "::", None)]
    assert sorted(rows_of(extract_features(observations(spark, rows)))) == [
        (1, 1.0, 0.75, pytest.approx(1 / 3)),
        (2, 0.0, 0.0, 0.0),
    ]


def test_clusters_are_compact_and_directives_are_assigned_to_nearest_centroid(archive):
    rows = np.array(
        rows_of(
            cluster_directives(archive.observations()), *FEATURE_COLUMNS, "cluster_id"
        )
    )
    points = rows[:, :3]
    labels = rows[:, 3].astype(int)
    assert set(labels) == set(range(5))
    centroids = np.array([points[labels == label].mean(axis=0) for label in range(5)])
    assert (
        ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1) == labels
    ).mean() > 0.98
    assert ((points - centroids[labels]) ** 2).sum() < 0.3 * (
        (points - points.mean(axis=0)) ** 2
    ).sum()
