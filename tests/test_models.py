"""Tests for model accuracy on held-out data and for test label leakage."""

from functools import partial

import numpy as np
import pytest

from tests.support import (
    SCHEMAS,
    assert_same_rows,
    at,
    parallel_map,
    make_image,
    read_records,
    rows,
    make_scan,
    write_tables,
)
from vulnscope import Store, read_warehouse
from vulnscope.models import queries, training
from vulnscope.models.features import with_listing_terms
from vulnscope.schemas import SEVERITY_COUNTERS


def split_train_test(df):
    pdf = df.toArrow().to_pandas()
    return pdf[pdf.split == "train"], pdf[pdf.split == "test"]


@pytest.mark.parametrize(
    ("query", "least_auc"),
    [(queries.predict_critical_exposure, 0.65), (queries.predict_scan_failure, 0.68)],
)
def test_classifiers_meet_auc_threshold_on_test_set(
    spark, large_dir, tmp_path, query, least_auc
):
    _, test = split_train_test(query(spark, large_dir, str(tmp_path)))
    is_positive = test.label.astype(bool)
    score_diffs = np.subtract.outer(
        test.probability[is_positive].values, test.probability[~is_positive].values
    )
    auc = (np.sign(score_diffs).mean() + 1) / 2
    assert auc >= least_auc
    assert test.probability.mean() == pytest.approx(is_positive.mean(), abs=0.05)
    metrics = Store.open(spark, str(tmp_path)).read("quality").first()
    assert (metrics.test_rows, metrics.auc) == (len(test), pytest.approx(auc, abs=1e-3))


def test_finding_count_model_beats_mean_baseline(spark, large_dir):
    train, test = split_train_test(queries.expected_finding_count(spark, large_dir))
    actual = np.log1p(test.findings)
    error = np.linalg.norm(np.log1p(test.expected_findings) - actual)
    assert error <= 0.8 * np.linalg.norm(np.log1p(train.findings).mean() - actual)


def test_severity_model_beats_median_baseline(spark, large_dir):
    train, test = split_train_test(queries.infer_unrated_severity(spark, large_dir))
    mae = (test.predicted_rank - test.known_rank).abs().mean()
    assert mae <= 0.95 * (train.known_rank.median() - test.known_rank).abs().mean()


def test_clusters_are_compact_and_centroids_are_saved(spark, large_dir, tmp_path):
    assignments = rows(
        queries.cluster_severity_profiles(spark, large_dir, str(tmp_path))
    )
    scan_history = sorted(
        read_records(large_dir, "scan_metadata"), key=lambda row: row["scanned_at"]
    )
    latest_scans = {row["image_id"]: row for row in scan_history}
    scans_with_findings = [
        latest_scans[n]
        for n in sorted(latest_scans)
        if latest_scans[n]["total_vulnerabilities"]
    ]
    assert [row[:2] for row in assignments] == [
        (row["image_id"], row["scanned_at"]) for row in scans_with_findings
    ]

    count_columns = SEVERITY_COUNTERS.values()
    profiles = np.array(
        [
            [row[c] / row["total_vulnerabilities"] for c in count_columns]
            for row in scans_with_findings
        ]
    )
    cluster_ids, distances = (
        np.array(column) for column in list(zip(*assignments))[2:]
    )
    centroids = np.array(
        [profiles[cluster_ids == cluster_id].mean(axis=0) for cluster_id in range(6)]
    )
    centroid_distances = np.linalg.norm(profiles[:, None] - centroids, axis=2)
    assert np.allclose(
        distances, centroid_distances[np.arange(len(scans_with_findings)), cluster_ids]
    )
    assert (centroid_distances.argmin(axis=1) == cluster_ids).mean() >= 0.95
    assert (distances**2).sum() <= 0.55 * (
        (profiles - profiles.mean(axis=0)) ** 2
    ).sum()
    saved_centroids = np.array(rows(Store.open(spark, str(tmp_path)).read("centres")))
    assert np.allclose(
        saved_centroids,
        np.column_stack([range(6), np.bincount(cluster_ids), centroids]),
    )


@pytest.mark.parametrize("profiles", [1, 2, 5])
def test_assigns_one_cluster_per_profile_when_fewer_than_k(spark, tmp_path, profiles):
    scans = [make_scan(n, at(0), total=9, high_count=n % profiles) for n in range(10)]
    result_df = queries.cluster_severity_profiles(
        spark, write_tables(tmp_path, scan_metadata=scans)
    )
    cluster_ids, distances = zip(*rows(result_df, "cluster_id", "distance"))
    assert len(set(cluster_ids)) == profiles and np.allclose(distances, 0)


def flip_test_failures(tables):
    flipped_statuses = {"success": "scan_failed", "scan_failed": "success"}
    for row in tables["images"]:
        if row["image_id"] % 5 == 0:
            row["download_status"] = flipped_statuses.get(
                row["download_status"], row["download_status"]
            )


def drop_test_findings(tables):
    findings = tables["image_vulnerabilities"]
    findings[:] = [row for row in findings if row["image_id"] % 5]


def relabel_test_severities(tables):
    for row in tables["vulnerabilities"]:
        if row["vulnerability_id"] % 5 == 0:
            row["severity"] = "Negligible"


@pytest.mark.parametrize(
    ("query", "change", "least", "greatest"),
    [
        (queries.predict_scan_failure, flip_test_failures, 0, 1),
        (queries.predict_critical_exposure, drop_test_findings, 0, 1),
        (queries.expected_finding_count, drop_test_findings, 0, 10_000),
        (queries.infer_unrated_severity, relabel_test_severities, 1, 5),
        (queries.cluster_severity_profiles, lambda tables: None, 0, 2),
    ],
)
def test_predictions_are_independent_of_test_labels_and_row_order(
    spark, awkward_dir, empty_dir, tmp_path, query, change, least, greatest
):
    tables = {name: read_records(awkward_dir, name)[::-1] for name in SCHEMAS}
    change(tables)
    input_dirs = awkward_dir, write_tables(tmp_path, **tables), empty_dir
    original_df, modified_df, empty_df = parallel_map(
        spark, partial(query, spark), input_dirs
    )
    assert empty_df.isEmpty()
    key_col = original_df.columns[0]
    prediction_col = original_df.columns[-1]
    assert_same_rows(
        modified_df.select(key_col, prediction_col),
        original_df.select(key_col, prediction_col),
    )
    assert all(
        least <= value <= greatest for (value,) in rows(original_df, prediction_col)
    )


def test_model_without_labels_predicts_uniform_probability_and_reloads(spark, tmp_path):
    data_dir = write_tables(tmp_path / "tables", images=[make_image(1)])
    model_dir = str(tmp_path / "model")
    result_df = queries.predict_scan_failure(spark, data_dir, model_dir)
    assert rows(result_df) == [(1, "score", None, pytest.approx(0.5))]
    images_df = with_listing_terms(read_warehouse(spark, data_dir).images)
    scored_df = training.load_model(spark, model_dir).transform(images_df)
    assert scored_df.first().probability[1] == pytest.approx(0.5)
