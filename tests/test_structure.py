"""Test lineage, near duplicates, upgrade plans and outliers with brute force and synthetic data."""

import random
from collections import defaultdict
from datetime import datetime

import pytest
from pyspark.sql.functions import count_distinct, spark_partition_id

from tests.support import (
    at,
    make_finding,
    make_image,
    on_all_data,
    make_package,
    read_records,
    rows,
    make_vulnerability,
    write_tables,
)
from vulnscope.analytics import queries as analytics
from vulnscope.functions.versions import version_sort_key, version_scheme
from vulnscope.similarity import bases
from vulnscope.similarity import queries as similarity


def group_packages_by_image(findings):
    image_packages = defaultdict(set)
    for row in findings:
        image_packages[row["image_id"]].add(row["package_id"])
    return {
        image_id: frozenset(packages) for image_id, packages in image_packages.items()
    }


@on_all_data
def test_near_duplicates_match_brute_force_jaccard(spark, data_dir):
    image_packages = group_packages_by_image(
        read_records(data_dir, "image_vulnerabilities")
    )

    def jaccard(left, right):
        return len(left & right) / len(left | right)

    package_sets = set(image_packages.values())
    with_neighbour = {
        a for a in package_sets if any(0.8 <= jaccard(a, b) < 1 for b in package_sets)
    }
    actual = rows(similarity.near_duplicate_images(spark, data_dir))
    expected = [n for n in image_packages if image_packages[n] in with_neighbour]
    assert [row[0] for row in actual] == sorted(expected)
    assert all(
        0.8 <= score == jaccard(image_packages[a], image_packages[b]) < 1
        for a, b, score in actual
    )


def test_lineage_traces_findings_across_generations(spark, tmp_path):
    image_packages = {
        1: [1, 2],
        2: [1, 2],
        3: [1, 2, 3],
        4: [1, 2, 3, 4],
        5: [2, 9],
        99: [1],
    }
    creation_times = {1: at(5), 2: at(1), 3: at(7), 4: None, 5: at(0)}
    data_dir = write_tables(
        tmp_path,
        images=[
            make_image(n, created_at=time, pull_count=n)
            for n, time in creation_times.items()
        ],
        vulnerabilities=[make_vulnerability(7, "Critical")],
        packages=[make_package(n) for n in (1, 2, 3, 4)],
        image_vulnerabilities=[
            make_finding(n, 7, pkg) for n in image_packages for pkg in image_packages[n]
        ],
    )
    lineage = similarity.base_image_lineage(spark, data_dir)
    assert set(rows(lineage, "image_id", "parent_image_id", "generation")) == {
        (1, None, 0),
        (2, None, 0),
        (3, 2, 1),
        (4, 3, 2),
        (5, None, 0),
    }
    columns = ("package_name", "origin_image_id", "origin_generation", "inherited")
    assert rows(lineage.where("image_id = 4"), *columns) == [
        ("lib1", 2, 0, True),
        ("lib2", 2, 0, True),
        ("lib3", 3, 1, True),
        ("lib4", 4, 2, False),
    ]
    assert rows(similarity.base_image_impact(spark, data_dir)) == [
        (2, 0, 2, 7, 4, 4, "team/app-2", None),
        (3, 1, 1, 4, 1, 1, "team/app-3", None),
    ]


def test_lineage_partition_count_scales_with_findings(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(bases, "_FINDINGS_PER_TASK", 100)
    findings = [
        make_finding(n, 7, pkg) for n in range(1000) for pkg in range(1 + n % 3)
    ]
    images = [make_image(n) for n in range(1000)]
    data_dir = write_tables(tmp_path, images=images, image_vulnerabilities=findings)
    partition_sizes = (
        similarity.base_image_lineage(spark, data_dir)
        .groupBy(spark_partition_id())
        .count()
    )
    counts = [count for _, count in partition_sizes.collect()]
    assert sum(counts) == len(findings) and max(counts) < 200


def test_parent_must_exist_by_last_push_of_child(spark, tmp_path):
    image_packages = {1: [1], 2: [1, 2], **dict.fromkeys(range(3, 8), [1, 2, 3])}
    images = [
        make_image(1, created_at=at(10)),
        make_image(2, created_at=at(20)),
        make_image(3, created_at=at(0), updated_at=at(20)),
        make_image(4, created_at=at(0), updated_at=at(19)),
        make_image(5, created_at=at(0), updated_at=at(9)),
        make_image(6, created_at=at(15)),
        make_image(7),
    ]
    findings = [
        make_finding(n, 7, pkg) for n in image_packages for pkg in image_packages[n]
    ]
    data_dir = write_tables(tmp_path, images=images, image_vulnerabilities=findings)
    lineage = similarity.base_image_lineage(spark, data_dir).where("package_id = 2")
    assert rows(
        lineage, "image_id", "parent_image_id", "generation", "origin_image_id"
    ) == [
        (2, 1, 1, 2),
        (3, 2, 2, 2),
        (4, 1, 1, 4),
        (5, None, 0, 5),
        (6, 1, 1, 6),
        (7, 2, 2, 2),
    ]


@on_all_data
def test_lineage_matches_brute_force_largest_subset_search(spark, data_dir):
    images = {row["image_id"]: row for row in read_records(data_dir, "images")}
    findings = read_records(data_dir, "image_vulnerabilities")
    findings = [row for row in findings if row["image_id"] in images]
    image_packages = group_packages_by_image(findings)
    columns = ("image_id", "package_id", "parent_image_id", "origin_image_id")
    lineage = rows(similarity.base_image_lineage(spark, data_dir), *columns)
    assert len(lineage) == len(findings)

    parents = {image_id: parent for image_id, _, parent, _ in lineage}
    creation_times = defaultdict(list)
    for image_id, packages in image_packages.items():
        creation_times[packages] += filter(None, [images[image_id]["created_at"]])
    for image_id, parent in parents.items():
        pushed_at = (
            images[image_id]["updated_at"]
            or images[image_id]["created_at"]
            or datetime.max
        )
        subsets = [
            other for other in creation_times if other < image_packages[image_id]
        ]
        candidates = [
            other
            for other in subsets
            if min(creation_times[other], default=pushed_at) <= pushed_at
        ]
        max_size = max(map(len, candidates), default=0)
        assert (
            parent is None or (images[parent]["created_at"] or pushed_at) <= pushed_at
        )
        parent_packages = image_packages.get(parent, frozenset())
        assert (
            parent_packages < image_packages[image_id]
            and len(parent_packages) == max_size
        )
    for image_id, package_id, _, origin in lineage:
        while package_id in image_packages.get(parents[image_id], ()):
            image_id = parents[image_id]
        assert origin == image_id


@on_all_data
def test_patch_plan_matches_greedy_set_cover(spark, data_dir):
    names = {
        row["package_id"]: row["package_name"]
        for row in read_records(data_dir, "packages")
    }
    critical_ids = {
        row["vulnerability_id"]
        for row in read_records(data_dir, "vulnerabilities")
        if (row["severity"] or "").lower() == "critical"
    }
    package_images = defaultdict(set)
    for row in read_records(data_dir, "image_vulnerabilities"):
        is_fixable_critical = (
            row["fix_state"] == "fixed" and row["vulnerability_id"] in critical_ids
        )
        if is_fixable_critical and row["package_id"] in names:
            package_images[names[row["package_id"]]].add(row["image_id"])
    affected, covered, expected = set().union(*package_images.values()), set(), []
    while covered != affected and len(expected) < 20:
        best = min(
            package_images,
            key=lambda name: (-len(package_images[name] - covered), name),
        )
        gain, covered = (
            len(package_images[best] - covered),
            covered | package_images[best],
        )
        coverage_percent = pytest.approx(100 * len(covered) / len(affected))
        expected.append((len(expected) + 1, best, gain, len(covered), coverage_percent))
    assert rows(analytics.greedy_patch_plan(spark, data_dir)) == expected


@pytest.mark.parametrize(
    "ascending",
    [
        [
            "0.9",
            "1.0~rc2",
            "1.0~rc10",
            "1.0",
            "1.0.1",
            "1.0.1a",
            "1.02",
            "1.10",
            "1." + "9" * 30,
        ],
        ["1.2.3-r1", "1.2.3-r10", "1.2.3.1-r0", "1.2.10-r0"],
        ["v1.9.0", "v1.10.0-beta.2", "v1.10.0-rc.1", "v1.10.0", "v2.0.0"],
        ["9.9-1", "1:3.11-9+u2", "1:3.11-10", "1:3.11-10+u2", "1:3.11.1-1", "2:0.1-1"],
    ],
)
def test_versions_with_same_scheme_sort_in_release_order(spark, ascending):
    versions = spark.createDataFrame(zip(reversed(ascending)), "version string")
    assert [
        row.version for row in versions.orderBy(version_sort_key("version")).collect()
    ] == ascending
    assert versions.select(count_distinct(version_scheme("version"))).first()[0] == 1


def test_upgrade_advice_matches_brute_force_search(spark, tmp_path):
    rng = random.Random(8)
    releases = [(name, minor) for name in ("a", "A", "") for minor in range(14)]
    advisories = {
        release: set(rng.sample(range(5), rng.randrange(4))) for release in releases
    }
    unobserved = set(rng.sample(releases, 6))
    observed = [release for release in releases if release not in unobserved]
    ids = dict(zip(releases, rng.sample(range(100), len(releases))))
    data_dir = write_tables(
        tmp_path,
        vulnerabilities=[make_vulnerability(n, "critical") for n in range(5)]
        + [make_vulnerability(9, None)],
        packages=[
            make_package(ids[release], release[0], f"1.{release[1]}")
            for release in releases
        ]
        + [make_package(500, "a", "v99.0")],
        image_vulnerabilities=[make_finding(1, 9, 500)]
        + [
            make_finding(n, v, ids[key])
            for key in observed
            for v in {9, *advisories[key]}
            for n in (1, 2)
        ],
    )
    expected = []
    for name, minor in observed:
        current_advisories = advisories[name, minor]
        upgrades = [
            m
            for n, m in observed
            if n == name and m > minor and not current_advisories & advisories[n, m]
        ]
        num_introduced = len(advisories[name, upgrades[0]]) if upgrades else None
        advice = (
            (
                f"1.{upgrades[0]}",
                num_introduced,
                2 * (len(current_advisories) - num_introduced),
            )
            if upgrades
            else (None,) * 3
        )
        clean_version = next(
            (f"1.{m}" for m in upgrades if not advisories[name, m]), None
        )
        if current_advisories:
            expected.append(
                (
                    name,
                    f"1.{minor}",
                    len(current_advisories),
                    2 * len(current_advisories),
                    2,
                    *advice,
                    clean_version,
                )
            )
    assert rows(analytics.package_upgrade_advice(spark, data_dir)) == sorted(expected)


def test_flags_only_injected_outliers(spark, tmp_path):
    rng = random.Random(9)
    core_packages = [range(20), range(100, 130)]
    image_packages = {
        n: [*core_packages[n % 2], *rng.sample(range(200, 240), 3)] for n in range(200)
    }
    image_packages[1000] = [*core_packages[0], *range(900, 912)]
    image_packages[1001] = [*core_packages[1][15:], 200]
    image_packages[1002] = [*core_packages[1][:15], 200]
    image_packages[1003] = []
    image_packages[1004] = range(2000, 2400)
    # Five images share a platform; only the last has extra packages.
    image_packages |= {n: range(500, 525 + 8 * (n == 1014)) for n in range(1010, 1015)}
    small_clean_images = [
        make_image(n, status="success", image_size=10**6) for n in range(3000, 3030)
    ]
    findings = [
        make_finding(n, pkg, pkg) for n in image_packages for pkg in image_packages[n]
    ]
    findings += [make_finding(0, 5000 + n, 1) for n in range(9)]
    data_dir = write_tables(
        tmp_path,
        images=[
            make_image(n, status="success", image_size=10**8) for n in image_packages
        ]
        + [
            *small_clean_images,
            make_image(4000, status="scan_failed", image_size=10**8),
        ],
        vulnerabilities=[make_vulnerability(5000 + n, "Critical") for n in range(9)],
        image_vulnerabilities=findings,
    )
    assert rows(
        similarity.unusual_images(spark, data_dir), "image_id", "reason", "observed"
    ) == [
        (0, "many_critical_findings", 9),
        (1000, "foreign_packages", 12),
        (1001, "missing_core_packages", 15),
        (1002, "missing_core_packages", 15),
        (1003, "few_findings_for_size", 0),
        (1004, "foreign_packages", 400),
        (1014, "foreign_packages", 8),
    ]


@on_all_data
def test_outlier_rate_is_low(spark, data_dir):
    flagged = rows(similarity.unusual_images(spark, data_dir), "image_id")
    with_findings = group_packages_by_image(
        read_records(data_dir, "image_vulnerabilities")
    )
    assert len(flagged) == len(set(flagged))
    assert sum(n in with_findings for (n,) in flagged) <= 0.05 * len(with_findings)
    status = {
        row["image_id"]: row["download_status"]
        for row in read_records(data_dir, "images")
    }
    assert all(status[n] == "success" for (n,) in flagged if n not in with_findings)
