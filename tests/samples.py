"""A small synthetic audit dataset for testing edge cases.

Includes nulls, ties, visually similar and non-ASCII strings, IDs wider than 32 bits, orphaned
foreign keys, skew (one publisher and one image with a third of the rows), and DST-gap timestamps.
"""

import json
import random
from datetime import datetime, timedelta

from tests.support import (
    make_advisory_range,
    make_attempt,
    make_finding,
    make_image,
    make_listing,
    match,
    make_package,
    make_scan,
    make_vulnerability,
)

# The last two values sort differently by code point than by UTF-16 code unit.
TEXTS = ["", " ", "acme", "ACME", "acme ", "café", "café", "～", "\U0001f433"]
SEVERITIES = [
    "Critical",
    "critical",
    "High",
    "HIGH",
    "Medium",
    "Medium ",
    "Low",
    "Negligible",
]
SEVERITIES += ["Unknown", "Info", "", None]
FIX_STATES = ["fixed", "fixed", "Fixed", "not-fixed", "wont-fix", "", None]
STATUSES = ["success"] * 5 + ["pending"] * 3 + ["in_progress"] * 2
STATUSES += ["manifest_unknown", "download_failed", "scan_failed", "Pending"]
PULL_COUNTS = [None, -1, 0, 0, 1, 7, 7, 10, 99, 100, 12_345, 2**33]
PULL_ERRORS = [None, "", "manifest unknown", "MANIFEST UNKNOWN"]
PULL_ERRORS += [" wait\t 30 s\r\n", "no {name}: 404"]

# Deliberately malformed or empty scanner output.
INVALID_REPORTS = [
    None,
    "",
    "{}",
    "[]",
    "null",
    "false",
    '{"matches": [',
    "{'matches': []}",
    "[1]",
]
INVALID_REPORTS += [
    '{"matches": null}',
    '{"matches": []} done',
    '{"matches": [{"artifact": null}]}',
]

DST_GAP_TIMESTAMP = datetime(2024, 3, 10, 2, 30, 0, 1)


def generate_edge_case_tables(seed=7):
    """Generate all eight tables as lists of records, keyed by table name."""
    rng = random.Random(seed)
    image_names = TEXTS + [f"{rng.choice(TEXTS)}{n}/app{n % 9}" for n in range(110)]
    image_names += ["a/b/c", "/x", "y/"]
    images = [
        _random_image(rng, 2**32 - 60 + 3 * index, name)
        for index, name in enumerate(image_names)
    ]
    vulnerabilities = [
        make_vulnerability(
            n, SEVERITIES[n % len(SEVERITIES)], f"{TEXTS[n % len(TEXTS)]}V{n // 3}"
        )
        for n in range(-2, 28)
    ]
    packages = [make_package(n, TEXTS[n % len(TEXTS)], f"1.{n}") for n in range(24)]
    image_ids = [row["image_id"] for row in images] + [2**32 + 400, 2**32 + 401]
    catalog_names = rng.choices(
        image_names[::2] + [None, "new/one", "New/One", " new/one"], k=150
    )
    source_catalog = [
        make_listing(name, **_random_listing_values(rng)) for name in catalog_names
    ]
    attempted_names = (
        rng.choices(image_names + ["new/one", "nobody/knows"], k=140)
        + [image_names[20]] * 70
    )
    attempts = [
        _random_attempt(rng, name, n, vulnerabilities, packages)
        for n, name in enumerate(attempted_names)
    ]
    return {
        "source_catalog": source_catalog + source_catalog[:15],
        "scan_attempts": rng.sample(attempts, len(attempts)) + attempts[::9],
        "images": images,
        "vulnerabilities": vulnerabilities,
        "packages": packages,
        "image_vulnerabilities": [
            row for image_id in image_ids for row in _random_findings(rng, image_id)
        ],
        "scan_metadata": [
            row for image_id in image_ids for row in _random_scans(rng, image_id)
        ],
        "advisory_ranges": [
            _random_advisory_range(rng, vulnerabilities) for _ in range(150)
        ],
    }


def _random_advisory_range(rng, vulnerabilities):
    name = rng.choice(
        [row["vulnerability_name"] for row in vulnerabilities[:12]] + ["NEW"]
    )
    introduced, fixed = rng.choices(
        [None, "0", *[f"1.{n}" for n in range(0, 30, 3)]], k=2
    )
    return make_advisory_range(name, rng.choice([*TEXTS, "unknown"]), introduced, fixed)


def _random_timestamp(rng):
    offset = timedelta(days=rng.randrange(1200), seconds=rng.random() * 9e4)
    timestamp = datetime(2021, 1, 1) + offset
    return rng.choices([timestamp, DST_GAP_TIMESTAMP, None], [16, 2, 1])[0]


def _random_listing_values(rng):
    return {
        "publisher": rng.choice(TEXTS + [None] + ["acme"] * 4),
        "created_at": _random_timestamp(rng),
        "updated_at": rng.choice([_random_timestamp(rng), DST_GAP_TIMESTAMP]),
        "short_description": rng.choice(
            [None, "", "Tiny base", "two\nlines", "long " * 9_000]
        ),
        "pull_count": rng.choice(PULL_COUNTS),
    }


def _random_image(rng, image_id, name):
    row = make_image(
        image_id, name, rng.choice(STATUSES), **_random_listing_values(rng)
    )
    return {
        **row,
        "is_scanned": row["is_scanned"] != (rng.random() < 0.08),
        "image_size": rng.choice([None, 0, 5_000_000, 2**34]),
        "last_scanned": rng.choice(
            [None, _random_timestamp(rng), DST_GAP_TIMESTAMP + timedelta(hours=5)]
        ),
    }


def _random_findings(rng, image_id):
    base_package_ids = rng.choice(
        [[], [0, 1, 2, 3, 4], [0, 1, 2, 3, 4], [0, 1, 2, 3, 4, 5, 6], [7, 8]]
    )
    package_ids = sorted(
        {*base_package_ids, *rng.sample(range(9, 26), rng.choice([0, 0, 1, 3]))}
    )
    pairs = [
        (vuln_id, package_id)
        for package_id in package_ids
        for vuln_id in (package_id, package_id + 5)
    ]
    pairs = [pair for pair in pairs if rng.random() < 0.98]
    return [make_finding(image_id, *pair, rng.choice(FIX_STATES)) for pair in pairs]


def _random_scans(rng, image_id):
    for hours in rng.sample(range(-200, 30), rng.choice([0, 1, 1, 4])):
        counters = {
            f"{severity}_count": rng.randrange(3)
            for severity in ("critical", "high", "low")
        }
        total = sum(counters.values()) + rng.choice([0, 0, 2])
        yield make_scan(
            image_id, DST_GAP_TIMESTAMP + timedelta(hours=hours), total, **counters
        )


def _random_attempt(rng, name, index, vulnerabilities, packages):
    attempted_at = DST_GAP_TIMESTAMP + timedelta(minutes=10 * (index * 37 % 211 - 60))
    outcome_draw = rng.random()
    if outcome_draw < 0.25:
        error = rng.choice(PULL_ERRORS)
        stderr = error and error.format(name=name)
        return make_attempt(
            name, attempted_at, pull=rng.choice([1, -9]), stderr=stderr, scanner=None
        )
    if outcome_draw < 0.45:
        return make_attempt(name, attempted_at, rng.choice(INVALID_REPORTS))
    advisories = [row["vulnerability_name"] for row in vulnerabilities[:9]] + [
        "NEW",
        "new",
        None,
    ]
    versions = [(row["package_name"], row["package_version"]) for row in packages[:5]]
    versions += [("fresh", ""), ("", "2"), (None, "1"), ("acme", None)]
    matches = [
        match(
            rng.choice(advisories),
            rng.choice(SEVERITIES),
            *rng.choice(versions),
            fix_state,
        )
        for fix_state in rng.choices(FIX_STATES, k=rng.randrange(14))
    ]
    report = {
        "matches": matches,
        "source": {"target": {"imageSize": rng.choice([None, index])}},
    }
    report_json = json.dumps(
        report, indent=rng.choice([None, 1]), ensure_ascii=rng.random() < 0.5
    )
    return make_attempt(
        name,
        attempted_at,
        report_json,
        scanner=rng.choices([0, 1, None], [10, 1, 1])[0],
    )
