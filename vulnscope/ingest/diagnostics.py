"""Diagnostics that check a batch of scan attempts for failures and compare it with stored tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    lit,
    max_by,
    regexp_replace,
    replace,
    trim,
    when,
)

from vulnscope.functions.severity import is_fixable
from vulnscope.ingest.merge import get_latest_scan_times, filter_to_batch_images
from vulnscope.ingest.outcomes import (
    classify_with_reports,
    parse_valid_reports,
    is_manifest_unknown,
    pull_failed,
    filter_successful,
    parse_distinct_valid_reports,
)
from vulnscope.ingest.reports import flatten_matches
from vulnscope.operators.ordering import with_running_aggregates
from vulnscope.schemas import ATTEMPT_KEY, PACKAGE_KEY, SUCCESS
from vulnscope.session import materialize
from vulnscope.sources.warehouse import Warehouse


def pull_error_summary(attempts: DataFrame) -> DataFrame:
    """Summarize failed pulls by error message, with image names and numbers masked."""
    pattern = replace(coalesce("pull_stderr", lit("")), "image_name", lit("<image>"))
    pattern = regexp_replace(pattern, r"[0-9]+", "<n>")
    pattern = trim(regexp_replace(pattern, r"[ \t\r\n]+", " "))
    return (
        attempts.where(pull_failed())
        .select(
            *ATTEMPT_KEY,
            pattern.alias("error_pattern"),
            is_manifest_unknown().alias("no_manifest")
        )
        .distinct()
        .groupBy("error_pattern")
        .agg(
            count("*").alias("attempts"),
            count_distinct("image_name").alias("image_count"),
            F.min("attempted_at").alias("first_at"),
            F.max("attempted_at").alias("last_at"),
            count_if("no_manifest").alias("manifest_unknown_attempts"),
        )
    )


def attempt_retry_summary(outcomes: DataFrame) -> DataFrame:
    """Summarize attempts until first success and failure streaks for each image name.

    Streaks are keyed by a running success count, which avoids collecting all of an image's attempts
    in one task.
    """
    success_flags = materialize(
        outcomes.select(*ATTEMPT_KEY, (col("outcome") == SUCCESS).alias("good"))
    )
    streaks = (
        with_running_aggregates(
            success_flags,
            ["image_name"],
            ["attempted_at"],
            F.sum,
            run=col("good").cast("int"),
        )
        .groupBy("image_name", "run")
        .agg(count("*").alias("tries"), count_if(~col("good")).alias("bad"))
    )
    return streaks.groupBy("image_name").agg(
        F.sum("tries").alias("attempts"),
        F.max("run").alias("successes"),
        expr("if(max(run) > 0, sum(if(run = 0, bad, 0)) + 1, NULL)").alias(
            "tries_to_success"
        ),
        F.max("bad").alias("longest_bad_run"),
        max_by("bad", "run").alias("final_bad_run"),
    )


def severity_conflicts(attempts: DataFrame, vulnerabilities: DataFrame) -> DataFrame:
    """Find vulnerabilities whose stored severity conflicts with incoming matches.

    Each row includes the most common incoming severity.
    """
    severity_counts = (
        flatten_matches(
            parse_distinct_valid_reports(attempts, ["vulnerability_name", "severity"])
        )
        .where(col("severity").isNotNull())
        .groupBy("vulnerability_name", "severity")
        .agg(count("*").alias("votes"))
    )
    stored_severities = vulnerabilities.selectExpr(
        "vulnerability_name", "severity AS stored_severity"
    )
    return (
        severity_counts.join(stored_severities, "vulnerability_name")
        .groupBy("vulnerability_name", "stored_severity")
        .agg(
            F.sum("votes").alias("matches"),
            expr("sum(if(severity <=> stored_severity, 0, votes))").alias(
                "differing_matches"
            ),
            expr("min_by(severity, struct(-votes, severity))").alias(
                "commonest_severity"
            ),
        )
        .where("differing_matches > 0")
    )


def newly_fixable_findings(attempts: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Find (vulnerability, package version) pairs that became fixable after they were stored.

    Fix state is a property of the package version, so the latest match in any image applies to all
    images. `outdated_findings` counts the stored findings still marked as having no fix.
    """
    join_keys = ["vulnerability_id", "package_id"]
    fields = ["vulnerability_name", *PACKAGE_KEY]
    matches = flatten_matches(
        parse_valid_reports(attempts, [*fields, "fix_state"]), *ATTEMPT_KEY
    )
    fixes = (
        matches.where("fix_state != ''")
        .groupBy(*fields)
        .agg(
            F.max(when(is_fixable(), col("attempted_at"))).alias("confirmed_at"),
            F.max("attempted_at").alias("last_seen"),
        )
        .where("confirmed_at = last_seen")
        .join(warehouse.vulnerabilities, "vulnerability_name")
        .join(warehouse.packages, PACKAGE_KEY)
    )
    return (
        warehouse.findings.where(~is_fixable())
        .groupBy(*join_keys)
        .agg(count("*").alias("outdated_findings"))
        .join(fixes, join_keys)
        .select(*fields, "severity", "confirmed_at", "outdated_findings")
    )


def rescan_diff(attempts: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Compare each rescanned image's latest report with its stored findings."""
    fields = ["vulnerability_name", *PACKAGE_KEY, "fix_state"]
    rescans = materialize(
        filter_successful(classify_with_reports(attempts, warehouse.images, fields))
        .groupBy("image_id")
        .agg(
            F.max("attempted_at").alias("attempted_at"),
            max_by("matches", "attempted_at").alias("matches"),
        )
        .join(get_latest_scan_times(warehouse.scans), "image_id")
        .where("attempted_at > last_stored_scan")
    )
    key_cols = ["image_id", "vulnerability_name", *PACKAGE_KEY]
    reported_findings = flatten_matches(rescans, "image_id").dropna(subset=key_cols)
    stored_findings = (
        filter_to_batch_images(warehouse.findings, rescans)
        .join(warehouse.vulnerabilities, "vulnerability_id")
        .join(warehouse.packages, "package_id")
    )
    # A null flag means the finding is missing from that side of the comparison.
    comparison = (
        stored_findings.select(*key_cols, is_fixable().alias("was_fixable"))
        .unionByName(
            reported_findings.select(*key_cols, is_fixable().alias("fixable")), True
        )
        .groupBy(*key_cols)
        .agg(
            F.max("was_fixable").alias("was_fixable"), F.max("fixable").alias("fixable")
        )
    )
    counts = comparison.groupBy("image_id").agg(
        expr("count_if(was_fixable IS NULL) AS introduced"),
        expr("count_if(fixable IS NULL) AS resolved"),
        expr("count(was_fixable, fixable) AS persisting"),
        expr("count_if(fixable AND NOT was_fixable) AS newly_fixable"),
    )
    return (
        rescans.select("image_id", "attempted_at")
        .join(counts, "image_id", "left")
        .fillna(0)
    )
