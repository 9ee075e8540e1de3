"""Schemas, key columns and status values for the tables the library reads and writes."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# Values of images.download_status. The last four are also scan attempt outcomes.
PENDING = "pending"
IN_PROGRESS = "in_progress"
SUCCESS = "success"
MANIFEST_UNKNOWN = "manifest_unknown"
DOWNLOAD_FAILED = "download_failed"
SCAN_FAILED = "scan_failed"
FAILURE_STATUSES = (MANIFEST_UNKNOWN, DOWNLOAD_FAILED, SCAN_FAILED)

# Outcome and reject reasons for an attempt whose report cannot be ingested.
REJECTED = "rejected"
INVALID_JSON = "invalid_json"
BAD_STRUCTURE = "bad_structure"
UNKNOWN_IMAGE = "unknown_image"

# Scanner severity labels, most severe first, and their count columns in the scan history.
SEVERITIES = ("Critical", "High", "Medium", "Low", "Negligible", "Unknown")
SEVERITY_COUNTERS = {label: f"{label.lower()}_count" for label in SEVERITIES}

# The fix state of a finding for which a fixed package version exists.
FIXED = "fixed"


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


_LISTING_COLUMN_TYPES = {
    "publisher": StringType(),
    "created_at": TimestampNTZType(),
    "updated_at": TimestampNTZType(),
    "short_description": StringType(),
    "pull_count": LongType(),
}
LISTING_COLUMNS = tuple(_LISTING_COLUMN_TYPES)

SOURCE_CATALOG_SCHEMA = _build_schema(image_name=StringType(), **_LISTING_COLUMN_TYPES)

SCAN_ATTEMPTS_SCHEMA = _build_schema(
    image_name=StringType(),
    attempted_at=TimestampNTZType(),
    pull_exit_code=IntegerType(),
    pull_stderr=StringType(),
    scan_exit_code=IntegerType(),
    report_json=StringType(),
)

ADVISORY_RANGES_SCHEMA = _build_schema(
    vulnerability_name=StringType(),
    package_name=StringType(),
    introduced_version=StringType(),
    fixed_version=StringType(),
)

WAREHOUSE_SCHEMAS = {
    "images": _build_schema(
        image_id=LongType(),
        image_name=StringType(),
        **_LISTING_COLUMN_TYPES,
        image_size=LongType(),
        is_scanned=BooleanType(),
        last_scanned=TimestampNTZType(),
        download_status=StringType(),
    ),
    "vulnerabilities": _build_schema(
        vulnerability_id=LongType(),
        vulnerability_name=StringType(),
        severity=StringType(),
    ),
    "packages": _build_schema(
        package_id=LongType(),
        package_name=StringType(),
        package_version=StringType(),
    ),
    "image_vulnerabilities": _build_schema(
        image_id=LongType(),
        vulnerability_id=LongType(),
        package_id=LongType(),
        fix_state=StringType(),
    ),
    "scan_metadata": _build_schema(
        image_id=LongType(),
        scanned_at=TimestampNTZType(),
        total_vulnerabilities=LongType(),
        **{counter: LongType() for counter in SEVERITY_COUNTERS.values()},
    ),
}

# Rejected attempts are quarantined unmodified alongside the five warehouse tables. Attempts read
# from a file also record its path, because the file's contents may not be valid text.
QUARANTINE_TABLE = "quarantine"
_REJECTION_SCHEMA = _build_schema(reject_reason=StringType(), report_path=StringType())
STORED_TABLE_SCHEMAS = {
    **WAREHOUSE_SCHEMAS,
    QUARANTINE_TABLE: StructType([*SCAN_ATTEMPTS_SCHEMA, *_REJECTION_SCHEMA]),
}

WORK_LIST_SCHEMA = _build_schema(
    position=IntegerType(),
    image_id=LongType(),
    image_name=StringType(),
    pull_count=LongType(),
    claim_round=IntegerType(),
)

# Work lists stored in a database. They are looked up by `claim_key`, a hash of the claim ID.
CLAIMS_SCHEMA = _build_schema(
    claim_key=LongType(),
    position=IntegerType(),
    claim_id=StringType(),
    image_id=LongType(),
    image_name=StringType(),
    pull_count=LongType(),
)

REPORT_LEDGER_SCHEMA = _build_schema(
    report_path=StringType(),
    file_bytes=LongType(),
    modified_ns=LongType(),
    outcome=StringType(),
    reject_reason=StringType(),
    read_round=IntegerType(),
)

ID_SCHEMA = _build_schema(
    image_id=LongType(), vulnerability_id=LongType(), package_id=LongType()
)

# Key columns that identify an attempt, a package version, a finding and a stored scan.
ATTEMPT_KEY = ["image_name", "attempted_at"]
PACKAGE_KEY = ["package_name", "package_version"]
FINDING_KEY = ["image_id", "vulnerability_id", "package_id"]
SCAN_KEY = ["image_id", "scanned_at"]

# Key columns that distinguish duplicate deliveries of an attempt: file hash and row in that file.
DELIVERY_KEY = ["delivery_file", "delivery_row"]
