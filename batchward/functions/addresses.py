"""Object store URIs reported for repaired and quarantined deliveries.

These are metadata for users and catalogs. Files are always written to the job's output directory.
"""

from pyspark.sql import Column
from pyspark.sql.functions import concat, lit, replace, substring_index, when

# Data lake layout.
SCHEME = "s3://"
RAW_ZONE = "/raw/"
REMEDIATED_ZONE = "/remediated/"
QUARANTINE_ZONE = "/quarantine/"
MANIFEST_NAME = "manifest.json"


def build_remediated_path(input_path: Column) -> Column:
    """Map a raw zone path to the remediated zone, leaving other paths unchanged."""
    return replace(input_path, lit(RAW_ZONE), lit(REMEDIATED_ZONE))


def build_quarantine_path(input_path: Column, timestamp: Column) -> Column:
    """Build a delivery's quarantine path, preserving the bucket and the last path segment."""
    location = _strip_scheme(input_path)
    basename = when(
        location.contains("/"), substring_index(location, "/", -1)
    ).otherwise("")
    return concat(_build_quarantine_prefix(input_path, timestamp), basename)


def build_manifest_path(input_path: Column, timestamp: Column) -> Column:
    """Build the manifest path for a quarantined delivery."""
    return concat(_build_quarantine_prefix(input_path, timestamp), lit(MANIFEST_NAME))


def _strip_scheme(path: Column) -> Column:
    return replace(path, lit(SCHEME), lit(""))


def _build_quarantine_prefix(input_path: Column, timestamp: Column) -> Column:
    bucket = substring_index(_strip_scheme(input_path), "/", 1)
    return concat(lit(SCHEME), bucket, lit(QUARANTINE_ZONE), timestamp, lit("/"))
