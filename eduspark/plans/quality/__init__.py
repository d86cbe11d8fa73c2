"""Data quality: per-column profiles of every raw table and declarative
warehouse tests (unique, not null, relationships)."""

from .checks import table_quality_profile, warehouse_tests, RAW_TABLES
from .consistency import record_consistency_checks
from .expectations import batch_expectations, check_batch, derive_expectations

__all__ = ["table_quality_profile", "warehouse_tests", "RAW_TABLES", "record_consistency_checks", "batch_expectations", "check_batch",
           "derive_expectations"]
