"""Audit log jobs: statistics, search, retention, integrity, redaction and
malicious-input scanning."""

from .jobs import (audit_integrity_check, audit_redaction, audit_retention_cleanup, audit_search,
                   audit_statistics, expected_checksum, malicious_input_scan, redact_details,
                   rewrite_without_expired, MALICIOUS_PATTERNS, SENSITIVE_TERMS)

__all__ = ["audit_integrity_check", "audit_redaction", "audit_retention_cleanup", "audit_search",
           "audit_statistics", "expected_checksum", "malicious_input_scan", "redact_details",
           "rewrite_without_expired", "MALICIOUS_PATTERNS", "SENSITIVE_TERMS"]
