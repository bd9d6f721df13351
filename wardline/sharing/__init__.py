"""Data sharing and deletion: research releases, cohort extracts and patient erasure."""
