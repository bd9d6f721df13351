"""Analyses of the acute kidney injury (AKI) labels: onset, progression and affected cohorts."""
