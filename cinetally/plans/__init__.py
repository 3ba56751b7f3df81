"""End-to-end jobs: reports, two-stage text jobs, validation, the totals store."""
