"""End-to-end jobs: from stored feeds to the published tables and reports."""
