"""End-to-end jobs: the results report, its variants, refresh and diagnostics."""
