"""End-to-end jobs that read input directories and write results."""
