"""End-to-end batch jobs that validate input, write output and report results."""
