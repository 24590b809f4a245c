"""Readers and writers for CSV, prepared datasets and their sidecar files."""
