"""Readers and writers at the edges of the jobs: JSON trees, CSV with any
number of header lines, period-templated paths, file manifests, staging with
quarantine, Parquet, CSV and JDBC sinks."""
