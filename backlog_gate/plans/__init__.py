"""Batch jobs that validate their input, then write tables and reports to an output directory."""
