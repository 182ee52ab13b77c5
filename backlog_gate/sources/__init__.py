"""Readers and writers for exports, stage tables, policies, reports and stored tables."""
