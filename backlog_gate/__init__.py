"""Rank an issue backlog by priority and decide which of its top issues are ready to work on."""

__version__ = "0.1.0"
