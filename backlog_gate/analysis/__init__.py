"""Backlog-wide analyses of the gate, the scores and the ranking."""
