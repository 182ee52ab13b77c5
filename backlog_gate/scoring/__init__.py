"""Scorers that compute criticality, specificity and volatility from issue text."""
