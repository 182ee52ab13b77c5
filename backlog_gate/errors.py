"""Exceptions raised when a job's input is invalid."""


class DataCheckError(ValueError):
    """Raised when the data fails a validation check and the job cannot continue."""


class PolicyError(DataCheckError):
    """Raised when a gate policy cannot be applied."""
