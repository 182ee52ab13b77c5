"""Advisory ML models: type and priority classifiers, score regression and readiness clustering."""
