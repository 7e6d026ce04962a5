"""DataFrame operators and estimators."""
