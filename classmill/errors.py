"""Exceptions that fail a job."""


class DataError(ValueError):
    """Raised when the input fails validation. Retrying with the same input will not succeed."""


class ConvergenceError(RuntimeError):
    """Raised when training reaches its maximum number of passes over the data without converging."""
