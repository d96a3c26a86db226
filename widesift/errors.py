"""Errors that callers are expected to handle."""


class DataError(ValueError):
    """Raised when the input is invalid for the requested operation; the message explains why."""
