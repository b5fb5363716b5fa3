"""Exceptions raised by intentloom jobs."""


class IntentloomError(Exception):
    """Base class for all errors explicitly raised by this package."""


class DataQualityError(IntentloomError):
    """The input violates a data quality rule and must be fixed."""


class VerificationError(IntentloomError):
    """An output does not match the data that was written to it."""


class SizeLimitError(IntentloomError):
    """An object that must fit in a single process, such as a model, is too large."""


class ConfigurationError(IntentloomError):
    """The session, a path or an argument does not allow the job to run safely."""
