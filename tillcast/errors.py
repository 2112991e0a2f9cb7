"""Exceptions raised when a job cannot produce a meaningful result from its input."""


class TillcastError(ValueError):
    """Base class for errors in a job's input or configuration."""


class MissingColumnsError(TillcastError):
    """Raised when a table is missing required columns."""


class NoModelError(TillcastError):
    """Raised when a job requires a saved model and none exists."""


class CorruptModelError(TillcastError):
    """Raised when a saved model's nodes do not form the trees described by its catalog entry."""


class TooFewRowsError(TillcastError):
    """Raised when too few usable sales remain to train a model."""
