"""Exceptions that abort a job and leave its target unchanged."""


class RecordsError(Exception):
    """Base error for data that a job cannot process or must not publish."""


class MissingInputError(RecordsError, KeyError):
    """A required dataset or input file is missing."""

    __str__ = Exception.__str__


class CountMismatchError(RecordsError):
    """Record counts differ between the tables and the documents."""


class ConstraintViolationError(RecordsError):
    """Inserted or updated rows would violate a key or limit constraint of their table."""
