"""Exceptions that callers may want to handle separately."""


class BadInputError(ValueError):
    """A malformed line or an invalid date was found in strict mode."""


class SchemaMismatchError(ValueError):
    """A DataFrame's columns do not match the table's declared schema."""


class IncompleteTableError(RuntimeError):
    """A table was never written, or its write did not finish."""


class NotConvergedError(RuntimeError):
    """An iterative algorithm did not converge to the requested tolerance."""


class StaleTableError(IncompleteTableError):
    """A derived table needs a refresh because its upstream inputs have been replaced."""
