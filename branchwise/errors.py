"""Exceptions that jobs raise for invalid input or a misconfigured environment."""


class BranchwiseError(Exception):
    """Base class of all errors raised by this library."""


class SchemaError(BranchwiseError):
    """A column is missing, has the wrong type, or is not in the target table's schema."""


class CalendarError(BranchwiseError):
    """The calendar is ambiguous, or a strict lookup found no period."""


class RosterError(BranchwiseError):
    """A roster has a null or duplicate ``(campaign, id)`` key where none is allowed."""


class SponsorCycleError(BranchwiseError):
    """A strict traversal detected a cycle in the sponsor hierarchy."""


class TransferError(BranchwiseError):
    """Source and target row counts differ after a copy."""


class SetupError(BranchwiseError):
    """The Spark session is missing a required setting."""
