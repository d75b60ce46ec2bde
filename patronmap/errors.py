"""Exceptions that abort a job."""


class JobError(Exception):
    """Base class for fatal job errors with a user-facing message."""


class SettingsError(JobError, ValueError):
    """A setting is unknown, missing or out of range."""


class DataError(JobError, ValueError):
    """A table violates a constraint that the job depends on."""


class MissingInputError(JobError, FileNotFoundError):
    """A required table or model does not exist."""


class RunFailedError(JobError):
    """A run completed all stages, but a report or a final check failed."""
