"""Exceptions raised when a job rejects its input or fails."""


class JobError(Exception):
    """Base class for errors that are reported to the user without a stack trace."""


class InvalidInputError(JobError):
    """Raised when the arguments or input data are invalid. Nothing is published."""


class ConsistencyError(JobError):
    """Raised when a result is inconsistent with its input. The result is not published."""
