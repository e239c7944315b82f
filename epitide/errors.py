"""Exceptions that abort a job. Task-level failures are recorded as statuses in tables instead."""


class JobError(Exception):
    """Base class for job failures; `code` is a stable identifier for logs and callers."""

    code = "job_error"

    def __str__(self) -> str:
        return f"{self.code}: {super().__str__()}"


class InputNotFound(JobError):
    """An input path or glob pattern matches no files."""

    code = "file_not_found"


class UnreadableInput(JobError):
    """A file is corrupt or does not match its declared schema."""

    code = "wrapped_invalid_query"


class InvalidPmf(JobError):
    """The values in a parameter file are not numeric arrays."""

    code = "not_a_pmf"


class NoTasksFound(JobError):
    """No task configs were found for the job."""

    code = "no_tasks_found"


class OutputsNotWritten(JobError):
    """Writing results failed."""

    code = "no_outputs"


class OutputExists(JobError):
    """An output file already exists and overwrite is not enabled."""

    code = "output_exists"
