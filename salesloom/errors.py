"""Errors that callers are expected to handle."""


class InputRejectedError(Exception):
    """A job rejected its input. Only the run log was modified."""


class VersionExistsError(InputRejectedError):
    """A plan version with the requested name already exists."""


class SnapshotExistsError(VersionExistsError):
    """The exact snapshot requested already exists."""


class UnreadableFileError(InputRejectedError):
    """A file is corrupt or is not line-delimited text."""
