"""User-facing exceptions. Each error message explains what to fix."""


class LedgerdockError(Exception):
    """Base class for this package's exceptions."""


class ConfigurationError(LedgerdockError):
    """A setting or argument is missing or invalid."""


class InvalidManifestError(LedgerdockError):
    """The manifest failed validation. No tables were modified."""


class NotLoadedError(LedgerdockError):
    """A table or column required by a job has not been loaded."""


class IncompleteLoadError(LedgerdockError):
    """A possibly valid file hit a storage error. ``outcomes`` holds every file's load result."""

    def __init__(self, message: str, outcomes: list):
        super().__init__(message)
        self.outcomes = outcomes


class MigrationError(LedgerdockError):
    """Stored values are incompatible with the new manifest's types. No tables were modified."""


class VerificationError(LedgerdockError):
    """The stored data does not match the source data."""
