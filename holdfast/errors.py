"""Exceptions raised by Holdfast jobs."""

# Error codes for a CSV file or one of its records, in order of precedence.
MISSING_FILE = "missing_file"
MALFORMED = "malformed"
NULL_KEY = "null_key"
DUPLICATE_KEY = "repeated_key"
ORPHAN = "orphan"


class HoldfastError(Exception):
    """Base class for input errors raised by this package."""


class MissingInputError(HoldfastError, FileNotFoundError):
    """A table or file does not exist."""


class MissingColumnsError(HoldfastError, ValueError):
    """An input is missing required columns."""


class EmptyInputError(HoldfastError, ValueError):
    """An input contains no usable values."""


class ValidationError(HoldfastError, ValueError):
    """A table failed a data quality check."""


class InvalidFileError(ValidationError):
    """A CSV file cannot be loaded. The ``fault`` attribute holds the error code."""

    def __init__(self, file_name: str, error_code: str, detail: str):
        super().__init__(f"{file_name} is not loaded ({error_code}): {detail}")
        self.file_name, self.fault = file_name, error_code


class TrainingError(HoldfastError, RuntimeError):
    """Training could not produce a usable model."""


class ModelUnavailableError(HoldfastError, LookupError):
    """The requested model is not registered or cannot be used for scoring."""
