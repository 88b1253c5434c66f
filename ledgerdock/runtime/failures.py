"""Classify Spark job failures."""

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

SPARK_FAILURES = (PySparkException, Py4JJavaError)

# Spark error conditions for a file that is missing, inaccessible or corrupt in storage.
_READ_ERROR_CONDITIONS = ("FAILED_READ_FILE", "PATH_NOT_FOUND")


def is_read_failure(error: Exception) -> bool:
    return any(condition in str(error) for condition in _READ_ERROR_CONDITIONS)


def get_error_message(error: Exception) -> str:
    """Return the first line of the error message, without the stack trace."""
    cause = error.java_exception if isinstance(error, Py4JJavaError) else error
    return str(cause).strip().partition("\n")[0]


def is_cancellation(error: Exception) -> bool:
    """Return whether the job was cancelled, which must abort the run rather than skip a file."""
    return "cancelled" in get_error_message(error).lower()
