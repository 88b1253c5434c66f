"""Classification of delivered files by file name."""

from pyspark.sql import Column
from pyspark.sql.functions import left, length, lower, when

# Manifest file name and data file extension used in a delivery.
MANIFEST_NAME = "INFORMATION_SCHEMA.csv"
CSV_SUFFIX = ".csv"

MANIFEST = "manifest"
DATA = "data"
IGNORED = "ignored"


def file_role(name: Column) -> Column:
    """Classify a file as manifest (exact name match), data (other top-level CSVs) or ignored."""
    is_data = lower(name).endswith(CSV_SUFFIX) & ~name.contains("/")
    return when(name == MANIFEST_NAME, MANIFEST).when(is_data, DATA).otherwise(IGNORED)


def target_table(name: Column) -> Column:
    """Return a data file's target table: the file name without its extension, case preserved."""
    return when(file_role(name) == DATA, left(name, length(name) - len(CSV_SUFFIX)))
