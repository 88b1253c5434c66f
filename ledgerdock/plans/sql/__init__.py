"""What the jobs return, stated a second time in plain DuckDB SQL. The tests compare the two.

These statements take the most direct way, with no care for scale, so that they are easy to check
by eye. Each folder's ``_views.sql`` holds the common table expressions that its other files
build on.
"""

from importlib import resources

_ROOT = resources.files(__name__)
_FOLDERS = ("ledger", "landing")
_VIEWS_FILE = "_views.sql"


def load_job_queries() -> dict[str, str]:
    """A complete statement for each job that SQL can describe, by the job's name."""
    return {
        file.name.removesuffix(".sql"): prepend_ctes(
            folder, file.read_text(encoding="utf-8")
        )
        for folder in _FOLDERS
        for file in sorted((_ROOT / folder).iterdir(), key=lambda file: file.name)
        if file.name.endswith(".sql") and file.name != _VIEWS_FILE
    }


def prepend_ctes(folder: str, query: str) -> str:
    """A query with a folder's common table expressions in front of it."""
    views = (_ROOT / folder / _VIEWS_FILE).read_text(encoding="utf-8")
    return f"{views}SELECT * FROM (\n{query})"
