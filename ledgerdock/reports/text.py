"""Render the standard reports as a text report with three sections."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, collect_set, format_string, lit

from ledgerdock.functions.money import grouped_text, plain_text
from ledgerdock.reports import standard
from ledgerdock.runtime.metadata import create_metadata_table
from ledgerdock.runtime.workspace import materialize
from ledgerdock.sources.ledger import Ledger

# Report titles, line templates and placeholders.
OVERDRAWN_TITLE = "Overdrawn Checking Accounts:"
OVERDRAWN_LINE = "Member: %s %s | Account: %s | Balance: %s"
OVERPAID_TITLE = "Overpaid Loans:"
OVERPAID_LINE = "Member: %s %s | Account: %s | Overpaid Amount: %s"
ASSETS_TITLE = "Total Assets:"
EMPTY_SECTION = "None found."
NULL_NAME = "None"

_TITLES = dict(enumerate([OVERDRAWN_TITLE, OVERPAID_TITLE, ASSETS_TITLE], start=1))


def report_lines(ledger: Ledger) -> DataFrame:
    """Run the three reports once and return ``section_no``, ``section`` and ``line``."""
    overdrawn_df = _build_section(
        1, standard.overdrawn(ledger), _format_owner_line(OVERDRAWN_LINE, "balance")
    )
    overpaid_df = _build_section(
        2,
        standard.overpaid(ledger),
        _format_owner_line(OVERPAID_LINE, "overpaid_amount"),
    )
    assets_df = _build_section(
        3, standard.total_assets(ledger), grouped_text(col("total_assets"))
    )
    lines_df = materialize(overdrawn_df.union(overpaid_df).union(assets_df), "report")
    populated_sections = lines_df.agg(collect_set("section_no")).first()[0]
    placeholder_rows = [
        (n, title, EMPTY_SECTION)
        for n, title in _TITLES.items()
        if n not in populated_sections
    ]
    ddl = "section_no int, section string, line string"
    return lines_df.union(
        create_metadata_table(lines_df.sparkSession, placeholder_rows, ddl)
    )


def render_report_text(lines_df: DataFrame) -> DataFrame:
    """Return the report as one ordered text column, with titled sections separated by blank lines."""
    separator_rows = [(section_no, 0, "") for section_no in _TITLES if section_no > 1]
    title_rows = [(section_no, 1, title) for section_no, title in _TITLES.items()]
    ddl = "section_no int, part int, line string"
    headings_df = create_metadata_table(
        lines_df.sparkSession, separator_rows + title_rows, ddl
    )
    return (
        headings_df.union(lines_df.selectExpr("section_no", "2", "line"))
        .orderBy("section_no", "part", "line")
        .select("line")
    )


def write_report(lines_df: DataFrame, path: str) -> None:
    """Write the report to a new folder. The part files, sorted by name, form the full text."""
    render_report_text(lines_df).write.text(path)


def _build_section(section_no: int, result_df: DataFrame, line: Column) -> DataFrame:
    return result_df.select(
        lit(section_no).alias("section_no"),
        lit(_TITLES[section_no]).alias("section"),
        line.alias("line"),
    )


def _format_owner_line(template: str, amount_col: str) -> Column:
    first_name, last_name = (
        coalesce(name, lit(NULL_NAME)) for name in ("first_name", "last_name")
    )
    return format_string(
        template, first_name, last_name, "account_guid", plain_text(col(amount_col))
    )
