"""End-to-end jobs.  Each public job takes ``(spark, tables)``: a session and the folder
holding the input Parquet tables (``customer_drops``, ``order_drops``, ``dim_customer_prior``),
and returns a DataFrame.  Jobs that load tables write them under a fresh folder inside the
session's checkpoint folder and return what they wrote, read back."""

from pathlib import Path

_SQL_DIR = Path(__file__).with_name("sql")


def reference_sql(name: str) -> str:
    """The SQL statement that states what job ``name`` returns, for checking it in another engine.

    The statements read the input tables by their names (``customer_drops``, ``order_drops``,
    ``dim_customer_prior``) and use the jobs' default dates.
    """
    return (_SQL_DIR / f"{name}.sql").read_text()


def reference_sql_names() -> list[str]:
    return sorted(p.stem for p in _SQL_DIR.glob("*.sql"))


def reference_sql_without_created_at(name: str) -> str:
    """SQL for the rows of job ``name`` apart from its run-time columns.

    Jobs that stamp the clock (``created_at``, and the run date of silver customers) cannot
    be stated exactly in SQL; these statements give every other column.
    """
    return (_SQL_DIR / "without_created_at" / f"{name}.sql").read_text()


def reference_sql_without_created_at_names() -> list[str]:
    return sorted(p.stem for p in (_SQL_DIR / "without_created_at").glob("*.sql"))
