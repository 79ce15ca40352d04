"""Reference implementations of the queries in DuckDB SQL, used to verify the Spark jobs.

The statements in ``sql/`` favour clear correctness over performance. Each may reference the input
tables and other statements by name. ``moic_table_of_combined_ledger`` resolves to the statement
``moic_table`` with ``combined_ledger`` substituted for the ``installments`` table.
"""

from __future__ import annotations

import re
from functools import cache
from importlib import resources

_LEDGER = "installments"
_TABLE_NAME = re.compile(r"(?<=FROM |JOIN )\w+")


@cache
def _statements() -> dict[str, str]:
    files = resources.files(__package__).joinpath("sql").iterdir()
    return {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for file in files
    }


def statement_names() -> set[str]:
    """Return the names of all SQL statements, including helper statements."""
    return set(_statements())


def portable_sql(name: str) -> str:
    """Build a self-contained SQL statement with all of its dependencies as CTEs."""
    ctes: dict[str, str] = {}

    def resolve_table(table: str, ledger: str) -> str:
        base_name, _, ledger_override = table.partition("_of_")
        if table == _LEDGER:
            return ledger
        if base_name not in _statements():
            return table
        if ledger_override:
            ledger = resolve_table(ledger_override, _LEDGER)
        cte_name = base_name if ledger == _LEDGER else f"{base_name}_of_{ledger}"
        if cte_name not in ctes:
            sql = _statements()[base_name]
            ctes[cte_name] = _TABLE_NAME.sub(
                lambda match: resolve_table(match[0], ledger), sql
            )
        return cte_name

    result_table = resolve_table(name, _LEDGER)
    definitions = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {definitions}\nSELECT * FROM {result_table}"
