"""DuckDB SQL stating what some jobs return, used to test them.

Each file is named for the job it checks and reads the source tables as
views under their own names (``bank_clients``, ``bank_accounts``,
``bank_transactions``, ``bank_clients_prior``, ``landing_lines``).
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """The SQL text of ``<name>.sql`` in this folder.

    ``{other}`` in a file stands for the text of ``other.sql``, so shared
    steps are written once.
    """
    text = resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    for other in available():
        marker = "{" + other + "}"
        if marker in text:
            text = text.replace(marker, reference_sql(other))
    return text


def available() -> list[str]:
    """Names of the jobs that have reference SQL."""
    return sorted(p.name[:-4] for p in resources.files(__name__).iterdir() if p.name.endswith(".sql"))
