"""Loader for the DuckDB SQL equivalents of the jobs."""

import re
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def names() -> set[str]:
    """Return the names of all statements, including those only used as CTEs by others."""
    return set(_find_sql_files())


def load_statement(name: str) -> str:
    """Return a statement's full SQL, with its ``-- uses:`` dependencies prepended as CTEs.

    A dependency written ``a as b`` substitutes statement ``a`` for all later uses of ``b``.
    """
    sql_files, ctes = _find_sql_files(), {}

    def collect_ctes(reference: str) -> None:
        file_stem, _, alias = reference.partition(" as ")
        sql = sql_files[file_stem].read_text(encoding="utf-8")
        for line in _USES_PATTERN.findall(sql):
            for dependency in line.split(", "):
                collect_ctes(dependency)
        ctes.setdefault(alias or file_stem, sql)

    collect_ctes(name)
    body = ctes.pop(name)
    definitions = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {definitions}\nSELECT * FROM (\n{body})" if ctes else body


def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.glob("*/*.sql")}
