"""Reference implementations of the jobs in plain DuckDB SQL, used to cross-check results in tests.

Each package keeps its queries in `sql/<name>.sql`. A query may select from others, which it declares
in a `-- uses: a, b` line. The queries favour readability over performance.
"""

import re
from functools import cache
from pathlib import Path

# SQL macros for the queries. Each takes one column name, which replaces the `@` placeholder.
_TRIM_SQL = r"regexp_replace(@, '^[\t-\r\x{85}\p{Z}]+|[\t-\r\x{85}\p{Z}]+$', '', 'g')"
_TIME_OF_DAY_PATTERN = r"([01]?\d|2[0-3]):[0-5]\d(:[0-5]\d)?"
_YEAR_FIRST_TIMESTAMP_SQL = rf"""
    WHEN regexp_full_match({_TRIM_SQL}, '\d{{4}}[-/]\d\d?[-/]\d\d?([ T]{_TIME_OF_DAY_PATTERN})?')
    THEN try_strptime(translate({_TRIM_SQL}, '/T', '- '),
                      ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d %H:%M', '%Y-%m-%d'])"""
_MANUAL_TIMESTAMP_SQL = rf"""
    WHEN regexp_full_match({_TRIM_SQL}, '\d\d?/\d\d?/\d{{4}}( {_TIME_OF_DAY_PATTERN})?|\d{{8}}')
    THEN try_strptime({_TRIM_SQL}, ['%m/%d/%Y %H:%M:%S', '%m/%d/%Y %H:%M', '%m/%d/%Y', '%Y%m%d'])"""
SQL_MACROS = {
    "trimmed": _TRIM_SQL,
    "clean_id": f"nullif({_TRIM_SQL}, '')",
    "read_time": f"(CASE {_YEAR_FIRST_TIMESTAMP_SQL} END)",
    "read_log_time": f"(CASE {_YEAR_FIRST_TIMESTAMP_SQL} {_MANUAL_TIMESTAMP_SQL} END)",
}


@cache
def stated_queries() -> dict[str, str]:
    """Return the SQL text of every reference query, keyed by name."""
    paths = sorted(Path(__file__).parent.glob("*/sql/*.sql"))
    return {path.stem: path.read_text(encoding="utf-8") for path in paths}


def build_standalone_sql(name: str) -> str:
    """Build a self-contained query over the raw tables, with its dependencies inlined as CTEs."""
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        sql = stated_queries()[cte_name]
        for line in re.findall(r"^-- uses: (.*)$", sql, re.MULTILINE):
            for dependency in line.split(", "):
                add_cte(dependency)
        ctes.setdefault(cte_name, sql)

    add_cte(name)
    clauses = ",\n".join(f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items())
    return re.sub(
        rf"\b({'|'.join(SQL_MACROS)})\(([\w.]+)\)",
        lambda match: SQL_MACROS[match[1]].replace("@", match[2]),
        f"WITH {clauses}\nSELECT * FROM {name}",
    )
