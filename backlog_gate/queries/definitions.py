"""Reference implementations of the queries in plain DuckDB SQL.

The statements in ``sql/`` favour clarity over speed and share no code with the Spark jobs, so tests
can cross-check their results. A leading ``-- uses: a, b`` line includes other statements as CTEs,
and the upper-case macros below expand to longer expressions.
"""

import re
from importlib.resources import files

_NULL_MARKERS = (
    "'', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN',"
    " '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'"
)
_WHITESPACE = (
    r"[\x09-\x0D\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
)
_SORTED = "list_sort(list($1) FILTER ($1 IS NOT NULL))"
_POSITION = "((count($1) - 1) * CAST($2 AS DECIMAL(18, 15)))"
_LOWER_VALUE = f"{_SORTED}[CAST(floor({_POSITION}) AS BIGINT) + 1]"
_UPPER_VALUE = f"{_SORTED}[CAST(ceil({_POSITION}) AS BIGINT) + 1]"

_MACROS = {
    "PRESENT": f"CASE WHEN $1 NOT IN ({_NULL_MARKERS}) THEN $1 END",
    "NUMBER": (
        r"CASE WHEN regexp_full_match($1, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')"
        " AND isfinite(TRY_CAST($1 AS DOUBLE)) THEN TRY_CAST($1 AS DOUBLE) END"
    ),
    "CLEANED": f"trim(regexp_replace(coalesce($1, 'nan'), '{_WHITESPACE}+', ' ', 'g'), ' ')",
    "QUANTILE": f"({_LOWER_VALUE} + ({_UPPER_VALUE} - {_LOWER_VALUE}) * CAST({_POSITION} % 1 AS DOUBLE))",
    "ORDINAL": "list_position(['Blocker', 'Critical', 'Major', 'Minor', 'Trivial'], $1)",
    "CSV_FIELD": r'(?:"(?:[^"]|"")*"|[^",\r\n][^,\r\n]*|)',
}
_MACRO_PATTERN = re.compile(rf"\b({'|'.join(_MACROS)})\(([^()]*)\)")
_USES_PATTERN = re.compile(r"-- uses: (.*)\n")


def load_query_sql(name: str) -> str:
    """Return a query's SQL as a single statement over the tracker's tables."""
    ctes: dict[str, str] = {}
    body = _resolve_dependencies(name, ctes)
    cte_sql = ",\n".join(
        f"{alias} AS (\n{sql})" for alias, sql in {**ctes, "result": body}.items()
    )
    return _MACRO_PATTERN.sub(_expand_macro, f"WITH {cte_sql}\nSELECT * FROM result")


def defined_queries() -> list[str]:
    """Return the sorted names of the queries that have a SQL definition."""
    entries = (files(__package__) / "sql").iterdir()
    return sorted(
        entry.name.removesuffix(".sql") for entry in entries if entry.is_file()
    )


def _resolve_dependencies(name: str, ctes: dict[str, str]) -> str:
    """Read a statement and add its dependencies to ``ctes``. ``a = b`` includes b under alias a."""
    sql_dir = files(__package__) / "sql"
    path = sql_dir / f"{name}.sql"
    sql = (path if path.is_file() else sql_dir / "shared" / f"{name}.sql").read_text(
        "utf-8"
    )
    if uses_match := _USES_PATTERN.match(sql):
        for dependency in uses_match[1].split(", "):
            alias, _, statement_name = dependency.partition(" = ")
            if alias not in ctes:
                ctes[alias] = _resolve_dependencies(statement_name or alias, ctes)
    return _USES_PATTERN.sub("", sql)


def _expand_macro(call: re.Match[str]) -> str:
    arguments = call[2].split(", ")
    return re.sub(
        r"\$(\d)", lambda match: arguments[int(match[1]) - 1], _MACROS[call[1]]
    )
