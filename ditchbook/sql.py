"""Reference implementations of the jobs in DuckDB SQL, used by the tests to verify results.

A job's statement is in ``sql/NAME.sql`` next to its module. It references input tables by name, and
may start with ``-- uses: a, b`` to declare dependencies on other statements, also read by name.
"""

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/**/*.sql")}

_WHITE_SPACE = r"[\pZ\t-\r\x1c-\x1f\x85]"

# Macros that a statement may apply to columns.
_MACROS = {
    # DuckDB does not uppercase "ß" to "SS".
    "NORMALIZED": (
        f"trim(regexp_replace(upper(replace({{0}}, 'ß', 'ss')), '{_WHITE_SPACE}+', ' ', 'g'))"
    ),
    "STRIPPED": f"regexp_replace({{0}}, '^{_WHITE_SPACE}+|{_WHITE_SPACE}+$', '', 'g')",
    "RENDERED": (
        r"regexp_replace({0}, '<[^>]*>', '', 'g').regexp_replace('\s+', ' ', 'g')"
        ".replace('&br;', chr(10)).replace('&nbsp;', chr(160)).replace('&#39;', chr(39))"
        ".replace('&quot;', chr(34)).replace('&lt;', '<').replace('&gt;', '>')"
        ".replace('&amp;', '&')"
    ),
    # DuckDB's edit distance counts bytes, so map each multibyte character to a control code first.
    "EDITS": (
        r"list_transform([list_distinct(regexp_extract_all({0} || {1}, '[^\x00-\x7f]'))"
        ".array_to_string('')], lambda wide: levenshtein("
        "translate({0}, coalesce(wide, ''), {codes}), translate({1}, coalesce(wide, ''), {codes})"
        "))[1]"
    ),
    "INSTANT": "make_timestamptz(epoch_us({0}))",
    "UTC_CLOCK": "make_timestamp(epoch_us({0}))",
}
_CONTROL_CODES = f"decode(unhex('{bytes(range(1, 32)).hex()}'))"


def has_statement(name: str) -> bool:
    """Return whether the job has reference SQL, which requires a deterministic result."""
    return name in _SQL_FILES


def build_statement(name: str) -> str:
    """Build a self-contained query for the job ``name``, with its dependencies as CTEs."""
    cte_names = dict.fromkeys(_resolve_dependencies(name))
    ctes = ",\n".join(
        f"{cte_name} AS MATERIALIZED (\n{_text(cte_name)})" for cte_name in cte_names
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def _resolve_dependencies(name: str) -> list[str]:
    uses_match = re.match(r"-- uses: (.*)", _text(name))
    direct_deps = uses_match[1].split(", ") if uses_match else []
    return [
        dep for direct_dep in direct_deps for dep in _resolve_dependencies(direct_dep)
    ] + [name]


def _text(name: str) -> str:
    return re.sub(
        rf"({'|'.join(_MACROS)})\(([\w., ]+)\)",
        lambda match: _MACROS[match[1]].format(
            *match[2].split(", "), codes=_CONTROL_CODES
        ),
        _SQL_FILES[name].read_text(encoding="utf-8"),
    )
