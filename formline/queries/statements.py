"""What the queries return, stated in plain DuckDB SQL with no regard for scale. The tests compare the two.

Each file in `sql/` is one SELECT over the dataset's tables. It may build on other files, which it
names in a line such as `-- uses: load_cards, filled_history as history`. The second form supplies a
table that a shared file further along expects under that name.
"""

import re
from pathlib import Path

_SQL_FOLDER = Path(__file__).with_name("sql")
_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def has_statement(name: str) -> bool:
    """Whether SQL can state this query's result. It cannot for fitted models and estimates."""
    return (_SQL_FOLDER / f"{name}.sql").is_file()


def build_statement(name: str) -> str:
    """One self-contained statement, with everything that it builds on as common table expressions."""
    parts: dict[str, str] = {}
    _collect_ctes(name, name, parts)
    definitions = ",\n".join(
        f"{part} AS MATERIALIZED (\n{text})" for part, text in parts.items()
    )
    return f"WITH {definitions}\nSELECT * FROM {name}"


def _collect_ctes(name: str, alias: str, parts: dict[str, str]) -> None:
    if alias not in parts:
        text = (_SQL_FOLDER / f"{name}.sql").read_text(encoding="utf-8")
        for line in _USES_PATTERN.findall(text):
            for used in line.split(", "):
                used_name, _, used_alias = used.partition(" as ")
                _collect_ctes(used_name, used_alias or used_name, parts)
        parts[alias] = text
