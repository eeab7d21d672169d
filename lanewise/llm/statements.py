"""DuckDB SQL over a ``documents`` view for the corpus queries that can be fully expressed in plain SQL."""

from pathlib import Path

_FOLDER = Path(__file__).parent / "sql"

FREQUENT_LINES_SQL = (_FOLDER / "frequent_lines.sql").read_text()
JACCARD_COMPONENTS_SQL = (_FOLDER / "jaccard_components.sql").read_text()
REPEATED_PASSAGES_SQL = (_FOLDER / "repeated_passages.sql").read_text()
