"""Reference SQL for DuckDB, one ``operators/sql/<query>.sql`` file per query.

Each file states, over the landed tables registered as views under their
own names, what the query of the same name returns.  Tests run both and
compare the rows; the SQL shares no code with the Spark implementation.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).parent / "operators" / "sql"

ORACLE_SQL: dict[str, str] = {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
