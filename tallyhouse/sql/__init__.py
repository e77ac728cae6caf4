"""Reference SQL (DuckDB dialect) stating what some jobs return, one ``<job>.sql`` file each.

Each file is one SELECT over the raw tables registered as views under their own names. Files
that start with ``{{detail_layer}}`` share the CTE block in ``detail_layer.inc`` (the latest
staged payloads, valid dimension keys, known orders, the sales fact and the classified delivery
records). The tests run the Spark job and the SQL side by side and compare the rows.
"""

from __future__ import annotations

from pathlib import Path

HERE = Path(__file__).parent
INCLUDE = "{{detail_layer}}"


def reference_sql() -> dict[str, str]:
    block = (HERE / "detail_layer.inc").read_text()
    return {p.stem: p.read_text().replace(INCLUDE, block) for p in sorted(HERE.glob("*.sql"))}
