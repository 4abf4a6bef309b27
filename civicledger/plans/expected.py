"""Expected-result SQL of the models and reports, for testing them against DuckDB.

Each report has a ``sql/<name>.sql`` file whose first line names the shared
CTE pieces it needs (``-- needs: deputy_history models``) and whose text holds
``{needs}`` where those CTEs go. The SQL reads the landed tables as views named
``roster_batches``, ``claim_batches``, ``deputy_history`` and ``api_responses``.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")
PIECES = ("deputy_history", "claim_history", "models")


def _read(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()


def _strip_comments(text: str) -> str:
    return "\n".join(line for line in text.splitlines() if not line.lstrip().startswith("--"))


def available() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql") if p.stem not in PIECES)


def shared_ctes(*names: str) -> str:
    """The CTE pieces of these names, for SQL that is written elsewhere."""
    return ",\n".join(_strip_comments(_read(n)).strip() for n in names)


def _as_of_ctes(moment: str) -> str:
    """Both histories cut back to how they stood at ``moment``."""
    ts = f"TIMESTAMPTZ '{moment}'"
    return ",\n".join(
        f"{name}_as_of AS (\n"
        f"    SELECT * REPLACE (CASE WHEN valid_to <= {ts} THEN valid_to END AS valid_to)\n"
        f"    FROM {name} WHERE valid_from <= {ts}\n)"
        for name in ("dep_history", "claim_history")
    )


def expected_sql(name: str) -> str:
    """The expected-result SQL of ``name`` with its shared CTEs filled in.

    A ``-- as_of: <timestamp>`` header line makes the models read both
    histories as they stood at that moment.
    """
    text = _read(name)
    header = dict(
        line[3:].split(":", 1) for line in text.splitlines() if line.startswith("-- ") and ":" in line[:20]
    )
    needs = header.get("needs", "").split()
    as_of = header.get("as_of", "").strip()
    body = _strip_comments(text)
    if "{needs}" in body:
        pieces = []
        for n in needs:
            piece = _strip_comments(_read(n)).strip()
            if as_of and n == "models":
                pieces.append(_as_of_ctes(as_of))
                piece = piece.replace("FROM dep_history)", "FROM dep_history_as_of)").replace(
                    "FROM claim_history)", "FROM claim_history_as_of)"
                )
            pieces.append(piece)
        body = body.replace("{needs}", ",\n".join(pieces))
    return body.strip()
