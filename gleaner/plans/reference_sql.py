"""Reference SQL for the jobs whose result plain SQL can state.

Each statement runs over the landed tables registered as views under their
own names (``listing_rows``, ``batch_manifest``, ...) in DuckDB and must
return the same rows as the job of the same name. The ``.sql`` files sit in
the ``sql`` folder beside this module; ``{union}``, ``{filled}`` and
``{ranking}`` stand for the shared listing building blocks, and
``{blank_*}`` for a column with its Unicode white space removed.
"""

from __future__ import annotations

from pathlib import Path

_SQL = Path(__file__).with_name("sql")


def _read(name: str) -> str:
    return (_SQL / f"{name}.sql").read_text().strip()


def statements() -> dict[str, str]:
    """Job name -> SQL text with the shared building blocks expanded."""
    blank = _read("_blank").splitlines()[-1]
    union = _read("_listing_union")
    filled = _read("_listing_filled").replace("{union}", union)
    ranking = _read("seller_ranking").replace("{filled}", filled)
    out = {}
    for path in sorted(_SQL.glob("*.sql")):
        if path.stem.startswith("_"):
            continue
        text = _read(path.stem)
        text = text.replace("{ranking}", ranking).replace("{filled}", filled).replace("{union}", union)
        for name, col in (("blank_id", "Id"), ("blank_title", "title"), ("blank_uid", "u.Id")):
            text = text.replace("{" + name + "}", blank.replace("{col}", col))
        out[path.stem] = text
    return out
