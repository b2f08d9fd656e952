"""DuckDB statements that say independently what queries return."""

import os

FOLDER = os.path.dirname(__file__)
SHARED = ("club_stages",)  # tables that several statements read
NAMES = sorted(f[:-4] for f in os.listdir(FOLDER) if f.endswith(".sql") and f[:-4] not in SHARED)


def statement(name: str) -> str:
    """The statement ``name``, with the shared tables it reads written out."""
    with open(os.path.join(FOLDER, f"{name}.sql")) as fh:
        text = fh.read()
    for table in SHARED:
        if f"{{{table}}}" in text:
            text = text.replace(f"{{{table}}}", f"(\n{statement(table)})")
    return text
