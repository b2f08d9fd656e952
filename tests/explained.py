"""The physical plan of a DataFrame as text, as ``explain()`` prints it."""

import contextlib
import io


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain()
    return buf.getvalue()
