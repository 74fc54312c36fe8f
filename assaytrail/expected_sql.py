"""SQL statements that state what some jobs return, one `.sql` file per job.

Each file sits beside the module that builds the job and is named after the
job.  The statements read the source tables as stored (views named after the
tables) and apply the same normalisation as the loaders, so they can be run
by any SQL engine with the usual functions to cross-check a job's output.
"""

from __future__ import annotations

import os

_ROOT = os.path.dirname(os.path.abspath(__file__))


def expected_sql() -> dict[str, str]:
    out: dict[str, str] = {}
    for folder, _, files in os.walk(_ROOT):
        for f in sorted(files):
            if f.endswith(".sql"):
                with open(os.path.join(folder, f), encoding="utf-8") as fh:
                    out[f[: -len(".sql")]] = fh.read()
    return dict(sorted(out.items()))
