"""DuckDB SQL stating what some jobs return, one file per job, used to check them.

Each ``<job>.sql`` reads the feed tables registered as views under their own
names and returns the rows the job of the same name must return.
"""

from __future__ import annotations

import re
from importlib import resources


# Jobs whose result must equal another job's result: they reach the same
# table by another route (export, resume, incremental build, read by path).
SAME_RESULT = {
    "silver_export": "silver_wide",
    "silver_incremental_build": "silver_wide",
    "load_or_merge_missing": "silver_wide",
    "refresh_resume": "refresh_atomic_publish",
    "bronze_full_reload": "bronze_epidemiology",
    "scan_by_path": "bronze_epidemiology",
    "export_roundtrip": "bronze_epidemiology",
    "backfill_by_date_ranges": "bronze_epidemiology",
    "scan_by_name": "bronze_mobility",
}


def reference_sql() -> dict[str, str]:
    """Map job name to its SQL text.

    ``{name}`` in a file stands for the text of ``name.sql``; files whose name begins with an underscore are
    only parts of others.
    """
    texts = {f.name.removesuffix(".sql"): f.read_text() for f in resources.files(__name__).iterdir() if f.name.endswith(".sql")}
    out = {}
    for job, text in texts.items():
        while parts := re.findall(r"\{([a-z_]+)\}", text):
            for name in parts:
                text = text.replace("{" + name + "}", "\n" + texts[name])
        if not job.startswith("_"):
            out[job] = text
    for job, same in SAME_RESULT.items():
        out[job] = out[same]
    return out
