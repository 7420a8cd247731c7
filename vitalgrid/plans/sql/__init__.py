"""Reference SQL (DuckDB dialect) stating what several jobs return.

Each ``.sql`` file in this folder is a complete query over the landed tables
``places_raw``, ``acs_detail_raw`` and ``acs_profile_raw``; shared model
steps live in ``models.sql`` as common table expressions and are prefixed to
each query. The test suite runs them in DuckDB and compares the results with
the Spark jobs of the same name.
"""

from __future__ import annotations

from importlib import resources


def _read(name: str) -> str:
    return resources.files(__package__).joinpath(name).read_text(encoding="utf-8")


def reference_sql() -> dict[str, str]:
    """Job name -> DuckDB SQL computing the same result."""
    out = {}
    models = _read("models.sql") if resources.files(__package__).joinpath("models.sql").is_file() else ""
    for entry in sorted(resources.files(__package__).iterdir()):
        name = entry.name
        if not name.endswith(".sql") or name == "models.sql":
            continue
        out[name[:-4]] = models + "\n" + entry.read_text(encoding="utf-8")
    # The age-adjusted fact is the same chain over the other estimate variant.
    out["age_adjusted_fact"] = models.replace("'CrdPrv'", "'AgeAdjPrv'") + "\nSELECT * FROM fct_county_health_metrics"
    return out
