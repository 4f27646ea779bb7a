"""Reference SQL for the queries whose result plain SQL can state.

Each query's SQL lives in a ``.sql`` file beside the job that computes it,
with ``${NAME}`` placeholders for the build configuration. The SQL is an
independent statement of the result over tables registered as views under
their own names; tests run it on DuckDB and compare with the Spark job.
"""

from __future__ import annotations

from pathlib import Path
from string import Template

from fhirloom.config import BuildConfig

_ROOT = Path(__file__).parent


def _quote(value: str) -> str:
    return value.replace("'", "''")


def parameters(cfg: BuildConfig) -> dict[str, str]:
    return {
        "AS_OF": cfg.as_of_utc.strftime("%Y-%m-%d %H:%M:%S"),
        "LAST_UPDATED": cfg.last_updated,
        "CONSENT_PROFILE": _quote(cfg.consent_profile),
        "STUDY_PROFILE": _quote(cfg.study_profile),
        "DESCRIPTION_URL": _quote(cfg.description_url),
        "WEBSITE_URL": _quote(cfg.website_url),
        "GLOBAL_ID_PREFIX": _quote(cfg.global_id_prefix),
        "SYSTEM_PREFIX": _quote(cfg.system_prefix),
        "SOURCE_TAG": _quote(cfg.source_tag),
        "RELEASE_PROGRAM": "kf",
        "LIMIT": "1000",
    }


def sql_files() -> dict[str, Path]:
    """Every reference SQL file of the package, by file stem."""
    return {p.stem: p for p in sorted(_ROOT.rglob("*.sql"))}


class _Parameters(dict):
    """Placeholder values; ``${SQL_<name>}`` inlines another query's SQL."""

    def __init__(self, cfg: BuildConfig, extra: dict[str, str]):
        super().__init__(parameters(cfg))
        self.update(extra)
        self.cfg = cfg
        self.extra = extra

    def __missing__(self, key: str) -> str:
        if key.startswith("SQL_"):
            return "(\n" + render(key[4:], self.cfg, **self.extra) + "\n)"
        raise KeyError(key)


def render(name: str, cfg: BuildConfig | None = None, **extra: str) -> str:
    """The reference SQL ``name`` with its placeholders filled in."""
    text = sql_files()[name].read_text()
    return Template(text).substitute(_Parameters(cfg or BuildConfig(), extra))
