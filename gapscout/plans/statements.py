"""DuckDB reference SQL that defines each query's expected output, independent of the Spark implementation."""

import re
from datetime import UTC
from pathlib import Path

from gapscout.plans.snapshot import load_settings_from_env
from gapscout.settings import Settings


def find_statement_files() -> dict[str, Path]:
    return {path.stem: path for path in sorted(Path(__file__).parent.glob("*/*.sql"))}


def load_statement(name: str, settings: Settings | None = None) -> str:
    """Load ``<name>.sql`` and render it with :func:`render_sql_template`."""
    return render_sql_template(
        find_statement_files()[name].read_text(encoding="utf-8"), settings
    )


def render_sql_template(sql: str, settings: Settings | None = None) -> str:
    """Substitute ``${name}`` placeholders and inline each ``{{other}}`` as a subquery from ``other.sql``.

    Dates and publication details come from ``settings``, which is loaded from the environment if omitted.
    Thresholds always use their default values.
    """
    settings = settings or load_settings_from_env()
    first_load_date, last_load_date = settings.load_dates(backfill=True)
    params = {
        "run_time": settings.run_time.astimezone(UTC).replace(tzinfo=None),
        "run_date": settings.run_date,
        "first_fact_date": settings.first_fact_date,
        "first_article_date": settings.first_article_date,
        "first_open_gap_date": settings.first_open_gap_date,
        "first_load_date": first_load_date,
        "last_load_date": last_load_date,
        "publication": settings.publication.name,
        "location": settings.publication.location,
    }
    sql = re.sub(
        r"\$\{(\w+)\}", lambda match: str(params[match[1]]).replace("'", "''"), sql
    )
    return re.sub(
        r"\{\{(\w+)\}\}", lambda match: f"({load_statement(match[1], settings)})", sql
    )
