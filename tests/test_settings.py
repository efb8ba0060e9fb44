from datetime import date, datetime, timedelta, timezone

import pytest

from gapscout import MatchRule, Settings, SpikeRule
from tests.rows import SETTINGS


def test_date_ranges_derive_from_utc_run_date():
    settings = Settings(datetime(2025, 6, 30, 20, tzinfo=timezone(timedelta(hours=-7))))
    assert settings.run_date == date(2025, 7, 1)
    assert settings.first_fact_date == date(2025, 3, 30)
    assert settings.first_article_date == date(2025, 3, 3)
    assert settings.load_dates(backfill=False) == (date(2025, 6, 28), date(2025, 6, 28))
    assert settings.load_dates(backfill=True) == (date(2025, 3, 31), date(2025, 6, 28))


def test_toml_overrides_individual_values():
    overridden = SETTINGS.overridden_by(
        "run_time = 2026-01-02T03:00:00Z\n[spike]\nmin_days = 3"
    )
    assert (overridden.run_date, overridden.spike, overridden.match) == (
        date(2026, 1, 2),
        SpikeRule(min_days=3),
        MatchRule(),
    )


@pytest.mark.parametrize("toml", ["[spike]\nmin_dayz = 3", "[spikes]\nmin_days = 3"])
def test_unknown_settings_are_rejected(toml):
    with pytest.raises(TypeError):
        SETTINGS.overridden_by(toml)


@pytest.mark.parametrize(
    "toml",
    [
        "[match]\nmin_score = 0",
        "[spike]\nmin_days = 0",
        "run_time = 2025-07-01T12:00:00",
    ],
)
def test_invalid_values_are_rejected(toml):
    with pytest.raises(ValueError):
        SETTINGS.overridden_by(toml)
