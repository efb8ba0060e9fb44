"""Find trending searches and measure how quickly a newsroom covers them, on Apache Spark."""

from gapscout.settings import (
    ArticleRule,
    ClickLagRule,
    LoadRule,
    MatchRule,
    Publication,
    SeedRule,
    Settings,
    ShiftRule,
    SpikeRule,
)

__all__ = [
    "ArticleRule",
    "ClickLagRule",
    "LoadRule",
    "MatchRule",
    "Publication",
    "SeedRule",
    "Settings",
    "ShiftRule",
    "SpikeRule",
]
