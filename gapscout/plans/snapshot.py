"""A read-only, point-in-time snapshot of a newsroom's tables."""

import os
import tomllib
from functools import cached_property
from pathlib import Path

from pyspark.sql import DataFrame

from gapscout.operators.gaps import GapAnalysis
from gapscout.operators.trends import detect_trends
from gapscout.operators.verdicts import Classifier, build_log_backed_classifier
from gapscout.scratch import materialize, path_exists, new_temp_path
from gapscout.settings import Settings
from gapscout.sinks import tables
from gapscout.sinks.warehouse import Warehouse
from gapscout.sources.articles import eligible_articles, index_articles
from gapscout.sources.folder import TableFolder

SETTINGS_VARIABLE = "GAPSCOUT_SETTINGS"


def parse_snapshot_settings(toml: str) -> Settings:
    """Parse settings from a TOML string, which must include the ``run_time`` at which the snapshot was taken."""
    if (run_time := tomllib.loads(toml).get("run_time")) is None:
        raise ValueError("the settings of a snapshot must state its run_time")
    return Settings(run_time, pin_views=True).overridden_by(toml)


def load_settings_from_env() -> Settings:
    if SETTINGS_VARIABLE not in os.environ:
        raise ValueError(
            f"a snapshot needs a settings.toml, in its folder or named by {SETTINGS_VARIABLE}"
        )
    return parse_snapshot_settings(
        Path(os.environ[SETTINGS_VARIABLE]).read_text(encoding="utf-8")
    )


class Snapshot(TableFolder):
    """A folder of tables, with helpers for common query setup steps."""

    @cached_property
    def settings(self) -> Settings:
        """The folder's ``settings.toml``, or else the file that the variable ``GAPSCOUT_SETTINGS`` names."""
        path = f"{self.location}/settings.toml"
        if not path_exists(self.spark, path):
            return load_settings_from_env()
        return parse_snapshot_settings(
            "".join(
                row.value for row in self.spark.read.text(path, wholetext=True).take(1)
            )
        )

    def trends(self) -> DataFrame:
        return materialize(detect_trends(self.facts(), self.settings))

    def eligible_articles(self) -> DataFrame:
        return eligible_articles(self.read("cms_articles"), self.settings)

    def indexed_articles(self) -> DataFrame:
        """Return the keywords of eligible articles, pruning columns that are only needed for result rows."""
        return materialize(
            index_articles(
                self.eligible_articles().select("article_id", "headline", "url_slug")
            )
        )

    def classifier(self) -> Classifier:
        return build_log_backed_classifier(self.read("model_answers"))

    def keyword_analysis(self) -> GapAnalysis:
        return GapAnalysis(self.facts(), self.read("cms_articles"), self.settings)

    def classified_analysis(self, with_traffic: bool = False) -> GapAnalysis:
        return GapAnalysis(
            self.facts(),
            self.read("cms_articles"),
            self.settings,
            self.classifier(),
            with_traffic,
        )

    def rehearsal(
        self, with_facts: bool = False, with_results: bool = False
    ) -> Warehouse:
        """Create an application-scoped temporary warehouse, optionally loading the snapshot's facts and results."""
        warehouse = Warehouse(self.spark, new_temp_path(self.spark, "rehearsal"))
        if with_facts:
            warehouse.table(tables.FACTS).replace_all(self.facts())
        if with_results:
            warehouse.table(tables.GAPS).replace_all(self.read("gap_history"))
        return warehouse
