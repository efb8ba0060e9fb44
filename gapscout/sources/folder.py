"""Access to a directory that stores each input table as ``<name>.parquet``, either a file or a subdirectory."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from gapscout import schemas
from gapscout.scratch import path_exists
from gapscout.sources.inputs import read_input, stream_input
from gapscout.sources.literals import create_empty_placeholder

TABLE_SCHEMAS = {
    "search_daily": schemas.SEARCH_FACTS,
    "api_responses": schemas.API_RESPONSES,
    "cms_articles": schemas.CMS_ARTICLES,
    "export_queries": schemas.EXPORT_LINES,
    "export_chart": schemas.EXPORT_LINES,
    "brand_terms": schemas.BRAND_TERMS,
    "model_answers": schemas.MODEL_ANSWERS,
    "gap_history": schemas.GAP_ROWS,
}


@dataclass(frozen=True)
class TableFolder:
    spark: SparkSession
    location: str

    def path(self, name: str) -> str:
        return f"{self.location}/{name}.parquet"

    def sql_name(self, name: str) -> str:
        """Return the SQL identifier for querying the table's files directly."""
        return f"parquet.`{self.path(name)}`"

    def read(self, name: str) -> DataFrame:
        return read_input(self.spark, self.path(name), TABLE_SCHEMAS[name])

    def stream(self, name: str) -> DataFrame:
        return stream_input(self.spark, self.path(name), TABLE_SCHEMAS[name])

    def facts(self) -> DataFrame:
        """Read the search facts, or an empty DataFrame before the first load. No other table may be missing."""
        if not path_exists(self.spark, self.path("search_daily")):
            return create_empty_placeholder(
                self.spark, self.path("search_daily"), schemas.SEARCH_FACTS
            )
        return self.read("search_daily")
