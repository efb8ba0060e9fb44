"""Fetch search API responses into the landing directory, in parallel across sites and dates."""

import json
import logging
from collections.abc import Callable, Iterator, Sequence
from datetime import date, datetime
from itertools import count

import pandas as pd
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from gapscout.functions.times import timestamp_lit
from gapscout.schemas import API_RESPONSES
from gapscout.settings import Settings
from gapscout.sources.literals import create_literal_df

# Posts a request for a site and returns the decoded response. Must handle its own authentication and be picklable.
ApiClient = Callable[[str, dict], dict]


def fetch_responses(
    spark: SparkSession,
    client: ApiClient,
    sites: Sequence[str],
    landing_path: str,
    pulled_at: datetime,
    settings: Settings,
    backfill: bool = False,
) -> None:
    """Append one pull per load date to the Parquet directory ``landing_path``, for the load job to validate.

    A failed request is written with a null body, so its pull is reported and does not overwrite any data.
    To retry, fetch again with a later ``pulled_at``.
    """
    row_limit = settings.load.rows_per_request

    def fetch_pages(site: str, day: date) -> Iterator[tuple[int, str | None]]:
        # API request body for one date's finalized metrics, grouped by query and page.
        request = {
            "startDate": str(day),
            "endDate": str(day),
            "dimensions": ["query", "page"],
            "dataState": "final",
        }
        for start_row in count(0, row_limit):
            try:
                response = client(
                    site, {**request, "rowLimit": row_limit, "startRow": start_row}
                )
                body, is_full_page = (
                    json.dumps(response),
                    len(response.get("rows") or ()) >= row_limit,
                )
            except Exception as error:
                logging.getLogger(__name__).warning(
                    "%s, %s, row %d failed: %r", site, day, start_row, error
                )
                body, is_full_page = None, False
            yield start_row, body
            if not is_full_page:
                return

    def fetch_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for site, day in batch.itertuples(index=False):
                for page in fetch_pages(site, day):
                    yield pd.DataFrame(
                        [(site, day, *page)],
                        columns=[*batch.columns, "start_row", "body"],
                    )

    dates = F.explode(F.sequence(*map(F.lit, settings.load_dates(backfill))))
    requests_df = create_literal_df(
        spark, [(site,) for site in set(sites)], "site_url string"
    ).withColumn("search_date", dates)
    fetched_df = requests_df.repartition(settings.load.concurrent_requests).mapInPandas(
        fetch_partition,
        "site_url string, search_date date, start_row long, body string",
    )
    responses_df = fetched_df.withColumns(
        {
            "response_id": F.xxhash64(
                "site_url", "search_date", "start_row", timestamp_lit(pulled_at)
            ),
            "pulled_at": timestamp_lit(pulled_at),
            "row_limit": F.lit(row_limit).cast("long"),
        }
    )
    responses_df.select(*API_RESPONSES.names).write.mode("append").parquet(landing_path)
