"""The command line: one subcommand per job."""

import argparse
import logging
import pkgutil
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import UTC, date, datetime
from functools import cached_property
from pathlib import Path

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from gapscout import schemas
from gapscout.functions.text import normalized
from gapscout.jobs import (
    api_fetch,
    api_load,
    compaction,
    daily_gaps,
    export_seed,
    flows,
    trend_update,
)
from gapscout.jobs.audit import audit_copy
from gapscout.jobs.catch_up import catch_up
from gapscout.jobs.export_import import import_export
from gapscout.jobs.publish import publish_results
from gapscout.jobs.repair import repair_history
from gapscout.models.hosted import build_hosted_classifier
from gapscout.models.verdicts import VerdictModel, add_pair_features, get_labelled_pairs
from gapscout.operators.verdicts import Classifier, build_log_backed_classifier
from gapscout.plans.catalog import discover_queries
from gapscout.session import build_session
from gapscout.settings import Settings
from gapscout.sinks import tables, views
from gapscout.sinks.layers import LayeredTable
from gapscout.sinks.warehouse import Warehouse
from gapscout.sources.exports import read_export_lines
from gapscout.sources.inputs import read_with_source_schema, read_input, stream_input
from gapscout.sources.literals import create_literal_df
from gapscout.streaming import (
    classifier_health,
    click_lag,
    coverage,
    facts,
    outages,
    responses,
    verdict_lag,
)

_SOURCE_HELP = "a Parquet path, or json:PATH, orc:PATH or table:NAME"
_STREAM_SCHEMAS = {
    "pulled-facts": schemas.API_RESPONSES,
    "daily-totals": schemas.SEARCH_FACTS,
    "latest-facts": schemas.SEARCH_FACTS,
    "trend-alerts": schemas.SEARCH_FACTS,
    "article-coverage": schemas.CMS_ARTICLES,
    "current-gaps": schemas.GAP_ROWS,
    "classifier-health": schemas.MODEL_ANSWERS,
    "click-lag": schemas.SEARCH_FACTS,
    "verdict-lag": schemas.MODEL_ANSWERS,
    "pull-outages": schemas.API_RESPONSES,
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    args = parser.parse_args(argv)
    if (
        args.command is _Commands.seed
        and not args.clear
        and not (args.queries and args.chart)
    ):
        parser.error("seed needs --queries and --chart, or --clear")
    if (
        args.command is _Commands.stream
        and args.table in ("click-lag", "verdict-lag")
        and not args.articles
    ):
        parser.error(f"{args.table} needs --articles")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("gapscout").setLevel(logging.INFO)
    args.command(_Commands(args))


class _Commands:
    """One method per subcommand, over the parsed arguments."""

    def __init__(self, args: argparse.Namespace):
        self.args = args
        self.spark = build_session()

    @cached_property
    def warehouse(self) -> Warehouse:
        args = self.args
        return Warehouse(
            self.spark, args.warehouse, args.database, args.catalog, args.format
        )

    @cached_property
    def settings(self) -> Settings:
        toml = (
            self.args.settings.read_text(encoding="utf-8") if self.args.settings else ""
        )
        settings = Settings(datetime.now(UTC)).overridden_by(toml)
        return replace(settings, run_time=self.args.run_time or settings.run_time)

    def fetch(self) -> None:
        args = self.args
        client = pkgutil.resolve_name(self.args.api_client)
        pulled_at = datetime.now(UTC)
        api_fetch.fetch_responses(
            self.spark,
            client,
            args.site,
            args.landing,
            pulled_at,
            self.settings,
            args.backfill,
        )

    def load(self) -> None:
        landed = self._read(self.args.responses, schemas.API_RESPONSES)
        api_load.load_responses(
            self.warehouse, landed, self.settings, self.args.backfill
        )

    def seed(self) -> None:
        if self.args.clear:
            export_seed.clear_facts(self.warehouse)
            return
        self.import_export()
        export_seed.seed_from_import(self.warehouse, self.settings)

    def import_export(self) -> None:
        terms = create_literal_df(
            self.spark, [(term,) for term in self.args.brand_term], schemas.BRAND_TERMS
        )
        files = (
            read_export_lines(self.spark, file)
            for file in (self.args.queries, self.args.chart)
        )
        import_export(
            self.warehouse, *files, terms.withColumn("term", normalized("term"))
        ).show()

    def catch_up(self) -> None:
        args = self.args
        facts = self.warehouse.read(tables.FACTS)
        cms = self._read(args.articles, schemas.CMS_ARTICLES)
        answers = (
            self._read(args.answers, schemas.MODEL_ANSWERS) if args.answers else None
        )
        catch_up(
            self.warehouse,
            args.first_day,
            args.last_day,
            facts,
            cms,
            answers,
            self.settings,
        )

    def publish(self) -> None:
        publish_results(
            self.warehouse,
            self._read(self.args.results, schemas.GAP_ROWS),
            self.settings,
        )

    def audit(self) -> None:
        args = self.args
        both = (
            read_with_source_schema(self.spark, source, schemas.GAP_ROWS)
            for source in (args.source, args.published)
        )
        report = audit_copy(*both, by_checksums=not args.all_rows)
        _write_or_show(report.findings, args.output)
        if not report.is_faithful:
            raise SystemExit(
                f"{report.n_lost_rows} rows are lost and {report.n_surplus_rows} are surplus"
            )

    def repair(self) -> None:
        cms = self._read(self.args.articles, schemas.CMS_ARTICLES)
        repair_history(
            self.warehouse,
            self._read(self.args.results, schemas.GAP_ROWS),
            cms,
            self.settings,
        )

    def show(self) -> None:
        views.open_results_table(self.warehouse, self.settings)
        self.warehouse.view(self.args.view).show(self.args.rows, truncate=60)

    def run(self) -> None:
        cms = self._read(self.args.articles, schemas.CMS_ARTICLES)
        if self.args.responses:
            landed = self._read(self.args.responses, schemas.API_RESPONSES)
            flows.load_and_run(
                self.warehouse,
                landed,
                cms,
                self.settings,
                self._classifier(cms),
                self.args.backfill,
            )
        else:
            daily_gaps.run_daily_gaps(
                self.warehouse, cms, self.settings, self._classifier(cms)
            )

    def update_trends(self) -> None:
        arrivals = self._read(self.args.arrivals, schemas.SEARCH_FACTS)
        trend_update.update_trends(
            self.warehouse, arrivals, self.args.batch_id, self.settings
        )

    def compact(self) -> None:
        compaction.compact_history(self.warehouse, self.warehouse.read(tables.GAPS))

    def stream(self) -> None:
        args, warehouse = self.args, self.warehouse
        rows = stream_input(
            self.spark, args.source, _STREAM_SCHEMAS[args.table], args.files_per_batch
        )
        match args.table:
            case "pulled-facts":
                responses.maintain_pulled_facts(warehouse, rows, args.every)
            case "daily-totals":
                facts.maintain_daily_totals(warehouse, rows, args.every)
            case "latest-facts":
                facts.maintain_latest_facts(warehouse, rows, args.every)
            case "trend-alerts":
                facts.maintain_trend_alerts(warehouse, rows, self.settings, args.every)
            case "article-coverage":
                trends = LayeredTable(warehouse, trend_update.TRENDS).read()
                coverage.maintain_article_coverage(
                    warehouse, rows, trends, self.settings, args.every
                )
            case "current-gaps":
                coverage.maintain_current_gaps(warehouse, rows, args.every)
            case "classifier-health":
                classifier_health.maintain_classifier_health(
                    warehouse, rows, args.every
                )
            case "click-lag":
                cms = stream_input(
                    self.spark,
                    args.articles,
                    schemas.CMS_ARTICLES,
                    args.files_per_batch,
                )
                click_lag.maintain_click_lag(
                    warehouse, cms, rows, self.settings, args.every
                )
            case "verdict-lag":
                cms = stream_input(
                    self.spark,
                    args.articles,
                    schemas.CMS_ARTICLES,
                    args.files_per_batch,
                )
                verdict_lag.maintain_verdict_lag(
                    warehouse, cms, rows, self.settings, args.every
                )
            case "pull-outages":
                outages.maintain_pull_outages(
                    warehouse, rows, self.settings, args.every
                )

    def train_verdicts(self) -> None:
        pairs = get_labelled_pairs(self._read(self.args.answers, schemas.MODEL_ANSWERS))
        cms = self._read(self.args.articles, schemas.CMS_ARTICLES)
        VerdictModel.train(add_pair_features(pairs, cms)).save(self.args.model)

    def query(self) -> None:
        _write_or_show(
            discover_queries()[self.args.name](self.spark, self.args.tables),
            self.args.output,
        )

    def _read(self, source: str, schema: StructType) -> DataFrame:
        return read_input(self.spark, source, schema)

    def _classifier(self, cms: DataFrame) -> Classifier | None:
        if self.args.answers:
            return build_log_backed_classifier(
                self._read(self.args.answers, schemas.MODEL_ANSWERS)
            )
        if self.args.model_client:
            return build_hosted_classifier(
                self.warehouse,
                pkgutil.resolve_name(self.args.model_client),
                self.settings,
            )
        if self.args.verdict_model:
            return VerdictModel.load(self.args.verdict_model).as_classifier(
                cms, self.settings
            )
        return None


def _write_or_show(rows: DataFrame, folder: str | None) -> None:
    if folder:
        rows.write.parquet(folder)
    else:
        rows.show(truncate=60)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="gapscout", description="Find trending searches and the gaps in coverage."
    )
    subcommands = parser.add_subparsers(required=True, metavar="COMMAND")

    timed = argparse.ArgumentParser(add_help=False)
    timed.add_argument(
        "--run-time",
        type=_instant,
        help="ISO 8601, in UTC unless a zone is given; by default now",
    )
    timed.add_argument(
        "--settings", type=Path, help="a TOML file that overrides thresholds"
    )
    stored = argparse.ArgumentParser(add_help=False)
    stored.add_argument(
        "--warehouse", required=True, help="the folder that holds the stored tables"
    )
    stored.add_argument("--database", help="the catalog name of the warehouse")
    stored.add_argument(
        "--catalog",
        default="spark_catalog",
        help="the Spark catalog that holds the database",
    )
    stored.add_argument(
        "--format",
        default="parquet",
        help="the storage format of new tables, such as orc",
    )

    def command(
        function: Callable, summary: str, shared=(stored, timed)
    ) -> argparse.ArgumentParser:
        name = function.__name__.replace("_", "-")
        added = subcommands.add_parser(
            name, help=summary, description=summary, parents=list(shared)
        )
        added.set_defaults(command=function)
        return added

    fetch = command(_Commands.fetch, "land the search API's responses", shared=[timed])
    fetch.add_argument(
        "--api-client",
        required=True,
        metavar="MODULE:FUNCTION",
        help="posts one request for a site",
    )
    fetch.add_argument(
        "--site", required=True, action="append", help="a site's URL; repeatable"
    )
    fetch.add_argument(
        "--landing", required=True, help="the folder to add the responses to"
    )
    fetch.add_argument(
        "--backfill",
        action="store_true",
        help="fetch the whole backfill range, not just one date",
    )

    load = command(_Commands.load, "load landed API responses into the fact table")
    load.add_argument("--responses", required=True, help=_SOURCE_HELP)
    load.add_argument(
        "--backfill",
        action="store_true",
        help="load the whole backfill range, not just one date",
    )

    seed = command(_Commands.seed, "replace the facts by those made from a CSV export")
    seed.add_argument("--queries", help="the export's CSV file of totals per search")
    seed.add_argument("--chart", help="the export's CSV file of totals per day")
    seed.add_argument(
        "--brand-term",
        action="append",
        default=[],
        help="a search to leave out; repeatable",
    )
    seed.add_argument("--clear", action="store_true", help="only empty the fact table")

    imported = command(
        _Commands.import_export,
        "store a CSV export as typed tables, and leave the facts alone",
    )
    imported.add_argument(
        "--queries", required=True, help="the export's CSV file of totals per search"
    )
    imported.add_argument(
        "--chart", required=True, help="the export's CSV file of totals per day"
    )
    imported.add_argument(
        "--brand-term",
        action="append",
        default=[],
        help="a search to leave out; repeatable",
    )

    missed = command(
        _Commands.catch_up, "fill in the runs of the days that have no results"
    )
    missed.add_argument("--first-day", required=True, type=date.fromisoformat)
    missed.add_argument("--last-day", required=True, type=date.fromisoformat)
    missed.add_argument("--articles", required=True, help=_SOURCE_HELP)
    missed.add_argument(
        "--answers", help="confirm matches from this log of model answers"
    )

    publish = command(
        _Commands.publish, "make stored results the result table of this warehouse"
    )
    publish.add_argument("--results", required=True, help=_SOURCE_HELP)

    audit = command(
        _Commands.audit,
        "compare a published copy with its source, and fail if they differ",
        shared=[],
    )
    audit.add_argument("--source", required=True, help=_SOURCE_HELP)
    audit.add_argument("--published", required=True, help=_SOURCE_HELP)
    audit.add_argument(
        "--all-rows",
        action="store_true",
        help="compare all rows, without screening by checksums",
    )
    audit.add_argument(
        "--output",
        help="a new folder for the findings; without it, the first are shown",
    )

    repair = command(
        _Commands.repair,
        "store a copy of another warehouse's results that agrees with today's articles",
    )
    repair.add_argument("--results", required=True, help=_SOURCE_HELP)
    repair.add_argument("--articles", required=True, help=_SOURCE_HELP)

    show = command(_Commands.show, "show a view of the results")
    show.add_argument("view", choices=[views.BEST_MATCH, views.NOT_COVERED])
    show.add_argument("--rows", type=int, default=20, help="how many rows to show")

    run = command(
        _Commands.run, "detect trends, match articles and refresh the results"
    )
    run.add_argument("--articles", required=True, help=_SOURCE_HELP)
    run.add_argument("--responses", help="API responses to load first")
    run.add_argument(
        "--backfill",
        action="store_true",
        help="with --responses: load the whole backfill range",
    )
    classifier = run.add_mutually_exclusive_group()
    classifier.add_argument(
        "--answers", help="confirm matches from this log of model answers"
    )
    classifier.add_argument(
        "--model-client",
        metavar="MODULE:FUNCTION",
        help="confirm matches by a hosted model",
    )
    classifier.add_argument(
        "--verdict-model",
        metavar="FOLDER",
        help="confirm matches by a trained local model",
    )

    update = command(
        _Commands.update_trends, "apply a batch of new facts to the stored trends"
    )
    update.add_argument("--arrivals", required=True, help=_SOURCE_HELP)
    update.add_argument(
        "--batch-id", required=True, type=int, help="rises with each new batch"
    )

    command(_Commands.compact, "rebuild the table of periods in which each match held")

    stream = command(_Commands.stream, "keep a table current as files land")
    stream.add_argument("table", choices=_STREAM_SCHEMAS)
    stream.add_argument("--source", required=True, help=_SOURCE_HELP)
    stream.add_argument(
        "--articles", help="for click-lag and verdict-lag: where the articles land"
    )
    stream.add_argument(
        "--every", help='keep running, with a batch every "5 minutes" or the like'
    )
    stream.add_argument(
        "--files-per-batch", type=int, help="take at most this many files into a batch"
    )

    train = command(
        _Commands.train_verdicts,
        "learn a local classifier from logged answers",
        shared=[],
    )
    train.add_argument("--answers", required=True, help=_SOURCE_HELP)
    train.add_argument("--articles", required=True, help=_SOURCE_HELP)
    train.add_argument("--model", required=True, help="a new folder for the model")

    query = command(
        _Commands.query,
        "run a ready-made query over a snapshot of the tables",
        shared=[],
    )
    query.add_argument(
        "name",
        choices=sorted(discover_queries()),
        metavar="NAME",
        help="one of %(choices)s",
    )
    query.add_argument("--tables", required=True, help="the folder of the snapshot")
    query.add_argument(
        "--output",
        help="a new folder for the result; without it, the first rows are shown",
    )
    return parser


def _instant(text: str) -> datetime:
    moment = datetime.fromisoformat(text)
    return moment if moment.tzinfo else moment.replace(tzinfo=UTC)
