"""Classify candidate pairs with a hosted language model, using batched calls from the executors."""

import logging
import time
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gapscout.functions.times import timestamp_lit
from gapscout.operators.ranking import with_running_total
from gapscout.operators.verdicts import FAILED, Classifier, get_latest_verdicts
from gapscout.schemas import QUESTION_KEY
from gapscout.scratch import materialize
from gapscout.settings import Settings
from gapscout.sinks import tables
from gapscout.sinks.warehouse import Warehouse

# Sends prompts to the model and returns one answer per prompt, in order. Must be picklable.
ModelClient = Callable[[list[str]], Sequence[str | None]]


@dataclass(frozen=True)
class CallPolicy:
    """Batching, concurrency and retry limits for model calls."""

    prompts_per_call: int = 50
    concurrent_calls: int = 8
    attempts: int = 3
    first_retry_seconds: float = 1.0
    # Upper bound on the answers lost if the run is interrupted or an executor fails.
    prompts_per_commit: int = 20_000


def build_hosted_classifier(
    warehouse: Warehouse,
    client: ModelClient,
    settings: Settings,
    policy: CallPolicy = CallPolicy(),
) -> Classifier:
    """Build a classifier that logs every answer and failure to the warehouse and skips already answered questions.

    Verdicts are read from the log rather than from the calls, so recomputing a lost stage neither repeats
    a call nor changes a verdict. Answers are committed in chunks, so an interrupted run keeps its progress.
    """

    def classify(prompts: DataFrame) -> DataFrame:
        log_table = warehouse.table(tables.MODEL_ANSWERS)
        answered = get_latest_verdicts(log_table.read()).where(
            F.col("verdict") != FAILED
        )
        unanswered = (
            prompts.select(*QUESTION_KEY, "prompt")
            .join(answered, QUESTION_KEY, "left_anti")
            .distinct()
        )
        for chunk in _split_into_chunks(
            materialize(unanswered), policy.prompts_per_commit
        ):
            (last_id,) = log_table.read().agg(F.max("answer_id")).first()
            audit_cols = {
                "answer_id": F.monotonically_increasing_id() + (last_id or 0) + 1,
                "answered_at": timestamp_lit(settings.run_time),
            }
            log_table.append(call_model(chunk, client, policy).withColumns(audit_cols))
        return log_table.read()

    return classify


def call_model(
    questions: DataFrame, client: ModelClient, policy: CallPolicy = CallPolicy()
) -> DataFrame:
    """Return each question's ``answer``, with ``ok`` false if its call failed. Every evaluation repeats the calls.

    Each call contains prompts for a single query, so a failure triggers the fallback for that query only.
    Range partitioning colocates a query's prompts while still splitting queries that have very many.
    """
    # Capture plain values so that executors can deserialize the UDF without this package installed.
    prompts_per_call = policy.prompts_per_call
    backoff_delays = [
        0.0,
        *(
            policy.first_retry_seconds * 2**retry
            for retry in range(policy.attempts - 1)
        ),
    ]

    def call_with_retries(prompts: list[str]) -> list[str | None] | None:
        for delay in backoff_delays:
            time.sleep(delay)
            try:
                responses = zip(prompts, client(prompts), strict=True)
                return [
                    answer if isinstance(answer, str) else None
                    for _, answer in responses
                ]
            except Exception as error:
                logging.getLogger(__name__).warning(
                    "A call with %d prompts failed: %r", len(prompts), error
                )
        return None

    def process_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            prompts, answers, ok = (
                batch["prompt"].tolist(),
                [None] * len(batch),
                [False] * len(batch),
            )
            call_index = batch.groupby("query").cumcount() // prompts_per_call
            for row_indices in batch.groupby(["query", call_index]).indices.values():
                for i, answer in zip(
                    row_indices,
                    call_with_retries([prompts[i] for i in row_indices]) or (),
                ):
                    answers[i], ok[i] = answer, True
            yield batch.drop(columns="prompt").assign(answer=answers, ok=ok)

    partitioned = questions.select(*QUESTION_KEY, "prompt").repartitionByRange(
        policy.concurrent_calls, *QUESTION_KEY
    )
    return partitioned.sortWithinPartitions(*QUESTION_KEY).mapInPandas(
        process_batches, "query string, article_id string, answer string, ok boolean"
    )


def _split_into_chunks(questions: DataFrame, chunk_size: int) -> Iterator[DataFrame]:
    if (n_questions := questions.count()) <= chunk_size:
        yield questions
        return
    numbered = materialize(
        with_running_total(questions, "question_no", F.lit(1), QUESTION_KEY)
    )
    for offset in range(0, n_questions, chunk_size):
        yield numbered.where(
            F.col("question_no").between(offset + 1, offset + chunk_size)
        )
