"""Tests for calling a hosted language model, using fake clients with deterministic responses."""

import json
import uuid
from dataclasses import replace
from unittest.mock import patch

import pytest

from gapscout.models.hosted import CallPolicy, call_model, build_hosted_classifier
from gapscout.operators.verdicts import get_latest_verdicts
from gapscout.sinks.warehouse import Table
from gapscout.sources.literals import create_literal_df
from tests.comparing import to_sorted_rows
from tests.faults import InjectedFailure
from tests.rows import SETTINGS

POLICY = CallPolicy(
    prompts_per_call=2, concurrent_calls=1, attempts=2, first_retry_seconds=0.0
)


@pytest.fixture
def questions(spark):
    def build(*pairs: str):
        rows = [(*pair.split(), pair) for pair in pairs]
        return create_literal_df(
            spark, rows, "query string, article_id string, prompt string"
        )

    return build


class CallRecorder:
    """Records client calls to files, because the calls run in separate worker processes."""

    def __init__(self, folder):
        self.folder = folder

    def client(self, reply_fn):
        folder = self.folder

        def complete(prompts):
            (folder / f"{uuid.uuid4()}.call").write_text(json.dumps(prompts))
            return reply_fn(prompts)

        return complete

    def calls(self) -> list[list[str]]:
        return sorted(
            json.loads(file.read_text()) for file in self.folder.glob("*.call")
        )


def test_prompts_are_batched_by_query_up_to_size_limit(questions, tmp_path):
    recorder = CallRecorder(tmp_path)
    echo_client = recorder.client(
        lambda prompts: [prompt.upper() for prompt in prompts]
    )
    answers = to_sorted_rows(
        call_model(questions("b z", "a x", "a z", "a y"), echo_client, POLICY)
    )
    assert answers == [
        (*pair.split(), pair.upper(), True) for pair in ("a x", "a y", "a z", "b z")
    ]
    assert recorder.calls() == [["a x", "a y"], ["a z"], ["b z"]]


def test_error_or_incomplete_response_fails_only_its_own_call(questions, tmp_path):
    replies = {"short x": [], "odd x": [7], "good x": ["yes"]}
    recorder = CallRecorder(tmp_path)
    answers_df = call_model(
        questions(*replies, "error x"),
        recorder.client(lambda prompts: replies[prompts[0]]),
        POLICY,
    )
    assert to_sorted_rows(answers_df, "query", "answer", "ok") == [
        ("error", None, False),
        ("good", "yes", True),
        ("odd", None, True),
        ("short", None, False),
    ]
    assert recorder.calls().count(["error x"]) == POLICY.attempts


def test_rerun_sends_only_failed_and_new_pairs(warehouse, questions, tmp_path):
    def classify(client, *pairs: str):
        return build_hosted_classifier(warehouse, client, SETTINGS, POLICY)(
            questions(*pairs)
        )

    classify(lambda prompts: ["no"] if prompts == ["a x"] else [], "a x", "b x")
    recorder = CallRecorder(tmp_path)
    yes_client = recorder.client(lambda prompts: ["yes"] * len(prompts))
    classify(yes_client)
    answer_log_df = classify(yes_client, "a x", "b x", "c x", "c x")
    verdicts = to_sorted_rows(
        get_latest_verdicts(answer_log_df), "query", "verdict", "n_answers"
    )
    assert verdicts == [("a", "no", 1), ("b", "yes", 2), ("c", "yes", 1)]
    assert recorder.calls() == [["b x"], ["c x"]]


def test_interrupted_run_resumes_from_committed_answers(warehouse, questions, tmp_path):
    recorder = CallRecorder(tmp_path)
    pairs = [f"{query} x" for query in "abcde"]
    original_append = Table.append
    yes_client = recorder.client(lambda prompts: ["yes"] * len(prompts))
    classify = build_hosted_classifier(
        warehouse, yes_client, SETTINGS, replace(POLICY, prompts_per_commit=2)
    )

    def append_then_fail(table: Table, df) -> None:
        original_append(table, df)
        raise InjectedFailure

    with patch.object(Table, "append", append_then_fail), pytest.raises(
        InjectedFailure
    ):
        classify(questions(*pairs))
    assert len(recorder.calls()) == 2
    assert classify(questions(*pairs)).select("answer_id").distinct().count() == 5
    assert recorder.calls() == [[pair] for pair in pairs]
