"""Select the keywords that would cover the most missed demand (greedy maximum coverage)."""

from collections.abc import Iterator
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gapscout.functions.numbers import total
from gapscout.functions.text import keywords
from gapscout.scratch import materialize
from gapscout.sources.literals import create_literal_df

# Each pass collects up to this many keywords to the driver, plus at most this number squared of pairwise overlaps.
_CANDIDATES_PER_PASS = 100
_PLAN_SCHEMA = (
    "pick_no int, token string, n_trends long, gain long, cumulative_share double"
)


class _KeywordCandidate(NamedTuple):
    """A keyword with the number of trends and the demand that selecting it would cover."""

    token: str
    n_trends: int
    gain: int

    @property
    def rank(self) -> tuple[int, str]:
        return -self.gain, self.token


def plan_assignments(
    uncovered_trends: DataFrame,
    n_picks: int = 20,
    candidates_per_pass: int = _CANDIDATES_PER_PASS,
) -> DataFrame:
    """Greedily select up to ``n_picks`` keywords, each covering the most remaining peak impressions."""
    by_token_set = uncovered_trends.groupBy(
        F.sort_array(keywords("query")).alias("tokens")
    )
    demand = materialize(
        by_token_set.agg(
            F.count("*").alias("n_trends"), F.sum("peak_impressions").alias("gain")
        )
    )
    picks: list[_KeywordCandidate] = []
    while len(picks) < n_picks:
        remaining_demand = demand.filter(
            ~F.arrays_overlap("tokens", _to_token_array(picks))
        )
        batch = list(_select_greedy_batch(remaining_demand, candidates_per_pass))
        if not batch:
            break
        picks = (picks + batch)[:n_picks]

    (total_demand,) = demand.agg(total("gain")).first()
    shares = [
        covered / total_demand for covered in accumulate(pick.gain for pick in picks)
    ]
    plan = [
        (pick_no, *pick, share)
        for pick_no, (pick, share) in enumerate(zip(picks, shares), start=1)
    ]
    return create_literal_df(demand.sparkSession, plan, _PLAN_SCHEMA)


def _select_greedy_batch(
    remaining_demand: DataFrame, n_candidates: int
) -> Iterator[_KeywordCandidate]:
    """Yield the next greedy picks that one pass can determine exactly; at least one if any candidate remains.

    While the picks cover disjoint trends, a candidate's marginal gain follows exactly from its pairwise overlaps
    with them. The best candidate is the next pick unless a keyword outside the top ``n_candidates`` could outrank it.
    """
    agg_exprs = [F.sum("n_trends").alias("n_trends"), F.sum("gain").alias("gain")]
    per_token = (
        remaining_demand.withColumn("token", F.explode("tokens"))
        .groupBy("token")
        .agg(*agg_exprs)
    )
    candidates = [
        _KeywordCandidate(*row)
        for row in per_token.orderBy(F.desc("gain"), "token").take(n_candidates)
    ]
    if not candidates:
        return
    cutoff_rank = candidates[-1].rank if len(candidates) == n_candidates else (0, "")
    candidate_demand = remaining_demand.withColumn(
        "tokens", F.array_intersect("tokens", _to_token_array(candidates))
    )
    token_pairs = candidate_demand.withColumn("token", F.explode("tokens")).withColumn(
        "other", F.explode("tokens")
    )
    overlaps = {
        (token, other): totals
        for token, other, *totals in token_pairs.groupBy("token", "other")
        .agg(*agg_exprs)
        .collect()
    }

    def subtract_overlap(
        candidate: _KeywordCandidate, pick: _KeywordCandidate
    ) -> _KeywordCandidate:
        n_trends, gain = overlaps.get((candidate.token, pick.token), (0, 0))
        return _KeywordCandidate(
            candidate.token, candidate.n_trends - n_trends, candidate.gain - gain
        )

    picked_tokens: list[str] = []
    while (
        best := min(candidates, key=lambda candidate: candidate.rank)
    ).rank <= cutoff_rank:
        yield best
        if any((best.token, token) in overlaps for token in picked_tokens):
            return
        picked_tokens.append(best.token)
        candidates = [subtract_overlap(candidate, best) for candidate in candidates]


def _to_token_array(candidates: list[_KeywordCandidate]) -> Column:
    return F.lit([candidate.token for candidate in candidates]).cast("array<string>")
