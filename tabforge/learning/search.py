"""Seeded random search (Bergstra and Bengio, 2012) over cross-validated trials."""

import logging
import math
import random
import statistics
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass, field
from functools import cached_property, partial
from typing import Any

from pyspark.sql import SparkSession

from tabforge.learning.trial_log import TrialLog
from tabforge.operators.metrics import summarize_fold_scores
from tabforge.runtime import map_concurrently

logger = logging.getLogger(__name__)

# Samples one hyperparameter, optionally conditioned on those sampled before it. Returning None omits it.
type Range = Callable[[random.Random, Mapping[str, Any]], Any]
# Decides whether to prune a trial, given its fold scores so far.
type Abandon = Callable[[Sequence[float | None]], bool]


def uniform(low: float, high: float) -> Range:
    """Return a uniform distribution between ``low`` and ``high``."""
    return lambda rng, _: rng.uniform(low, high)


def log_uniform(low: float, high: float) -> Range:
    """Return a log-uniform distribution between ``low`` and ``high``."""
    return lambda rng, _: math.exp(rng.uniform(math.log(low), math.log(high)))


def integers(low: int, high: int, step: int = 1) -> Range:
    """Return a uniform distribution over ``low``, ``low + step`` and so on, up to and including ``high``."""
    return lambda rng, _: rng.randrange(low, high + 1, step)


def one_of(*options: Any) -> Range:
    """Return a uniform distribution over ``options``."""
    return lambda rng, _: rng.choice(options)


def conditional_range(parent_param: str, ranges: Mapping[Any, Range]) -> Range:
    """Return a distribution that samples from the entry of ``ranges`` for the value of ``parent_param``."""
    return lambda rng, params: ranges[params[parent_param]](rng, params)


def only_if(parent_param: str, value: Any, sampler: Range) -> Range:
    """Return a distribution that applies only when the previously sampled ``parent_param`` equals ``value``."""
    return lambda rng, params: (
        sampler(rng, params) if params.get(parent_param) == value else None
    )


def sample_candidates(
    space: Mapping[str, Range], count: int, seed: int
) -> list[dict[str, Any]]:
    """Sample candidates deterministically. For a given seed, a shorter search is a prefix of a longer one."""
    rng, candidates = random.Random(seed), []
    for _ in range(count):
        params: dict[str, Any] = {}
        for name, sampler in space.items():
            if (value := sampler(rng, params)) is not None:
                params[name] = value
        candidates.append(params)
    return candidates


@dataclass(frozen=True)
class Evaluation:
    """The fold scores of an evaluated candidate. Subclasses can add other artifacts to retain."""

    fold_scores: list[float | None]

    def notes(self) -> dict:
        """Return additional JSON-serializable metrics to record with the trial."""
        return {}


def collect_scores_until_pruned(
    scores: Iterable[float | None], should_prune: Abandon | None
) -> list[float | None]:
    """Consume fold scores from a lazy iterable, stopping as soon as the trial should be pruned."""
    collected = []
    for score in scores:
        collected.append(score)
        if should_prune and should_prune(collected):
            break
    return collected


@dataclass(frozen=True)
class Trial[C]:
    """The result for one candidate. ``state`` is 'complete', 'pruned' or 'failed'. ``run_no`` is 1-based."""

    number: int
    candidate: C
    state: str
    fold_scores: list[float | None] | None
    run_no: int = 1
    notes: dict = field(default_factory=dict)

    @property
    def score(self) -> float | None:
        """The mean score over the evaluated folds."""
        return summarize_fold_scores(self.fold_scores or [])["mean"]


@dataclass(frozen=True)
class MedianPruner:
    """Prunes a trial whose best fold score so far is worse than the median of completed trials at the same fold."""

    startup_trials: int = 5
    warmup_folds: int = 0

    def rule(self, previous_trials: Sequence[Trial], maximize: bool) -> Abandon | None:
        """Return the pruning predicate for the next trial, or None until ``startup_trials`` trials have completed."""
        sign = 1 if maximize else -1
        completed_scores = [
            trial.fold_scores for trial in previous_trials if trial.state == "complete"
        ]

        def should_prune(scores: Sequence[float | None]) -> bool:
            step = len(scores) - 1
            signed_scores = [sign * score for score in scores if score is not None]
            if step < self.warmup_folds or scores[step] is None:
                return False
            baseline_scores = [
                sign * s[step]
                for s in completed_scores
                if step < len(s) and s[step] is not None
            ]
            return bool(baseline_scores) and max(signed_scores) < statistics.median(
                baseline_scores
            )

        return None if self.unjudged(previous_trials) else should_prune

    def unjudged(self, previous_trials: Sequence[Trial]) -> int:
        """Return the number of remaining startup trials, which are guaranteed to run without pruning."""
        return max(
            0,
            self.startup_trials
            - sum(trial.state == "complete" for trial in previous_trials),
        )


@dataclass(frozen=True)
class SearchResult[C, E]:
    """All trials and the best completed one. Ties go to the earliest trial."""

    trials: list[Trial[C]]
    best: Trial[C]
    _evaluate_best: Callable[[], E]

    @cached_property
    def evaluation(self) -> E:
        """The best trial's evaluation. Models are not logged, so a best trial from an earlier run is refitted."""
        return self._evaluate_best()


class SearchPaused(Exception):
    """Raised when a run reaches its trial limit while trials are still pending."""

    def __init__(self, trials: list[Trial]) -> None:
        super().__init__(f"the search is paused after {len(trials)} trials")
        self.trials = trials


def run_search[C, E: Evaluation](
    spark: SparkSession,
    candidates: Sequence[C],
    evaluate: Callable[[C, Abandon | None], E],
    maximize: bool,
    pruner: MedianPruner | None = None,
    trials_at_once: int = 1,
    log: TrialLog | None = None,
    stop_after: int | None = None,
) -> SearchResult[C, E]:
    """Evaluate the candidates. A trial that raises is recorded as failed and the search continues.

    Only the best trial's evaluation is retained, so its fold models need no refit and all other
    models are released. The pruner's predicate is passed to ``evaluate``, which can then skip the
    remaining folds of a pruned trial. A trial subject to pruning waits for all earlier trials, so
    the result never depends on ``trials_at_once``.

    Each trial is written to ``log`` as it finishes, and trials already logged are skipped. A resumed search
    gives the same result as a single run. After ``stop_after`` new trials, :class:`SearchPaused` is raised.
    """
    finished = (
        {record["number"]: Trial(**record) for record in log.read(candidates)}
        if log
        else {}
    )
    run_no = 1 + max((trial.run_no for trial in finished.values()), default=0)
    pending = [number for number in range(len(candidates)) if number not in finished][
        :stop_after
    ]
    errors: list[Exception] = []
    evaluations: dict[int, E] = {}

    def run_trial(should_prune: Abandon | None, number: int) -> Trial[C]:
        try:
            evaluation = evaluations[number] = evaluate(
                candidates[number], should_prune
            )
            state = (
                "pruned"
                if should_prune and should_prune(evaluation.fold_scores)
                else "complete"
            )
            trial = Trial(
                number,
                candidates[number],
                state,
                evaluation.fold_scores,
                run_no,
                evaluation.notes(),
            )
        except Exception as error:
            # Health check: if this also fails, the application is shutting down and the trial is left for the next run.
            spark.range(1).collect()
            logger.warning("trial %d failed and is skipped: %s", number, error)
            errors.append(error)
            trial = Trial(number, candidates[number], "failed", None, run_no)
        logger.info("trial %d is %s with score %s", number, trial.state, trial.score)
        if log:
            log.write(asdict(trial))
        return trial

    def get_trials_before(number: int) -> list[Trial[C]]:
        return [
            finished[trial_number]
            for trial_number in sorted(finished)
            if trial_number < number
        ]

    while pending:
        previous_trials = get_trials_before(pending[0])
        batch_size = (
            min(trials_at_once, pruner.unjudged(previous_trials) or 1)
            if pruner
            else trials_at_once
        )
        batch = [number for number in pending if number < pending[0] + batch_size]
        pruning_rule = pruner.rule(previous_trials, maximize) if pruner else None
        finished.update(
            zip(batch, map_concurrently(spark, partial(run_trial, pruning_rule), batch))
        )
        pending, best_so_far = pending[len(batch) :], _get_best_trial(
            get_trials_before(len(candidates)), maximize
        )
        evaluations = {
            number: result
            for number, result in evaluations.items()
            if finished[number] is best_so_far
        }

    trials = get_trials_before(len(candidates))
    if len(trials) < len(candidates):
        raise SearchPaused(trials)
    if (best := _get_best_trial(trials, maximize)) is None:
        raise RuntimeError(f"none of the {len(trials)} trials completed") from next(
            iter(errors), None
        )
    return SearchResult(
        trials,
        best,
        lambda: evaluations.get(best.number) or evaluate(best.candidate, None),
    )


def _get_best_trial[C](trials: Sequence[Trial[C]], maximize: bool) -> Trial[C] | None:
    def get_signed_score(trial: Trial[C]) -> float:
        return (
            -math.inf if trial.score is None else trial.score * (1 if maximize else -1)
        )

    return max(
        (trial for trial in trials if trial.state == "complete"),
        key=get_signed_score,
        default=None,
    )
