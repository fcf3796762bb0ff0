"""Registry of the plan function and raw input tables for each result set."""

from collections.abc import Callable, Collection, Iterable
from functools import partial
from threading import Lock
from typing import NamedTuple

from pyspark.sql import DataFrame

from seasonstats.plans import batter, fielder, pitcher, runner, team, versus
from seasonstats.plans.documents import player_index
from seasonstats.plans.result_sets import (
    BATTER_DAYS,
    BATTER_INDEX,
    BATTER_SEASONS,
    BATTER_SPLITS,
    CLUB_SHEETS,
    FIELDER_SEASONS,
    MATCHUP_BATTERS,
    MATCHUP_PITCHERS,
    MATCHUPS,
    PITCHER_DAYS,
    PITCHER_INDEX,
    PITCHER_SEASONS,
    PITCHER_SPLITS,
    RUNNER_SEASONS,
)
from seasonstats.sinks.store import ResultSet
from seasonstats.sources.records import RawTableReader
from seasonstats.sources.schemas import (
    BASE_RUNNING,
    BATTERS,
    FIELDING,
    PITCHERS,
    TEAM_YEARLY,
    VERSUS,
    RawTable,
)
from seasonstats.workspace import materialize

Inputs = dict[RawTable, DataFrame]


class PlanSpec(NamedTuple):
    """A plan function and its input tables, in argument order."""

    plan: Callable[..., DataFrame]
    tables: tuple[RawTable, ...]

    # Whether a document aggregates multiple rows. If not, newly loaded rows determine all changes.
    rolls_up: bool = False

    # Upstream result set whose documents are passed to the plan before the tables.
    drawn_from: ResultSet | None = None


def _build_index_spec(
    result_set: ResultSet, seasons: ResultSet, games: RawTable
) -> PlanSpec:
    plan = partial(player_index, result_set)
    return PlanSpec(plan, (games, FIELDING), rolls_up=True, drawn_from=seasons)


_BATTING_TABLES = (BATTERS.sheets, BATTERS.games, TEAM_YEARLY)
_PITCHING_TABLES = (PITCHERS.sheets, PITCHERS.games, TEAM_YEARLY)

PLAN_SPECS = {
    FIELDER_SEASONS: PlanSpec(fielder.season_documents, (FIELDING,)),
    RUNNER_SEASONS: PlanSpec(runner.season_documents, (BASE_RUNNING,)),
    **{
        result_set: PlanSpec(partial(team.sheet_documents, result_set), (TEAM_YEARLY,))
        for result_set in CLUB_SHEETS
    },
    BATTER_SEASONS: PlanSpec(batter.season_documents, _BATTING_TABLES, rolls_up=True),
    BATTER_DAYS: PlanSpec(batter.daily_documents, (BATTERS.games,)),
    BATTER_SPLITS: PlanSpec(batter.split_documents, (BATTERS.splits,)),
    PITCHER_SEASONS: PlanSpec(
        pitcher.season_documents, _PITCHING_TABLES, rolls_up=True
    ),
    PITCHER_DAYS: PlanSpec(pitcher.daily_documents, (PITCHERS.games,)),
    PITCHER_SPLITS: PlanSpec(pitcher.split_documents, (PITCHERS.splits,)),
    BATTER_INDEX: _build_index_spec(BATTER_INDEX, BATTER_SEASONS, BATTERS.games),
    PITCHER_INDEX: _build_index_spec(PITCHER_INDEX, PITCHER_SEASONS, PITCHERS.games),
    MATCHUPS: PlanSpec(versus.matchup_documents, (VERSUS,)),
    MATCHUP_PITCHERS: PlanSpec(
        partial(versus.player_list, MATCHUP_PITCHERS), (VERSUS,)
    ),
    MATCHUP_BATTERS: PlanSpec(partial(versus.player_list, MATCHUP_BATTERS), (VERSUS,)),
}


def _tables(result_set: ResultSet) -> tuple[RawTable, ...]:
    spec = PLAN_SPECS[result_set]
    return spec.tables + (_tables(spec.drawn_from) if spec.drawn_from else ())


def read_inputs(reader: RawTableReader, targets: Iterable[ResultSet]) -> Inputs:
    """Read the input tables of the target result sets, listing and validating each table once.

    Columns not declared in a schema are also read, and the plans pass them on to the documents.
    """
    tables = list(
        dict.fromkeys(table for target in targets for table in _tables(target))
    )
    return dict(zip(tables, reader.read_all(*tables, undeclared=True)))


class ResultSetBuilder:
    """Thread-safe builder for the target result sets. Shared dependencies are computed once."""

    def __init__(self, inputs: Inputs, targets: Collection[ResultSet]):
        self._inputs = inputs
        dependencies = {PLAN_SPECS[target].drawn_from for target in targets}
        self._locks = {target: Lock() for target in targets if target in dependencies}
        self._saved: dict[ResultSet, DataFrame] = {}

    def build(self, result_set: ResultSet) -> DataFrame:
        if result_set not in self._locks:
            return self._plan(result_set)
        with self._locks[result_set]:
            if result_set not in self._saved:
                self._saved[result_set] = materialize(self._plan(result_set))
            return self._saved[result_set]

    def _plan(self, result_set: ResultSet) -> DataFrame:
        spec = PLAN_SPECS[result_set]
        upstream_dfs = [self.build(spec.drawn_from)] if spec.drawn_from else []
        return spec.plan(*upstream_dfs, *(self._inputs[table] for table in spec.tables))


def build(result_set: ResultSet, inputs: Inputs) -> DataFrame:
    """Build the documents for a single result set."""
    return ResultSetBuilder(inputs, [result_set]).build(result_set)
