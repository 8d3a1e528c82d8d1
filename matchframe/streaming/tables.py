"""Streaming jobs that incrementally update league standings and team form."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from matchframe.functions.outcomes import PointScheme
from matchframe.operators.corrections import (
    apply_decisions,
    decided_matches,
    deciding_events,
    usable_events,
)
from matchframe.operators.form import current_form
from matchframe.operators.sides import (
    MEASURES,
    TEAM_SEASON,
    both_sides,
    season_totals,
    team_date_totals,
)
from matchframe.operators.skew import HotKeys
from matchframe.operators.standings import rank_totals, standings
from matchframe.runtime import materialize_with_metrics
from matchframe.schemas import CLEANED_MATCHES_SCHEMA, RESULT_FEED_SCHEMA
from matchframe.sources.schemes import fix_scheme
from matchframe.streaming.batches import (
    AVAILABLE_NOW,
    MATCH_BUCKET_SQL,
    BatchLog,
    MatchLookup,
    TriggerConfig,
    open_live_table,
)

TEAM_BUCKETS = 4


def _compute_team_deltas(matches: DataFrame, sign: int) -> DataFrame:
    return both_sides(matches).selectExpr(
        *TEAM_SEASON,
        f"{sign}L AS played",
        *[f"{sign} * {name} AS {name}" for name in MEASURES],
    )


class LiveStandings:
    """Maintains league standings, seeded from an archive and updated as results, corrections and withdrawals arrive."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder
        self.table = open_live_table(spark, f"{folder}/standings", "season")
        self.archive = open_live_table(spark, f"{folder}/archive", MATCH_BUCKET_SQL)
        self.decisions = BatchLog(
            open_live_table(spark, f"{folder}/decisions", MATCH_BUCKET_SQL),
            deciding_events,
        )

    def start(
        self,
        feed_path: str,
        load_archive: Callable[[], DataFrame],
        trigger: TriggerConfig = AVAILABLE_NOW,
        scheme: PointScheme | None = None,
    ) -> StreamingQuery:
        """Start consuming the feed. The first run calls ``load_archive`` and stores the result bucketed by match ID."""
        update = partial(self.update, fix_scheme(self.spark, self.folder, scheme))
        if self.table.version() is None:
            self.archive.replace(load_archive(), version=0)
            self.table.replace(standings(self.archive.read()))
        return trigger.start_updates(
            trigger.read(self.spark, feed_path, RESULT_FEED_SCHEMA), self.folder, update
        )

    def read(self) -> DataFrame:
        """Return the current standings."""
        return self.table.read()

    def update(self, scheme: PointScheme, events: DataFrame, batch_id: int) -> None:
        """Retract the previous results of the micro-batch's matches, apply the current ones and re-rank affected seasons."""
        new_events = self.decisions.record(usable_events(events, scheme), batch_id)
        lookup = MatchLookup(new_events)
        previous_events = lookup.in_log(self.decisions, batch_id - 1)
        previous_matches = apply_decisions(
            lookup.in_table(self.archive), deciding_events(previous_events)
        )
        current_matches = decided_matches(
            deciding_events(previous_events.unionByName(new_events))
        )
        deltas, metrics = materialize_with_metrics(
            season_totals(
                _compute_team_deltas(previous_matches, -1).union(
                    _compute_team_deltas(current_matches, 1)
                )
            ),
            seasons="collect_set(season)",
        )
        # Version 0 holds the archive's standings, so batch n reads version n and writes version n + 1.
        previous_totals = self.table.read(metrics["seasons"], version=batch_id).drop(
            "rank"
        )
        totals = season_totals(previous_totals.unionByName(deltas)).filter("played > 0")
        self.table.replace(
            rank_totals(totals), metrics["seasons"], version=batch_id + 1
        )


class LiveForm:
    """Maintains each team's current totals, form and streak, accounting for late-arriving results.

    Each season's teams are hashed into ``team_buckets`` buckets, and a micro-batch reads only the buckets of its teams.
    """

    def __init__(
        self, spark: SparkSession, folder: str, team_buckets: int = TEAM_BUCKETS
    ):
        self.spark, self.folder = spark, folder
        bucket_sql = f"concat_ws('_', season, pmod(xxhash64(team), {team_buckets}))"
        self.table = open_live_table(spark, f"{folder}/form", bucket_sql)
        self.entries = BatchLog(
            open_live_table(spark, f"{folder}/entries", bucket_sql), team_date_totals
        )

    def start(
        self,
        source_path: str,
        trigger: TriggerConfig = AVAILABLE_NOW,
        scheme: PointScheme | None = None,
    ) -> StreamingQuery:
        """Start consuming the stream of cleaned matches."""
        update = partial(self.update, fix_scheme(self.spark, self.folder, scheme))
        return trigger.start_updates(
            trigger.read(self.spark, source_path, CLEANED_MATCHES_SCHEMA),
            self.folder,
            update,
        )

    def read(self) -> DataFrame:
        """Return the current form, one row per season and team."""
        return self.table.read()

    def update(self, scheme: PointScheme, matches: DataFrame, batch_id: int) -> None:
        """Recompute form for the teams in the micro-batch from their season's entries.

        A late result can split or merge streaks anywhere in a season, so all entries are kept as state.
        They are stored in a table rather than in per-key in-memory state, where a hot key would overload one task.
        """
        new_entries = self.entries.record(
            both_sides(matches.filter("date IS NOT NULL")), batch_id
        )
        team_keys = new_entries.selectExpr(*TEAM_SEASON, "true AS plays").distinct()
        teams, metrics = materialize_with_metrics(
            team_keys, buckets=f"collect_set({self.table.part})"
        )
        buckets = metrics["buckets"]
        entries = self.entries.through(batch_id, buckets)
        team_entries = (
            HotKeys.find(entries, TEAM_SEASON)
            .left_join(entries, teams, TEAM_SEASON, deal_by="date")
            .filter("plays")
        )
        form = current_form(team_entries, scheme=scheme, rows=entries.count())
        if batch_id:
            form = form.unionByName(
                self.table.read(buckets, version=batch_id - 1).join(
                    teams, TEAM_SEASON, "anti"
                )
            )
        self.table.replace(form, buckets, version=batch_id)
