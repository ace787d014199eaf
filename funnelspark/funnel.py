"""The sales funnel as configuration, rendered as Spark column expressions.

A :class:`Funnel` lists the ordered stages, the lost stages, old spellings
that map onto current stage names, each stage's win probability and the
label used when a stage's conversion rate is reported. All lookups become
literal maps evaluated inside whole-stage code generation; values that are not
part of the funnel get a null rank and pass through every operator.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Funnel:
    # Stage names in funnel order; the list position is the stage's rank.
    stages: tuple[str, ...]
    # Stages that end a deal without a win.
    lost_stages: tuple[str, ...]
    # Old spelling -> current stage name.
    aliases: tuple[tuple[str, str], ...]
    # Win probability in percent for each stage name (lost stages included).
    probabilities: tuple[tuple[str, int], ...]
    # Report label of the move out of each reported stage.
    labels: tuple[tuple[str, str], ...]
    # Ranks whose conversion rates are reported.
    reported_ranks: tuple[int, ...] = field(default=(1, 2, 3, 4, 5, 6))
    # Field kinds that mark the creation of a deal in the history log.
    creation_fields: tuple[str, ...] = field(
        default=("created", "Created by lead convert", "opportunityCreatedFromLead"))
    # Fields the classifier labels 'opp_created' (the log itself writes 'created',
    # which therefore stays a 'stage_change'; the rates never depend on it).
    opp_created_events: tuple[str, ...] = field(
        default=("Created by lead convert", "Created.", "opportunityCreatedFromLead"))
    stage_field: str = "StageName"
    fill_value: str = "Created"

    # ---- plain-Python views -------------------------------------------------
    @property
    def won_stage(self) -> str:
        return self.stages[-1]

    @property
    def last_rank(self) -> int:
        return len(self.stages) - 1

    @property
    def reported_stages(self) -> list[str]:
        return [self.stages[r] for r in self.reported_ranks]

    @property
    def closed_stages(self) -> tuple[str, ...]:
        return (self.won_stage,) + tuple(self.lost_stages)

    @property
    def history_fields(self) -> tuple[str, ...]:
        return (self.stage_field,) + tuple(self.creation_fields)

    def rank_of(self, stage: str) -> int | None:
        return self.stages.index(stage) if stage in self.stages else None

    def label_of(self, stage: str) -> str | None:
        return dict(self.labels).get(stage)

    def probability_of(self, stage: str) -> int | None:
        return dict(self.probabilities).get(stage)

    # ---- column expressions ---------------------------------------------------
    def _map(self, pairs) -> Column:
        flat = []
        for k, v in pairs:
            flat += [F.lit(k), F.lit(v)]
        return F.create_map(*flat)

    def rank(self, col: Column) -> Column:
        """Funnel rank of a stage value; null for any other value."""
        return F.try_element_at(self._map((s, i) for i, s in enumerate(self.stages)), col)

    def probability(self, col: Column) -> Column:
        return F.try_element_at(self._map(self.probabilities), col)

    def label(self, col: Column) -> Column:
        return F.try_element_at(self._map(self.labels), col)

    def canonical(self, col: Column) -> Column:
        """Map old spellings onto current stage names; everything else unchanged."""
        return F.coalesce(F.try_element_at(self._map(self.aliases), col), col)

    def transition_kind(self, old: Column, new: Column) -> Column:
        """'lost', 'other' (a value outside the funnel), 'advance', 'skip', 'regress' or 'same'."""
        o, n = self.rank(old), self.rank(new)
        return (F.when(new.isin(list(self.lost_stages)), F.lit("lost"))
                .when(o.isNull() | n.isNull(), F.lit("other"))
                .when(n == o + 1, F.lit("advance")).when(n > o + 1, F.lit("skip"))
                .when(n < o, F.lit("regress")).otherwise(F.lit("same")))

    def stage_name_of_rank(self, rank_col: Column) -> Column:
        return F.element_at(F.array(*[F.lit(s) for s in self.stages]), rank_col + F.lit(1))

    def reported_array(self) -> Column:
        """Array of (rank, stage, label) structs of the reported stages."""
        return F.array(*[
            F.struct(F.lit(r).alias("rank"), F.lit(self.stages[r]).alias("stage"),
                     F.lit(self.label_of(self.stages[r])).alias("label"))
            for r in self.reported_ranks])


# The default funnel. Stage order, probabilities (percent) and report labels are
# the values the published reports use; lost stages have probability 0.
DEFAULT_FUNNEL = Funnel(
    stages=("Prospect", "Qualified", "Buying Process id.", "Short List", "Chosen Vendor",
            "Negotiation/Review", "PO In Progress", "Closed Won"),
    lost_stages=("Closed Lost", "Closed Deferred"),
    aliases=(("Qualification", "Qualified"), ("Prospecting", "Prospect")),
    probabilities=(("Prospect", 10), ("Qualified", 20), ("Buying Process id.", 40),
                   ("Short List", 50), ("Chosen Vendor", 70), ("Negotiation/Review", 80),
                   ("PO In Progress", 90), ("Closed Won", 100), ("Closed Lost", 0),
                   ("Closed Deferred", 0)),
    labels=(("Qualified", "Qualified to Buying Process Id."),
            ("Buying Process id.", "Buying Process Id. to Short List"),
            ("Short List", "Short List to Chosen Vendor"),
            ("Chosen Vendor", "Chosen Vendor to Negotiation/Review"),
            ("Negotiation/Review", "Negotiation/Review to PO In Progress"),
            ("PO In Progress", "PO In Progress to Closed Won")),
)
