"""State machine validation: accept or reject each event based on its entity's current state."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, when

from recordloom.operators.events import (
    INVENTORY_FAILED,
    INVENTORY_RESERVED,
    ORDER_CANCELLED,
    ORDER_SUBMITTED,
)
from recordloom.plans.joins import lookup
from recordloom.plans.lineage import materialize


@dataclass(frozen=True)
class Lifecycle:
    """A state machine defined by an initial state and a mapping from (state, event type) to the next state.

    Transitions must be acyclic. States with no outgoing transitions are terminal.
    """

    initial: str
    transitions: Mapping[tuple[str, str], str]

    def longest_run(self) -> int:
        """Return the maximum number of transitions from the initial state."""
        states = {self.initial}
        for steps in range(len(self.transitions) + 1):
            states = {
                target
                for (source, _), target in self.transitions.items()
                if source in states
            }
            if not states:
                return steps
        raise ValueError("a lifecycle cannot return to a state that it has left")

    def concerns(self, event_type: Column) -> Column:
        """Return whether the event type triggers a transition from any state."""
        return event_type.isin(sorted({trigger for _, trigger in self.transitions}))

    def next_state(self, state: Column, event_type: Column) -> Column:
        """Return the state after an event, or null if the transition is not allowed."""
        edges = self.transitions.items()
        return coalesce(
            *(
                when((state == src) & (event_type == trigger), dst)
                for (src, trigger), dst in edges
            )
        )


RESERVATION_LIFECYCLE = Lifecycle(
    initial="Pending",
    transitions={
        ("Pending", ORDER_SUBMITTED): "Running",
        ("Pending", ORDER_CANCELLED): "Failed",
        ("Running", INVENTORY_RESERVED): "Completed",
        ("Running", INVENTORY_FAILED): "Failed",
        ("Running", ORDER_CANCELLED): "Failed",
    },
)


def check_transitions(
    events: DataFrame,
    key: str,
    order_by: Sequence[str],
    lifecycle: Lifecycle,
    start: Column | None = None,
) -> DataFrame:
    """Return the lifecycle's events with ``accepted``, ``state_before``, ``state_after`` and ``is_terminal`` added.

    An entity's next accepted event is the earliest one after its last transition that is valid in its current state.
    This takes one aggregation per step of the longest path, regardless of how many events are rejected. Entities
    begin in the ``start`` state, falling back to the lifecycle's initial state if it is omitted or null.
    """
    position = struct(*order_by)
    annotated = relevant = materialize(
        events.filter(lifecycle.concerns(col("event_type")))
    )
    state_before = state_after = state = coalesce(lit(start), lit(lifecycle.initial))
    is_later = lit(True)

    step_cols = [f"_move_{step}" for step in range(lifecycle.longest_run())]
    for step, name in enumerate(step_cols):
        target = lifecycle.next_state(state, col("event_type"))
        candidate = when(
            is_later & target.isNotNull(),
            struct(position.alias("position"), target.alias("state")),
        )
        annotated = lookup(
            relevant,
            annotated.groupBy(key, *step_cols[:step]).agg(F.min(candidate).alias(name)),
            key,
        )
        transition = col(name)
        state_before = when(
            position > transition["position"], transition["state"]
        ).otherwise(state_before)
        state_after = when(
            position >= transition["position"], transition["state"]
        ).otherwise(state_after)
        state = transition["state"]
        is_later = position > transition["position"]

    return annotated.select(
        *events.columns,
        (state_before != state_after).alias("accepted"),
        state_before.alias("state_before"),
        state_after.alias("state_after"),
        (~state_after.isin(*{source for source, _ in lifecycle.transitions})).alias(
            "is_terminal"
        ),
    )
