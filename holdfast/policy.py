"""The five action segments and their retention strategies."""

from __future__ import annotations

from dataclasses import dataclass

PERSUADABLES = "Persuadables"
SURE_THINGS = "Sure Things"
SLEEPING_DOGS = "Sleeping Dogs"
LOST_CAUSES = "Lost Causes"
LOW_VALUE_STABLE = "Low Value Stable"
SEGMENTS = (PERSUADABLES, SURE_THINGS, SLEEPING_DOGS, LOST_CAUSES, LOW_VALUE_STABLE)


@dataclass(frozen=True)
class Strategy:
    """The retention strategy for one segment.

    ``idle_days`` is the number of days after a user's last activity when contact is due. If unset,
    the user can be contacted immediately.
    """

    segment: str
    action: str
    channel: str
    timing: str
    budget_priority: str
    may_contact: bool = True
    idle_days: int | None = None


# The retention policy. Stable low-value users need no action, so they have no entry.
RETENTION_POLICY = (
    Strategy(
        PERSUADABLES,
        "Offer 5-10% cashback or a bonus",
        "Push + In-App",
        "Day 14 after last activity",
        "HIGH",
        idle_days=14,
    ),
    Strategy(SURE_THINGS, "Upsell other products", "In-App only", "Anytime", "LOW"),
    Strategy(SLEEPING_DOGS, "Do not contact", "None", "N/A", "ZERO", may_contact=False),
    Strategy(
        LOST_CAUSES,
        "Send an exit survey only",
        "Email",
        "Day 45+",
        "MINIMAL",
        idle_days=45,
    ),
)
POLICY_SEGMENTS = tuple(strategy.segment for strategy in RETENTION_POLICY)
CONTACTABLE_SEGMENTS = tuple(s.segment for s in RETENTION_POLICY if s.may_contact)
