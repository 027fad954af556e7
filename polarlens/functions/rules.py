"""Default rule sets: hashtag selection terms, topic labels and topic rules.

Every rule is a case-insensitive substring test on a hashtag's text.  The
values are kept as plain data so a caller can pass other rules to any
operator; the defaults below are the ones the analysis is defined with.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from polarlens.functions.text import lower_per_char

# The 23 hashtag selection terms, lower case, in their natural order.
SELECTION_TERMS: tuple[str, ...] = (
    "deepstatevirus",
    "deepstatefauci",
    "deepstatevaccine",
    "qanon",
    "agenda21",
    "ccpvirus",
    "climatechangehoax",
    "globalwarminghoax",
    "chinaliedpeopledied",
    "5gcoronavirus",
    "sorosvirus",
    "maga",
    "wwg1wga",
    "chemtrails",
    "flatearth",
    "moonlandinghoax",
    "moonhoax",
    "911truth",
    "911insidejob",
    "illuminati",
    "reptilians",
    "pizzagateisreal",
    "pedogateisreal",
)

# The 14 topic labels, numbered from 1 in this order.  The fourth label ends
# in a blank on purpose: it is stored exactly like this.
TOPIC_LABELS: tuple[str, ...] = (
    "Deepstate",
    "Qanon",
    "New World Order",
    "The virus escaped from a Chinese lab ",
    "Global Warming is HOAX",
    "COVID19 and microchipping",
    "COVID19 is spreaded by 5G",
    "Moon landing is fake",
    "9/11 was an inside job",
    "Pizzagate conspiracy theory",
    "Chemtrails",
    "FlatEarth",
    "Illuminati",
    "Reptilian conspiracy theory",
)

# Ordered classification rules: (topic id, lower-case terms).  The first
# rule whose term occurs in a hashtag decides that hashtag's topic.
TOPIC_RULES: tuple[tuple[int, tuple[str, ...]], ...] = (
    (1, ("deepstate",)),
    (2, ("qanon", "maga", "wwg1wga")),
    (3, ("agenda21",)),
    (4, ("ccpvirus", "chinaliedpeopledied")),
    (5, ("climatechangehoax", "globalwarminghoax")),
    (6, ("sorosvirus", "billgates")),
    (7, ("5gcoronavirus",)),
    (8, ("moonhoax", "moonlandinghoax")),
    (9, ("911",)),
    (10, ("pizzagate", "pedogate")),
    (11, ("chemtrails",)),
    (12, ("flatearth",)),
    (13, ("illuminati",)),
    (14, ("reptilians",)),
)

# A score is extreme when its absolute value is strictly above this.
EXTREME_THRESHOLD = 0.5

# Number of rows kept per topic in the ranked reports.
TOP_K = 10


@dataclass(frozen=True)
class Rules:
    """Parameters of one analysis run."""

    selection_terms: tuple[str, ...] = SELECTION_TERMS
    topic_labels: tuple[str, ...] = TOPIC_LABELS
    topic_rules: tuple[tuple[int, tuple[str, ...]], ...] = TOPIC_RULES
    threshold: float = EXTREME_THRESHOLD
    top_k: int = TOP_K
    extra: dict = field(default_factory=dict)

    def __post_init__(self) -> None:
        if not self.selection_terms:
            raise ValueError("at least one selection term is needed")
        ids = [topic for topic, _ in self.topic_rules]
        if len(set(ids)) != len(ids):
            raise ValueError("each topic may have one rule")
        for topic, terms in self.topic_rules:
            if not 1 <= topic <= len(self.topic_labels):
                raise ValueError(f"rule topic {topic} has no label")
            if not terms:
                raise ValueError(f"rule of topic {topic} has no term")


DEFAULT_RULES = Rules()


def contains_any(value: Column, terms) -> Column:
    """True when the lower-cased value contains one of the (lower-case) terms.

    NULL values give NULL, which every filter treats as false.
    """
    lowered = lower_per_char(value)
    return reduce(lambda a, b: a | b, [lowered.contains(F.lit(t.lower())) for t in terms])


def topic_of(value: Column, rules=TOPIC_RULES) -> Column:
    """Topic id of the first rule whose term occurs in the value, else NULL."""
    lowered = lower_per_char(value)
    expr = None
    for topic, terms in rules:
        cond = reduce(lambda a, b: a | b, [lowered.contains(F.lit(t.lower())) for t in terms])
        expr = F.when(cond, F.lit(topic)) if expr is None else expr.when(cond, F.lit(topic))
    return expr.cast("int")
