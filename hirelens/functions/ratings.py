"""Behaviour-to-rating schemes.

An event's behaviour is turned into an explicit rating.  Matching is exact:
``Apply`` or `` view`` are not ``apply`` / ``view``.  A scheme either drops
behaviours it does not name (rating null) or gives them a fixed rating.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Ratings per behaviour for each named scheme, then the rating given to any other
# (or null) behaviour; None means such events get no rating.
SCHEMES: dict[str, tuple[dict[str, float], float | None]] = {
    "serving": ({"apply": 5, "search": 4, "like": 4, "view": 3, "ignore": 1, "dislike": 0, "hated": 0}, None),
    "pipeline": ({"apply": 5, "search": 4, "like": 4, "view": 3, "ignore": 1, "dislike": 0, "hated": 0}, 3),
    "retrieval": ({"apply": 5, "search": 4, "like": 4, "view": 3, "ignore": 1, "dislike": 0, "hated": 0}, 0),
    "signed": ({"apply": 5, "search": 4, "like": 4, "view": 3, "ignore": 0, "dislike": -3, "hated": -3}, None),
    "als": ({"apply": 5, "search": 4, "like": 4, "view": 3, "ignore": 2, "dislike": 0, "hated": 0}, None),
    "als_positive": ({"apply": 5, "search": 4, "like": 4, "view": 3}, None),
    "als_soft": ({"apply": 5, "search": 4, "like": 4, "view": 3, "ignore": 2, "dislike": 1, "hated": 1}, None),
    "skill": ({"apply": 5, "search": 4, "view": 3, "ignore": 2, "hated": 0}, None),
    "skill_positive": ({"apply": 5, "search": 4, "view": 3}, None),
    "entity": ({"apply": 5, "save": 4, "view": 3}, None),
}


def rating(behavior: Column | str, scheme: str = "serving") -> Column:
    """Rating (double) of ``behavior`` under ``scheme``; null where the scheme gives none."""
    if scheme not in SCHEMES:
        raise ValueError(f"unknown rating scheme {scheme!r}; known: {sorted(SCHEMES)}")
    table, other = SCHEMES[scheme]
    col = F.col(behavior) if isinstance(behavior, str) else behavior
    expr = None
    for name, value in table.items():
        cond = col == F.lit(name)
        expr = F.when(cond, F.lit(float(value))) if expr is None else expr.when(cond, F.lit(float(value)))
    return expr.otherwise(F.lit(None if other is None else float(other)).cast("double"))
