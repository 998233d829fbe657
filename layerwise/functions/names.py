"""Header names to snake_case, as a Python function for schemas and as a Column for data.

The rule: trim; each run of white space or hyphens becomes one ``_``; split a run of capitals
from a following capital-then-lowercase pair (``GPAScore`` → ``GPA_Score``); split a lowercase
letter or digit from a following capital (``previousGPA`` → ``previous_GPA``); lower-case.
Every other character stays, so ``a_ b`` gives ``a__b`` and ``Caffeine (mg)`` gives
``caffeine_(mg)``. Applying the rule to its own output changes nothing.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Where a new word starts inside a name, as a place between two characters: before a capital that
# follows a lower-case letter or digit, and before the last capital of a run if a lower-case letter
# follows it.
WORD_START = r"(?<=[a-z\d])(?=[A-Z])|(?<=[A-Z])(?=[A-Z][a-z])"
GAP = r"[\s\-]+"


def snake_case(name: str) -> str:
    """snake_case one header name."""
    joined = "_".join(re.split(GAP, name.strip()))
    return "_".join(re.split(WORD_START, joined)).lower()


def snake_case_column(col: Column | str) -> Column:
    """The same rule as :func:`snake_case`, evaluated by Spark on a string column."""
    c = F.col(col) if isinstance(col, str) else col
    trimmed = F.regexp_replace(c, r"(?U)^\s+|\s+$", "")
    return F.lower(F.regexp_replace(F.regexp_replace(trimmed, "(?U)" + GAP, "_"),
                                    "(?U)" + WORD_START, "_"))


def snake_case_names(names: list[str]) -> list[str]:
    """snake_case a list of headers, failing when two headers map to one name."""
    seen: dict[str, str] = {}
    out = []
    for raw in names:
        clean = snake_case(raw)
        if clean in seen and seen[clean] != raw:
            raise ValueError(f"headers {seen[clean]!r} and {raw!r} both become {clean!r}")
        seen[clean] = raw
        out.append(clean)
    return out
