"""Hardware-location decomposition and the integer encodings of the model.

A location reads ``R<rack>[-M<midplane>][-(N|L)<node_no>][-(C|I)][:J<jid>]
[-U<uid>][-<channel>]``; each part is tried once, in that order, and only
taken when it is present right there.  Anything after the last part is
ignored.  A location that does not start with ``R`` and a digit has no
parts.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from rasflow.schemas import NODE_NO_LOWERCASE

# Java's \w and \d are ASCII-only, which is what the location grammar means.
LOCATION_RE = (
    "^R([0-9]+)"
    "(?:-M(\\w+))?"
    "(?:-([NL])(\\w+))?"
    "(?:-([CI]))?"
    "(?::J([0-9]+))?"
    "(?:-U([0-9]+))?"
    "(?:-([A-Z]))?"
)

LOCATION_PARTS = ["rack", "midplane", "node_type", "node_no", "control_IO", "jid", "uid", "channel"]


def names_rack(node: Column) -> Column:
    """Whether a location has a rack, and so any parts at all."""
    return node.rlike("^R[0-9]")


def location_parts(node: Column) -> Column:
    """The eight location parts as an array of text, in one pattern match.

    The anchored pattern rewrites the location into its groups joined by
    commas (no part can hold a comma; an absent part is empty) and a split
    separates them.  Null when the location does not start with R and a
    digit.
    """
    joined = F.regexp_replace(node, LOCATION_RE + "(?s:.*)", ",".join(f"${i}" for i in range(1, 9)))
    return F.when(names_rack(node), F.split(joined, ","))


def location_columns(parts: Column) -> dict[str, Column]:
    """The eight parts of a :func:`location_parts` array as nullable strings.

    Every group matches at least one character, so an empty part is absent.
    """
    return {name: F.nullif(F.get(parts, i), F.lit("")) for i, name in enumerate(LOCATION_PARTS)}


def digits_or_minus_one(part: Column) -> Column:
    """Base-10 integer of an all-ASCII-digit text, else -1 (also past int range)."""
    return F.coalesce(F.when(part.rlike("^[0-9]+$"), part.try_cast("int")), F.lit(-1))


def node_type_code(part: Column) -> Column:
    return F.when(part == "N", 0).when(part == "L", 1).otherwise(-1)


def control_io_code(part: Column, compat: bool = False) -> Column:
    """C is 0 and I is 1; with ``compat`` the I/O role is never recognised (-1)."""
    if compat:
        return F.when(part == "C", 0).otherwise(-1)
    return F.when(part == "C", 0).when(part == "I", 1).otherwise(-1)


def node_no_valid(part: Column) -> Column:
    """True for the single characters 0-9, A-F and the lower-case aliases."""
    lower = "".join(NODE_NO_LOWERCASE)
    return F.coalesce(part.rlike(f"^[0-9A-F{lower}]$"), F.lit(False))


def node_no_code(part: Column) -> Column:
    """Single hex digit (0-9, A-F, lower-case aliases) as its value, else -1."""
    expr = F.when(part.rlike("^[0-9A-F]$"), F.conv(part, 16, 10).cast("int"))
    for letter, value in NODE_NO_LOWERCASE.items():
        expr = expr.when(part == letter, F.lit(value))
    return F.coalesce(expr.otherwise(F.lit(None)), F.lit(-1))


def type_code(kind: Column) -> Column:
    return F.when(kind == "RAS", 1).otherwise(0)


def one_hot(value: Column, prefix: str, vocabulary: list[str]) -> dict[str, Column]:
    """Case-sensitive indicators; null or unknown values give all zeros."""
    return {f"{prefix}_{v}": value.eqNullSafe(F.lit(v)).cast("int") for v in vocabulary}
