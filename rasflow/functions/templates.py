"""Template matching expressions.

A template is text in which each ``<*>`` stands for any run of characters
(possibly empty) and every other character stands for itself.  A content
matches a template when the whole content fits it.  The dictionary is small
and static, so it is collected once and compiled into one flat ``CASE``
whose branches are tried in file order; the first match wins.

Each template becomes a SQL ``LIKE`` pattern (``%`` for the wildcard, with
``%``, ``_`` and ``\\`` escaped).  Catalyst turns literal and single-wildcard
patterns into plain equality / prefix / suffix / containment tests and only
the rest into regular expressions.  To keep the per-row cost flat as the
dictionary grows, branches are grouped by the first word of the template's
literal prefix: a row only tries the templates whose first word equals its
own, plus the templates that can start with anything.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

# Template dictionaries mark a wildcard with "<*>"; some write it "[*]".
WILDCARD = "<*>"
BRACKET_WILDCARD = "[*]"


@dataclass(frozen=True)
class Template:
    template_id: str
    template: str
    ordinal: int
    wildcard: str = WILDCARD

    @property
    def event_id(self) -> int:
        return event_number(self.template_id)

    @property
    def pieces(self) -> list[str]:
        return self.template.split(self.wildcard)

    @property
    def n_wildcards(self) -> int:
        return len(self.pieces) - 1


def event_number(template_id: str) -> int:
    """The integer written after the last ``E`` of a template id."""
    tail = template_id.rsplit("E", 1)[-1]
    return int(tail)


def like_pattern(template: str, wildcard: str = WILDCARD) -> str:
    """SQL LIKE pattern (escape character ``\\``) for a template."""
    def esc(piece: str) -> str:
        return piece.replace("\\", "\\\\").replace("%", "\\%").replace("_", "\\_")
    return "%".join(esc(p) for p in template.split(wildcard))


def _java_quote(piece: str) -> str:
    # A backslash before any ASCII punctuation is a literal in Java regexes.
    return "".join("\\" + c if (c.isascii() and not c.isalnum() and c != " ") else c for c in piece)


def capture_regex(template: str, wildcard: str = WILDCARD) -> str:
    """Anchored Java regex with one lazy group per wildcard.

    Lazy groups make each wildcard in turn take the shortest text that still
    lets the whole content match; the last one takes what remains.
    """
    return "(?s)^" + "(.*?)".join(_java_quote(p) for p in template.split(wildcard)) + "\\z"


def _first_word(template: Template) -> str | None:
    """First space-delimited word of the literal prefix, when the prefix
    contains a space (so any matching content starts with that word)."""
    prefix = template.pieces[0]
    if " " not in prefix:
        return None
    word = prefix.split(" ", 1)[0]
    return word or None


def sql_string(text: str) -> str:
    """A Spark SQL string literal holding exactly ``text``."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def match_ordinal(content: str, templates: list[Template]) -> Column:
    """Ordinal of the first template (in file order) matching the whole of
    column ``content``; null if none.

    The expression is written as one SQL ``CASE`` and parsed once, which
    keeps building it cheap however large the dictionary is.
    """
    ordered = sorted(templates, key=lambda t: t.ordinal)
    c = f"`{content}`"

    def chain(ts: list[Template]) -> str:
        if not ts:
            return "CAST(NULL AS INT)"
        whens = " ".join(f"WHEN {c} LIKE {sql_string(like_pattern(t.template, t.wildcard))} THEN {t.ordinal}" for t in ts)
        return f"CASE {whens} ELSE CAST(NULL AS INT) END"

    groups: dict[str, list[Template]] = {}
    anywhere: list[Template] = []
    for t in ordered:
        w = _first_word(t)
        if w is None:
            anywhere.append(t)
        else:
            groups.setdefault(w, []).append(t)
    if len(groups) <= 1:
        return F.expr(chain(ordered))
    whens = " ".join(
        f"WHEN substring_index({c}, ' ', 1) = {sql_string(word)} "
        f"THEN {chain(sorted(members + anywhere, key=lambda t: t.ordinal))}"
        for word, members in groups.items())
    return F.expr(f"CASE {whens} ELSE {chain(anywhere)} END")


def _sql_value(v) -> str:
    if v is None:
        return "NULL"
    if isinstance(v, str):
        return sql_string(v)
    return str(int(v))


def _by_ordinal(templates: list[Template], value) -> Column:
    """Literal array indexed by ordinal (gaps hold null), for O(1) lookups."""
    size = max(t.ordinal for t in templates) + 1
    slots = [None] * size
    for t in templates:
        slots[t.ordinal] = value(t)
    return F.expr("array(" + ", ".join(_sql_value(v) for v in slots) + ")")


def ordinal_to_event_id(ordinal: Column, templates: list[Template]) -> Column:
    """Map a matched ordinal to its numeric event id (0 for no match)."""
    if not templates:
        return F.lit(0)
    ids = _by_ordinal(templates, lambda t: t.event_id).cast("array<int>")
    return F.coalesce(F.get(ids, ordinal), F.lit(0))


def ordinal_to_template_id(ordinal: Column, templates: list[Template]) -> Column:
    if not templates:
        return F.lit(None).cast("string")
    ids = _by_ordinal(templates, lambda t: t.template_id).cast("array<string>")
    return F.get(ids, ordinal)


def capture_params(content: str, ordinal: str, templates: list[Template]) -> Column:
    """Texts under each wildcard of the matched template, left to right.

    An empty list for a template without wildcards, null when nothing
    matched.  One generic expression serves every template: the capture
    pattern and the number of wildcards are looked up by ordinal, so the
    expression does not grow with the dictionary.
    """
    if not templates:
        return F.lit(None).cast("array<string>")
    patterns = _by_ordinal(templates, lambda t: capture_regex(t.template, t.wildcard)).cast("array<string>")
    counts = _by_ordinal(templates, lambda t: t.n_wildcards).cast("array<int>")
    c, o = F.col(content), F.col(ordinal)
    k = F.get(counts, o)
    rx = F.get(patterns, o)
    captured = F.transform(F.sequence(F.lit(1), F.greatest(k, F.lit(1))),
                           lambda i: F.call_function("regexp_extract", c, rx, i))
    return (F.when(o.isNull(), F.lit(None).cast("array<string>"))
            .when(k == 0, F.array().cast("array<string>"))
            .otherwise(captured))
