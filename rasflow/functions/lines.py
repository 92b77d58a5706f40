"""Column expressions that structure one RAS log line.

A line reads ``<epoch> <yyyy.MM.dd> <node> <yyyy-MM-dd-HH.mm.ss.f> [<node>]
<RAS|NULL> <component> <level> [content]``.  The type marker splits it into
a head (epoch, date, node, time, repeated node) and a tail (component,
level, content):

* a line holding `` RAS `` exactly once (non-overlapping count) is split at
  it and typed ``RAS``; two or more occurrences reject the line;
* otherwise one or three non-overlapping `` NULL `` markers split it at the
  last of them (scanning left to right) and type it ``NULL``; any other
  count rejects it.

Everything here is plain string search plus anchored Java regexes, so it
stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from rasflow.functions.text import ASCII_WS

WS = ASCII_WS
NON_WS = "[^ \\t\\n\\x0B\\f\\r]"

# Head: epoch, date, node, time and an optional repeated node; later tokens
# are ignored.  ASCII digits only.
HEAD_RE = (
    f"^([0-9]+){WS}+([0-9]{{4}}\\.[0-9]{{2}}\\.[0-9]{{2}}){WS}+({NON_WS}+){WS}+"
    f"([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}-[0-9]{{2}}\\.[0-9]{{2}}\\.[0-9]{{2}}\\.[0-9]+)"
    f"(?:{WS}+({NON_WS}+))?"
)
# Tail: component and level tokens, optional whitespace, then the rest.
TAIL_RE = f"(?s)^({NON_WS}+){WS}+({NON_WS}+){WS}*(.*)$"

RAS = " RAS "
NULL = " NULL "


def _marker_split(line: Column) -> tuple[Column, Column, Column]:
    """Return (type, head, tail); all three are null when the marker rule fails."""
    # Non-overlapping occurrences, counted from how much a replace-all removes.
    n_ras = (F.length(line) - F.length(F.replace(line, F.lit(RAS), F.lit("")))) / len(RAS)
    n_null = (F.length(line) - F.length(F.replace(line, F.lit(NULL), F.lit("")))) / len(NULL)
    p_ras = F.instr(line, RAS)
    p1 = F.instr(line, NULL)
    p2 = F.call_function("locate", F.lit(NULL), line, p1 + len(NULL))
    p3 = F.call_function("locate", F.lit(NULL), line, p2 + len(NULL))
    split_at = (F.when(n_ras == 1, p_ras)
                .when(n_ras > 1, F.lit(None))
                .when(n_null == 1, p1)
                .when(n_null == 3, p3))
    marker_len = F.when(n_ras == 1, F.lit(len(RAS))).otherwise(F.lit(len(NULL)))
    kind = F.when(split_at.isNotNull(), F.when(n_ras == 1, F.lit("RAS")).otherwise(F.lit("NULL")))
    head = F.when(split_at.isNotNull(), F.substring(line, F.lit(1), split_at - 1))
    tail = F.when(split_at.isNotNull(), F.substr(line, split_at + marker_len))
    return kind, head, tail


def structure_stages(line: Column) -> list[dict[str, Column]]:
    """Projections, applied in order, that add the nine fields and ``reject_stage``.

    ``reject_stage`` is ``marker``, ``tail`` or ``head`` for lines that
    cannot be structured (date validity is checked separately) and null for
    structured lines.  Head and tail are each matched once: the anchored
    pattern rewrites the text into its groups joined by a tab (a tab cannot
    occur inside a token), which a plain split then separates.  Helper
    columns start with ``_``.
    """
    kind, head, tail = _marker_split(line)
    # One pattern pass per part: a match is rewritten to a start mark and its
    # groups joined by tabs; only a text that does not match comes back unchanged.
    mark = "\u0001"
    head_out = F.regexp_replace(F.col("_head"), HEAD_RE + "(?s:.*)", mark + "$1\t$2\t$3\t$4\t$5")
    tail_out = F.regexp_replace(F.col("_tail"), TAIL_RE, mark + "$1\t$2\t$3")
    head_ok = F.col("_head_out") != F.col("_head")
    tail_ok = F.col("_tail_out") != F.col("_tail")
    split_head = F.split(F.substr(F.col("_head_out"), F.lit(2)), "\t")
    split_tail = F.split(F.substr(F.col("_tail_out"), F.lit(2)), "\t", 3)

    def h(i: int) -> Column:
        return F.get(F.col("_h"), i)

    def t(i: int) -> Column:
        return F.get(F.col("_t"), i)

    node = h(2)
    repeated = F.nullif(h(4), F.lit(""))
    stage = (F.when(line.isNull() | F.col("_kind").isNull(), F.lit("marker"))
             .when(~F.col("_tail_ok"), F.lit("tail"))
             .when(~F.col("_head_ok"), F.lit("head")))
    return [
        {"_kind": kind, "_head": head, "_tail": tail},
        {"_head_out": head_out, "_tail_out": tail_out},
        {"_tail_ok": F.coalesce(tail_ok, F.lit(False)), "_head_ok": F.coalesce(head_ok, F.lit(False)),
         "_h": F.when(head_ok, split_head), "_t": F.when(tail_ok, split_tail)},
        {"reject_stage": stage, "timestamp": h(0), "date": h(1), "node": node, "time": h(3),
         "nodeRepeat": F.when((node == "-") | repeated.isNull(), F.lit("-")).otherwise(repeated),
         "type": F.col("_kind"), "component": t(0), "level": t(1), "content": t(2)},
    ]
