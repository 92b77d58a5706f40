"""A plain-Python, row-at-a-time statement of the line rules, used only to check
the Spark jobs on small tables."""

from __future__ import annotations

import re
from datetime import date, datetime

WS = " \t\n\x0b\x0c\r"
_W = "[ \\t\\n\\x0b\\x0c\\r]"
_N = "[^ \\t\\n\\x0b\\x0c\\r]"
HEAD = re.compile(
    rf"([0-9]+){_W}+([0-9]{{4}}\.[0-9]{{2}}\.[0-9]{{2}}){_W}+({_N}+){_W}+"
    rf"([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}-[0-9]{{2}}\.[0-9]{{2}}\.[0-9]{{2}}\.[0-9]+)"
)
HEAD_WITH_REPEAT = re.compile(HEAD.pattern + rf"{_W}+({_N}+)")
TAIL = re.compile(rf"({_N}+){_W}+({_N}+){_W}*(.*)\Z", re.S)
LOCATION = re.compile(
    r"R([0-9]+)(?:-M(\w+))?(?:-([NL])(\w+))?(?:-([CI]))?(?::J([0-9]+))?(?:-U([0-9]+))?(?:-([A-Z]))?",
    re.ASCII)


def decode(value: bytes | None) -> str | None:
    return None if value is None else value.decode("utf-8", "ignore")


def strip(s: str | None) -> str | None:
    return None if s is None else s.strip(WS)


def structure(line: str | None) -> tuple[str | None, dict | None]:
    """(reject_reason, fields) for a stripped line, the date not yet checked."""
    if line is None:
        return "marker", None
    if line.count(" RAS ") == 1:
        kind = "RAS"
        head, tail = line.split(" RAS ", 1)
    elif line.count(" RAS ") > 1:
        return "marker", None
    else:
        n = line.count(" NULL ")
        if n == 1:
            head, tail = line.split(" NULL ", 1)
        elif n == 3:
            parts = line.split(" NULL ", 3)
            head, tail = " NULL ".join(parts[:3]), parts[3]
        else:
            return "marker", None
        kind = "NULL"
    t = TAIL.match(tail)
    if not t:
        return "tail", None
    h = HEAD_WITH_REPEAT.match(head)
    if h:
        epoch, d, node, tm, repeat = h.groups()
    else:
        h = HEAD.match(head)
        if not h:
            return "head", None
        epoch, d, node, tm = h.groups()
        repeat = "-"
    if node == "-":
        repeat = "-"
    comp, level, content = t.groups()
    return None, {"timestamp": epoch, "date": d, "node": node, "time": tm, "nodeRepeat": repeat,
                  "type": kind, "component": comp, "level": level, "content": content}


def calendar_date(text: str) -> date | None:
    try:
        return datetime.strptime(text, "%Y.%m.%d").date()
    except ValueError:
        return None


def line_time(text: str) -> datetime | None:
    m = re.fullmatch(r"(\d{4})-(\d{2})-(\d{2})-(\d{2})\.(\d{2})\.(\d{2})\.(\d+)", text, re.ASCII)
    if not m:
        return None
    y, mo, d, h, mi, s, frac = m.groups()
    try:
        return datetime(int(y), int(mo), int(d), int(h), int(mi), int(s), int(frac[:6].ljust(6, "0")))
    except ValueError:
        return None


def split_reason(line: str | None) -> tuple[str | None, dict | None]:
    reason, fields = structure(line)
    if reason is None and calendar_date(fields["date"]) is None:
        return "date", fields
    return reason, fields


def location(node: str | None) -> dict:
    names = ["rack", "midplane", "node_type", "node_no", "control_IO", "jid", "uid", "channel"]
    m = LOCATION.match(node) if node is not None else None
    return dict(zip(names, m.groups() if m else [None] * 8))


def as_int(x: str | None) -> int:
    if x is None or not re.fullmatch(r"[0-9]+", x):
        return -1
    v = int(x)
    return v if v <= 2**31 - 1 else -1


def ordinals(fields: dict, compat: bool = False) -> dict:
    p = location(fields["node"])
    no = p["node_no"]
    if no is not None and re.fullmatch(r"[0-9A-F]", no):
        node_no = int(no, 16)
    elif no == "d":
        node_no = 13
    else:
        node_no = -1
    control = {"C": 0} if compat else {"C": 0, "I": 1}
    return {"rack": as_int(p["rack"]), "midplane": as_int(p["midplane"]),
            "node_type": {"N": 0, "L": 1}.get(p["node_type"], -1), "node_no": node_no,
            "control_IO": control.get(p["control_IO"], -1), "jid": as_int(p["jid"]),
            "uid": as_int(p["uid"]), "type": 1 if fields["type"] == "RAS" else 0}


def one_hot(fields: dict) -> dict:
    ch = location(fields["node"])["channel"]
    out = {f"channel_{v}": int(ch == v) for v in "ACDES"}
    for v in ["APP", "BGLMASTER", "CMCS", "DISCOVERY", "HARDWARE", "KERNEL", "LINKCARD", "MMCS",
              "MONITOR", "SERV_NET"]:
        out[f"component_{v}"] = int(fields["component"] == v)
    for v in ["ERROR", "FAILURE", "FATAL", "INFO", "SEVERE", "WARNING"]:
        out[f"level_{v}"] = int(fields["level"] == v)
    return out


def template_regex(template: str, capture: bool = False) -> re.Pattern:
    glue = "(.*?)" if capture else ".*"
    return re.compile(glue.join(re.escape(p) for p in template.split("<*>")) + r"\Z", re.S)


def first_template(content: str | None, templates: list[tuple[str, str, int]]):
    """(template_id, params) of the first template (by ordinal) matching the whole content."""
    if content is None:
        return None, None
    for tid, text, _ in sorted(templates, key=lambda t: t[2]):
        m = template_regex(text, capture=True).match(content)
        if m:
            return tid, list(m.groups())
    return None, None


def event_number(template_id: str | None) -> int:
    return 0 if template_id is None else int(template_id.rsplit("E", 1)[-1])


def forest_sum(trees: dict, features: dict) -> float:
    """Sum of leaf values; NaN when a tree reaches a node that can neither route nor answer."""
    total = 0.0
    for nodes in trees.values():
        n = nodes[0]
        while True:
            if n["feature"] is not None and n["threshold"] is not None \
                    and n["left"] in nodes and n["right"] in nodes:
                n = nodes[n["left"]] if features[n["feature"]] <= n["threshold"] else nodes[n["right"]]
            elif n["feature"] is None and n["p_alert"] is not None:
                total += n["p_alert"]
                break
            else:
                return float("nan")
    return total
