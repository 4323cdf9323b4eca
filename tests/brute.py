"""Plain-Python versions of the scorer and parsers, used only to check the Spark plans."""

from __future__ import annotations

import datetime as dt
import math
import re
import string
from decimal import ROUND_HALF_UP, Decimal

PUNCT = string.punctuation


def tokens(text):
    if text is None:
        return []
    out = []
    for raw in text.split():
        stripped = raw.strip(PUNCT)
        tok = raw if len(stripped) < 2 else stripped
        if len(tok) > 1:
            out.append(tok)
    return out


def round_half_away(x, places):
    q = Decimal(1).scaleb(-places)
    return float(Decimal(repr(x)).quantize(q, rounding=ROUND_HALF_UP))


def score(text, lexicon, modifiers):
    """Compound score with the rules the Spark scorer implements.

    lexicon: {token: valence} already normalised; modifiers: {token: (kind, scalar)}.
    """
    toks = tokens(text)
    low = [t.lower() for t in toks]
    caps = [t.isupper() for t in toks]
    cased_other = [t != t.upper() for t in toks]
    mixed = any(caps) and any(cased_other)
    contrast = [i for i, t in enumerate(low) if modifiers.get(t, ("",))[0] == "contrast"]
    first_contrast = contrast[0] if contrast else None
    total = 0.0
    for i, t in enumerate(low):
        if t in modifiers or t not in lexicon:
            continue
        v = lexicon[t]
        sign = (v > 0) - (v < 0)
        if caps[i] and mixed:
            v += 0.733 * sign
        sign = (v > 0) - (v < 0)
        degree = 0.0
        negation = 1.0
        for d, w in zip((1, 2, 3), (1.0, 0.95, 0.9)):
            if i - d < 0:
                continue
            kind, scalar = modifiers.get(low[i - d], (None, None))
            if kind in ("booster", "dampener"):
                degree += scalar * w
            elif kind == "negator":
                negation *= scalar
        v = (v + degree * sign) * negation
        if first_contrast is not None:
            if i < first_contrast:
                v *= 0.5
            elif i > first_contrast:
                v *= 1.5
        total += v
    if total != 0:
        bangs = min((text or "").count("!"), 4)
        total += math.copysign(0.292 * bangs, total)
    return round_half_away(total / math.sqrt(total * total + 15), 4)


_DATE = re.compile(r"^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})$")
_TIME = re.compile(r"^([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})$")


def parse_ts(text):
    if text is None or not text.strip():
        return None
    parts = text.split()
    d, t = parts[0], parts[-1]
    md, mt = _DATE.match(d), _TIME.match(t)
    if not md or not mt:
        return None
    try:
        day = dt.date(int(md.group(1)), int(md.group(2)), int(md.group(3)))
    except ValueError:
        return None
    h, mi, s = (int(x) for x in mt.groups())
    if h > 23 or mi > 59 or s > 59:
        return None
    return dt.datetime(day.year, day.month, day.day, h, mi, s)


def strict_long(text):
    if text is None:
        return None
    t = text.strip()
    if not re.fullmatch(r"[+-]?[0-9]+", t):
        return None
    v = int(t)
    return v if -(2**63) <= v < 2**63 else None
