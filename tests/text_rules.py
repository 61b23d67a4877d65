"""Plain-Python statement of the text-similarity rules, for checking the Spark jobs."""

from __future__ import annotations

import math
import re
from collections import Counter

import regex

STOP = set("a an and are as at be but by for if in into is it no not of on or such that the their "
           "then there these they this to was will with".split())
TAG = re.compile(r"<[^\n\r\u0085  ]*?>")
ENTITY = re.compile(r"&(lt|gt|quot|apos|amp|#[0-9]+|#[xX][0-9a-fA-F]+);")
NAMED = {"lt": "<", "gt": ">", "quot": '"', "apos": "'", "amp": "&"}
TERM = regex.compile(r"[\p{L}\p{N}_]+(?:['.][\p{L}\p{N}_]+)*")


def _entity(m: re.Match) -> str:
    name = m.group(1)
    if name in NAMED:
        return NAMED[name]
    code = int(name[2:], 16) if name[1] in "xX" else int(name[1:])
    if 0 < code <= 0x10FFFF and not 0xD800 <= code <= 0xDFFF:
        return chr(code)
    return m.group(0)


def clean(text: str) -> str:
    return ENTITY.sub(_entity, TAG.sub("", text.lower()))


def terms(text: str) -> list[str]:
    return [t.lower() for t in TERM.findall(text) if t.lower() not in STOP]


def bm25(docs: dict[int, str], k1: float = 1.2, b: float = 0.75) -> dict[tuple[int, int], float]:
    """Score of every document against every document's term list, for pairs sharing a term."""
    toks = {i: terms(clean(t)) for i, t in docs.items()}
    toks = {i: t for i, t in toks.items() if t}
    tf = {i: Counter(t) for i, t in toks.items()}
    n = len(toks)
    avg = sum(len(t) for t in toks.values()) / n
    df = Counter(term for c in tf.values() for term in c)
    idf = {t: math.log(1 + (n - d + 0.5) / (d + 0.5)) for t, d in df.items()}
    out = {}
    for q in tf:
        for d in tf:
            shared = tf[q].keys() & tf[d].keys()
            if shared:
                out[(q, d)] = sum(tf[q][t] * idf[t] * tf[d][t] * (k1 + 1)
                                  / (tf[d][t] + k1 * (1 - b + b * len(toks[d]) / avg)) for t in shared)
    return out


def similarity(docs: dict[int, str], k1: float = 1.2, b: float = 0.75) -> dict[tuple[int, int], float]:
    toks = {i: terms(clean(t)) for i, t in docs.items()}
    toks = {i: t for i, t in toks.items() if t}
    tf = {i: Counter(t) for i, t in toks.items()}
    n = len(toks)
    avg = sum(len(t) for t in toks.values()) / n
    df = Counter(term for c in tf.values() for term in c)
    idf = {t: math.log(1 + (n - d + 0.5) / (d + 0.5)) for t, d in df.items()}

    def score(q, d):
        s = 0.0
        for t, qtf in tf[q].items():
            f = tf[d].get(t)
            if f:
                s += qtf * idf[t] * f * (k1 + 1) / (f + k1 * (1 - b + b * len(toks[d]) / avg))
        return s

    ids = sorted(tf)
    selfs = {i: score(i, i) for i in ids}
    norm = {}
    for q in ids:
        for d in ids:
            if q != d:
                s = score(q, d)
                if s:
                    norm[(q, d)] = s / selfs[q]
    out = {}
    for (q, d), v in norm.items():
        a, c = min(q, d), max(q, d)
        out[(a, c)] = out.get((a, c), 0.0) + v / 2
    return {k: v for k, v in out.items() if v > 0}
