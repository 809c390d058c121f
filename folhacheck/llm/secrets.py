"""Secret scan: known formats, and runs of characters that look random.

Beside assignments of passwords and tokens, access key ids and long
hexadecimal strings, every long run of key-like characters is a candidate. A
window slides over it, the counts of the window's characters are kept up to
date step by step, and their Shannon entropy is compared with the limit of the
run's character class. Names and paths are often joined to a secret, so the
stretches of one class in a run are candidates of their own. An allow-list
drops candidates that are known to be harmless.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from itertools import accumulate
from math import log2

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Known formats: kind, pattern, group to measure, least length of it. Kinds are listed in the order of equal starts.
FORMATS = (
    ("assign", re.compile(r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.A), 2, 8),
    ("access", re.compile(r"AKIA[A-Z0-9]+"), 0, 16),
    ("hex", re.compile(r"[0-9a-f]{32,}"), 0, 32),
)
SPAN = T.StructType([T.StructField("kind", T.StringType()), T.StructField("start", T.IntegerType()), T.StructField("end", T.IntegerType())])
KINDS = ("assign", "access", "hex", "entropy")
CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{20,}")
#: Stretches of one class in a run: hexadecimal digits; letters and digits without joining characters.
STRETCHES = (re.compile(r"[0-9A-Fa-f]{20,}"), re.compile(r"[A-Za-z0-9]{20,}"))
#: Character classes: pattern of the whole candidate, window length, least entropy in bits per character.
CLASSES = (
    (re.compile(r"(?=.*[0-9])(?=.*[A-Fa-f])[0-9A-Fa-f]+"), 20, 2.9),
    (re.compile(r"(?=.*[0-9])(?=.*[A-Za-z]).*"), 20, 3.8),
)
#: A word that marks its stretch of a run as made up, with the characters that join it to the next stretch.
PLACEHOLDER = re.compile(r"(?i)(?:example|placeholder|xxxx|0000000|1234567)[A-Za-z0-9]*[-_/=+]*")
#: Harmless candidates: UUIDs, dates and times, paths and hyphenated words without digits inside words, placeholders.
ALLOWED = (
    re.compile(r"[0-9A-Fa-f]{8}(-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}"),
    re.compile(r"(?i).*(example|placeholder|xxxx|0000000|1234567).*"),
    re.compile(r"([A-Za-z]+|[0-9]+)([-_/=+]+([A-Za-z]+|[0-9]+))*[-_/=+]*"),
)
#: c * log2(c) for the counts that a window can hold.
WEIGHT = [0.0] + [c * log2(c) for c in range(1, 65)]


def random_spans(run: str, window: int, least: float) -> list[tuple[int, int]]:
    """Where windows of at least ``least`` bits of entropy per character lie in a run; touching windows are merged.

    Entropy is log2(window) - sum(c * log2 c) / window over the character
    counts c; a step changes two counts only.
    """
    limit = (log2(window) - least) * window
    counts: dict[str, int] = {}
    weight, spans = 0.0, []
    for end, ch in enumerate(run, 1):
        c = counts.get(ch, 0)
        counts[ch] = c + 1
        weight += WEIGHT[c + 1] - WEIGHT[c]
        if end > window:
            c = counts[run[end - window - 1]]
            counts[run[end - window - 1]] = c - 1
            weight += WEIGHT[c - 1] - WEIGHT[c]
        if end >= window and weight <= limit + 1e-9:
            if spans and spans[-1][1] >= end - window:
                spans[-1] = (spans[-1][0], end)
            else:
                spans.append((end - window, end))
    return spans


def candidates(run: str) -> set[tuple[int, int]]:
    """Where the parts of a run lie that are judged by themselves: the run, its stretches, and what follows each placeholder."""
    parts = {(0, len(run))} | {m.span() for stretch in STRETCHES for m in stretch.finditer(run)}
    marks = [m.span() for m in PLACEHOLDER.finditer(run)]
    return parts | {(end, start) for (_, end), (start, _) in zip(marks, [*marks[1:], (len(run), 0)])}


def random_parts(run: str) -> list[tuple[int, int]]:
    """Where a run looks random: the windows of all its candidates that reach the limit of their class, touching ones merged."""
    spans: list[tuple[int, int]] = []
    for start, end in candidates(run):
        part = run[start:end]
        if not any(a.fullmatch(part) for a in ALLOWED):
            limits = next(((window, least) for whole, window, least in CLASSES if whole.fullmatch(part)), None)
            spans += [(start + a, start + b) for a, b in random_spans(part, *limits)] if limits else []
    merged: list[tuple[int, int]] = []
    for a, b in sorted(spans):
        if merged and a <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(b, merged[-1][1]))
        else:
            merged.append((a, b))
    return merged


def secret_spans(text: str | None) -> list[tuple[str, int, int]]:
    """(kind, start, end) of every secret in a whole text, by start, then kind; code points, end exclusive.

    Matches of a known format don't overlap within their kind. Random runs
    inside a known match are not told again. A null text has none.
    """
    if not text:
        return []
    known = [(kind, *m.span()) for kind, pattern, group, least in FORMATS for m in pattern.finditer(text)
             if len(m[group]) >= least]
    spans = list(known)
    known.sort(key=lambda s: s[1])
    starts, reach = [s[1] for s in known], list(accumulate((s[2] for s in known), max))
    for m in CANDIDATE.finditer(text):
        for a, b in random_parts(m[0]):
            a, b = m.start() + a, m.start() + b
            before = bisect_right(starts, a)  # known spans that begin no later; one of them covers this if the furthest does
            if not before or reach[before - 1] < b:
                spans.append(("entropy", a, b))
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0]), s[2]))


@F.pandas_udf(T.ArrayType(SPAN))
def _spans(texts: pd.Series) -> pd.Series:
    return pd.Series([[{"kind": k, "start": a, "end": b} for k, a, b in secret_spans(t)] for t in texts], dtype=object)


def find_secrets(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Rows (``key``, spans) for every document; ``spans`` is empty for null, empty and clean texts."""
    return docs.select(F.col(key), _spans(F.col(text)).alias("spans"))


def listed(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def redact_text(text: str | None, mark: str = "[secret]") -> str | None:
    """The text with every secret replaced by ``mark``; overlapping ones become one mark."""
    if not text:
        return text
    out, at = [], 0
    for _, a, b in secret_spans(text):
        if a >= at:
            out += [text[at:a], mark]
        at = max(at, b)
    return "".join(out) + text[at:]


@F.pandas_udf(T.StringType())
def redacted(texts: pd.Series) -> pd.Series:
    """Column function: texts with their secrets replaced."""
    return pd.Series([redact_text(t) for t in texts], dtype=object)
