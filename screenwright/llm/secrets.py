"""Secrets in texts: known forms, and random-looking strings found by their entropy.

Everything here is a column expression, so a scan runs inside Spark's own operators.
"""

from __future__ import annotations

import operator
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Known forms: kind, pattern, group whose length counts, least length. Kinds are in report order.
_ASSIGN = (r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
           r"""([A-Za-z0-9+/_.=-]+)""")
KNOWN_FORMS = (
    ("assign", _ASSIGN, 1, 8),
    ("access", r"AKIA[A-Z0-9]+", 0, 16),
    ("hex", r"[0-9a-f]{32,}", 0, 32),
)
ENTROPY = "entropy"
# '=' ends a candidate, so a name and its value are two; only padding at the end belongs to one.
CANDIDATE = r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{18,}+(?:={1,2}(?![A-Za-z0-9+/_=-]))?+"
# Character classes of candidates: pattern for the whole string, least bits a character in some
# window. The fewer characters an alphabet has, the less its random strings reach: of 20 random
# lower-case letters and digits, or upper-case base32 characters, 1 in 100 stays below 3.3 bits.
CLASSES = (
    (r"^[0-9]+$", None),
    (r"^[0-9A-Fa-f]+$", 3.0),
    (r"^(?=.*[0-9])[0-9a-z]+$", 3.3),
    (r"^(?=.*[0-9])[0-9A-Z]+$", 3.3),
    (r"^(?=.*[0-9])(?=.*[A-Za-z])", 3.8),
)
# Strings that look random but are no secrets: identifiers in UUID form, paths and placeholders.
ALLOWED = (
    r"^[0-9A-Fa-f]{8}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{12}$",
    r"^/?(?:[a-z_]+/)++[a-z_0-9-]*$",
    r"(?i)example|placeholder|changeme|your[_-]",
)
WINDOW = 20  # also the least length of a candidate
_STRETCH = 1000  # characters of a long string that are looked at together
_MATCHES = 200  # elements of a long array that are added up together


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of a value that is worked out once, however often ``use`` names it in lambdas."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _running(values: Column, add: Callable[[Column, Column], Column]) -> Column:
    """For each element, the numbers up to it added up by ``add``, starting from 0.

    An array grows by being copied, so long ones are taken in stretches: first the stretches'
    totals, then the elements of each.
    """
    def fold(part: Column, start: Column) -> Column:
        return F.slice(F.aggregate(part, F.array(start), lambda done, x: F.concat(
            done, F.array(add(F.element_at(done, F.lit(-1)), x).cast("int")))), F.lit(2), F.size(part))

    zero = F.lit(0)
    starts = F.sequence(F.lit(1), F.greatest(F.size(values), F.lit(1)), F.lit(_MATCHES))
    parts = F.transform(starts, lambda at: F.slice(values, at, F.lit(_MATCHES)))
    totals = F.transform(parts, lambda part: F.aggregate(part, zero, lambda a, x: add(a, x).cast("int")))
    return F.flatten(F.zip_with(parts, F.concat(F.array(zero), fold(totals, zero)), lambda part, before: F.when(
        part.isNotNull(), fold(part, before)).otherwise(F.array().cast("array<int>"))))


def _matches(text: Column, pattern: str) -> Column:
    """``start``, ``end`` (in code points, end exclusive) and ``found`` of each match.

    Spark has no function for the positions of all matches; they follow from the lengths of the
    matches and of the pieces between them.
    """
    pieces = F.filter(F.zip_with(
        F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)),
        lambda gap, match: F.struct(F.char_length(gap).alias("gap"), F.char_length(match).alias("size"), match.alias("found"))),
        lambda m: m["found"].isNotNull())
    placed = _once(pieces, lambda ms: F.zip_with(
        ms, _running(F.transform(ms, lambda m: m["gap"] + m["size"]), operator.add),
        lambda m, end: F.struct((end - m["size"]).alias("start"), end.alias("end"), m["found"].alias("found"))))
    return F.when(F.regexp_like(text, F.lit(pattern)), placed).otherwise(
        F.array().cast("array<struct<start:int,end:int,found:string>>"))


def _known(text: Column, rank: int) -> Column:
    kind, pattern, group, least = KNOWN_FORMS[rank]
    value = (lambda m: F.regexp_extract(m["found"], pattern, group)) if group else (lambda m: m["found"])
    return F.transform(F.filter(_matches(text, pattern), lambda m: F.char_length(value(m)) >= least),
                       lambda m: _span(m["start"], m["end"], rank, kind))


def _span(start: Column, end: Column, rank: int, kind: str) -> Column:
    return F.struct(start.alias("start"), F.lit(rank).alias("rank"), end.alias("end"),
                    F.lit(kind).alias("kind"))


def _weight(count: Column) -> Column:
    """``c log2 c``, with 0 for no occurrence."""
    return F.when(count > 1, count * F.log2(count.cast("double"))).otherwise(F.lit(0.0))


def _occurrences(text: Column, char: Column) -> Column:
    return F.length(text) - F.length(F.replace(text, char, F.lit("")))


def window_entropy(text: Column, window: int = WINDOW) -> Column:
    """The greatest Shannon entropy, in bits a character, of any ``window`` characters in a row.

    A long string is taken in stretches that overlap by a window less one character, since
    reaching a place in a string takes longer the further on it lies.
    """
    stretches = F.regexp_extract_all(
        text, F.lit(f"(?s)(?=(.{{{window},{_STRETCH + window - 1}}})).{{1,{_STRETCH}}}"), F.lit(1))
    return F.when(F.char_length(text) <= _STRETCH, _stretch_entropy(text, window)).otherwise(
        F.array_max(F.transform(stretches, lambda part: _stretch_entropy(part, window))))


def _stretch_entropy(text: Column, window: int) -> Column:
    """:func:`window_entropy` of a short string.

    The entropy of a window follows from the sum of ``c log2 c`` over its characters' counts.
    Moving on by one character changes two counts, so only their terms of the sum are renewed.
    """
    first = F.substring(text, 1, window)
    start = F.aggregate(F.array_distinct(F.split(first, "")), F.lit(0.0),
                        lambda total, c: total + F.when(F.length(c) > 0, _weight(_occurrences(first, c)))
                        .otherwise(F.lit(0.0)))

    def slide(state: Column, at: Column) -> Column:
        """``at``: position of the character that enters, from 1."""
        kept = F.substring(text, at - window + 1, F.lit(window - 1))
        out = _occurrences(kept, F.substring(text, at - window, F.lit(1)))
        into = _occurrences(kept, F.substring(text, at, F.lit(1)))
        total = state["total"] - _weight(out + 1) + _weight(out) - _weight(into) + _weight(into + 1)
        return F.struct(total.alias("total"), F.least(state["least"], total).alias("least"))

    length = F.char_length(text)
    least = F.when(length > window, F.aggregate(
        F.sequence(F.lit(window + 1), length), F.struct(start.alias("total"), start.alias("least")),
        slide, lambda state: state["least"])).otherwise(start)
    size = F.least(length, F.lit(window)).cast("double")
    return F.log2(size) - least / size


def _random(found: Column) -> Column:
    """Whether a candidate's entropy passes the limit of its character class and no allow-list
    entry suppresses it."""
    limit = F.lit(None).cast("double")
    for pattern, least in reversed(CLASSES):
        limit = F.when(found.rlike(pattern), F.lit(least).cast("double")).otherwise(limit)
    allowed = F.lit(False)
    for pattern in ALLOWED:
        allowed = allowed | found.rlike(pattern)
    return F.coalesce(~allowed & limit.isNotNull() & (window_entropy(found) >= limit), F.lit(False))


def _replaced(text: Column, spans: Column, fill: Callable[[Column, Column], Column]) -> Column:
    """``text`` with ``fill`` in place of each span.

    Spans are in order of their start. ``fill`` gets a span and how far earlier ones reach; it stands
    for what the span adds to them. The text is cut into short stretches first, since reaching a
    place in a string takes longer the further on it lies.
    """
    def between(parts: Column, start: Column, end: Column) -> Column:
        first = F.floor(start / _STRETCH).cast("int")
        some = F.array_join(F.slice(parts, first + 1, F.floor(end / _STRETCH).cast("int") - first + 1), "")
        return F.substring(some, start - first * _STRETCH + 1, F.greatest(end - start, F.lit(0)))

    def splice(s: Column) -> Column:
        reached = F.concat(F.array(F.lit(0)), s["ends"])
        pieces = F.zip_with(spans, F.slice(reached, F.lit(1), F.size(spans)), lambda span, at: F.concat(
            between(s["parts"], at, F.greatest(at, span["start"])), fill(span, at)))
        return F.concat(F.array_join(pieces, ""), between(s["parts"], F.element_at(s["ends"], F.lit(-1)), s["length"]))

    known = F.struct(F.regexp_extract_all(text, F.lit(f"(?s).{{1,{_STRETCH}}}"), F.lit(0)).alias("parts"),
                     _running(F.transform(spans, lambda span: span["end"]), F.greatest).alias("ends"),
                     F.char_length(text).alias("length"))
    return F.when(F.size(spans) > 0, _once(known, splice)).otherwise(text)


def _blanked(text: Column, spans: Column) -> Column:
    """``text`` with spaces in place of the spans, so all else keeps its position."""
    return _replaced(text, spans, lambda span, at: F.repeat(
        F.lit(" "), F.greatest(at, span["end"]) - F.greatest(at, span["start"])))


def find_secrets(docs: DataFrame, keep: Sequence[str] = ("doc_id", "text")) -> DataFrame:
    """The columns ``keep`` of every document, with ``base`` and ``secrets``.

    ``base`` holds the spans of :data:`KNOWN_FORMS`; matches of one kind don't overlap and the
    leftmost wins, before short ones are dropped. ``secrets`` adds random-looking strings
    (kind ``entropy``) found in what lies outside the base spans. A span has ``start``, ``end`` (code
    points, end exclusive) and ``kind``; spans are in order of start, then kind. A NULL text is
    empty and has none.
    """
    rank = len(KNOWN_FORMS)
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    known = docs.select(*[text.alias(c) if c == "text" else F.col(c) for c in keep]).withColumn(
        "base", F.array_sort(F.concat(*[_known(F.col("text"), n) for n in range(rank)])))
    # the text outside the base spans is a column of its own for a moment, so it is made only once
    rest = known.withColumn("secrets", _blanked(F.col("text"), F.col("base")))
    added = F.transform(
        F.filter(_matches(F.col("secrets"), CANDIDATE),
                 lambda m: (F.char_length(m["found"]) >= WINDOW) & _random(m["found"])),
        lambda m: _span(m["start"], m["end"], rank, ENTROPY))
    return rest.withColumn("secrets", F.array_sort(F.concat("base", added)))


def spans_text(spans: Column | str) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def redact(text: Column, spans: Column, mark: str = "[SECRET]") -> Column:
    """``text`` with each span replaced by ``mark``; overlapping spans share one."""
    return _replaced(text, spans, lambda span, at: F.when(span["start"] >= at, F.lit(mark)).otherwise(F.lit("")))
