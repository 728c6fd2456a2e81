"""Finds secrets in texts: assigned passwords and tokens, access keys, long hex
strings, and other strings that look random.

The last kind comes from a sliding-window Shannon entropy. Candidate strings belong
to a character class with its own window and threshold; the entropy of each window
follows from the one before by the counts of the character that leaves and the one
that enters. An allow list suppresses strings, and parts of strings, that only look like keys.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Kind, pattern (Java), the group whose length decides, and its least length.
PATTERNS = (
    ("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    ("access", r"AKIA[A-Z0-9]{12,}", 0, 16),
    ("hex", r"[0-9a-f]{32,}", 0, 32),
)


class RandomClass(NamedTuple):
    """Strings of one character class; random when some window's entropy, in bits
    a character, reaches the threshold."""

    alphabet: str
    window: int
    threshold: float


#: A random hex string has about 3.3 bits in a window of 24, a random string of
#: letters and digits about 4.2, and run-together words about 3.4.
CLASSES = (RandomClass("0-9A-Fa-f", 24, 3.0), RandomClass("A-Za-z0-9+/_=-", 24, 3.9))

#: Numbers and identifiers that are no secrets.
ALLOWED = r"(?i)^[0-9]+$|^[0-9a-f]{8}-([0-9a-f]{4}-){3}[0-9a-f]{12}$"
#: Letters and digits between separators are a placeholder or an alphabet if they hold any of these.
PLACEHOLDER = "(?i:example|placeholder|x{6}|0{8}|abcdefgh|01234567)"
#: A string that may be random: separators and whatever stands between them, but for placeholders.
CANDIDATE = (
    f"(?=[{CLASSES[-1].alphabet}]{{{min(kind.window for kind in CLASSES)}}})"
    f"(?:[+/_=-]|(?<![A-Za-z0-9])(?![A-Za-z0-9]*{PLACEHOLDER})[A-Za-z0-9]++)++"
)

SPAN = "array<struct<start:int,rank:int,kind:string,end:int>>"


#: Long texts and lists are worked on in blocks of this size, so that no step copies them whole.
BLOCK = 256


def _once(value: Column, use) -> Column:
    """What a function returns for a value that is evaluated once, however often the function uses it."""
    return F.element_at(F.transform(F.array(value), lambda x: use(x)), 1)


def _before(numbers: Column, combine) -> Column:
    """For each number the combination of 0 and all numbers before it; ``combine`` is a sum or a maximum."""

    def running(items: Column, start: Column) -> Column:
        return F.aggregate(items, F.array(start), lambda done, x: F.array_append(done, combine(F.element_at(done, -1), x)))

    def of(blocks: Column) -> Column:
        totals = F.transform(blocks, lambda block: F.aggregate(block, F.lit(0), combine))
        within = lambda starts: F.transform(blocks, lambda block, at: F.slice(running(block, F.get(starts, at)), 1, F.size(block)))
        return F.flatten(_once(running(totals, F.lit(0)), within))

    def cut(items: Column) -> Column:
        firsts = F.sequence(F.lit(0), F.floor(F.size(items) / BLOCK).cast("int"))
        return F.transform(firsts, lambda block: F.slice(items, block * BLOCK + 1, BLOCK))

    return _once(_once(numbers, cut), of)


def _spans(text: Column, pattern: str, group: int, kind: str, rank: int, holds) -> Column:
    """Spans of the matches, left to right and without overlap, whose group holds the
    condition. Texts without a match cost one search."""
    # How much text stands before each match, and a last part without a match.
    found = F.arrays_zip(
        F.transform(F.split(text, pattern, -1), F.length).alias("gap"),
        F.transform(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.length).alias("size"),
        F.transform(F.regexp_extract_all(text, F.lit(pattern), F.lit(group)), lambda value: holds(value)).alias("holds"),
    )

    def span(match: Column, before: Column) -> Column:
        start = before + match["gap"]
        fields = F.struct(start.alias("start"), F.lit(rank).alias("rank"), F.lit(kind).alias("kind"), (start + match["size"]).alias("end"))
        return F.when(match["holds"], fields)

    def of(matches: Column) -> Column:
        lengths = F.transform(matches, lambda m: m["gap"] + F.coalesce(m["size"], F.lit(0)))
        return F.filter(F.zip_with(matches, _before(lengths, lambda a, b: a + b), span), lambda s: s.isNotNull())

    return F.when(text.rlike(pattern), _once(found, of)).otherwise(F.array().cast(SPAN))


def _blanked(text: Column, spans: Column) -> Column:
    """The text with blanks in place of the spans, which may overlap, in one pass from left to right."""

    def of(blocks: Column) -> Column:
        def cut(start: Column, end: Column) -> Column:
            first = F.floor(start / BLOCK).cast("int")
            near = F.array_join(F.transform(F.sequence(first, F.floor(end / BLOCK).cast("int")), lambda at: F.get(blocks, at)), "")
            return F.substring(near, start - first * BLOCK + 1, end - start)

        def part(span: Column, before: Column) -> Column:
            start, end = (F.greatest(before, span[name]) for name in ("start", "end"))
            return F.concat(cut(before, start), F.repeat(F.lit(" "), end - start))

        size = F.length(text)
        tail = F.struct(size.alias("start"), F.lit(0).alias("rank"), F.lit("").alias("kind"), size.alias("end"))
        joined = lambda ordered: F.array_join(F.zip_with(ordered, _before(F.transform(ordered, lambda s: s["end"]), lambda a, b: F.greatest(a, b)), part), "")
        return _once(F.array_append(F.array_sort(spans), tail), joined)

    blocks = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{BLOCK}}}"), F.lit(0))
    return F.when(F.size(spans) > 0, _once(blocks, of)).otherwise(text)


def _bits(count: Column) -> Column:
    """count * log2(count), 0 for no characters."""
    return F.when(count > 1, count * F.log2(count.cast("double"))).otherwise(F.lit(0.0))


def window_entropy(value: Column, window: int) -> Column:
    """The greatest Shannon entropy, in bits a character, of any ``window`` consecutive
    characters of a string; null when the string is shorter."""
    letters = F.split(value, "")
    count = lambda held, letter: F.size(F.filter(held, lambda x: x == letter))

    def of(chars: Column) -> Column:
        first = F.slice(chars, 1, window)
        total = F.aggregate(F.array_distinct(first), F.lit(0.0), lambda s, x: s + _bits(count(first, x)))

        def slide(state: Column, at: Column) -> Column:
            shared = F.slice(chars, at + 1, F.lit(window - 1))
            leaves, enters = count(shared, F.element_at(chars, at)), count(shared, F.element_at(chars, at + window))
            now = state["now"] - _bits(leaves + 1) + _bits(leaves) - _bits(enters) + _bits(enters + 1)
            return F.struct(now.alias("now"), F.least(state["least"], now).alias("least"))

        moves = F.filter(F.sequence(F.lit(0), F.size(chars) - window), lambda x: x > 0)
        least = F.aggregate(moves, F.struct(total.alias("now"), total.alias("least")), slide, lambda s: s["least"])
        return F.log2(F.lit(float(window))) - least / window

    # transform() over one element evaluates the characters once for all uses.
    entropy = F.element_at(F.transform(F.array(letters), of), 1)
    return F.when(F.length(value) >= window, entropy)


def looks_random(value: Column) -> Column:
    """Whether a string has digits and letters, isn't on the allow list, and has a window
    as random as its character class asks. The narrowest class that fits counts."""
    verdict = F.lit(False)
    for kind in reversed(CLASSES):
        random = window_entropy(value, kind.window) >= kind.threshold
        verdict = F.when(value.rlike(f"^[{kind.alphabet}]+$"), random).otherwise(verdict)
    mixed = value.rlike("[0-9]") & value.rlike("[A-Za-z]")
    return F.when(mixed & ~value.rlike(ALLOWED), verdict).otherwise(F.lit(False))


def find_secrets(docs: DataFrame, text: str = "text") -> DataFrame:
    """Adds ``secrets``: an array of spans (start, rank, kind, end) of the whole text, by
    start and then kind. Positions count code points from 0, the end is exclusive.

    Kinds ``assign``, ``access`` and ``hex`` are matches of the patterns; ``entropy`` marks
    random strings in what those leave of the text. A null text counts as empty and has no
    spans. A column of the same name is replaced. Rows stay where they are: no shuffle.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    known = [
        _spans(body, pattern, group, kind, rank, lambda value, least=least: F.length(value) >= least)
        for rank, (kind, pattern, group, least) in enumerate(PATTERNS)
    ]
    return (
        docs.withColumn("_known", F.concat(*known))
        .withColumn("_rest", _blanked(body, F.col("_known")))
        .withColumn("secrets", F.array_sort(F.concat("_known", _spans(F.col("_rest"), CANDIDATE, 0, "entropy", len(PATTERNS), looks_random))))
        .drop("_known", "_rest")
    )


def spans_text(spans: Column) -> Column:
    """``kind:start:end`` of each span, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
