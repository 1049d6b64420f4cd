"""Detect and redact secrets by known format and by entropy, using only Spark SQL functions."""

import codecs
import math
import re
import string
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_prepend,
    array_repeat,
    coalesce,
    col,
    concat,
    decode,
    element_at,
    encode,
    flatten,
    get,
    instr,
    least,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

from lakelore.llm.corpus import text_or_empty

_SUM_BLOCK = 256
# Sums of c * log2(c) use fixed-point integers so rounding error doesn't accumulate on long strings.
_SCALE = 10**9


@dataclass(frozen=True)
class SecretFormat:
    """A detector for secrets that match a Java regex.

    Matches are leftmost and non-overlapping; those whose capture ``group`` is shorter than
    ``min_chars`` are dropped. ``hint`` is a cheaper prefilter regex that must match every text
    containing such a secret.
    """

    kind: str
    pattern: str
    group: int = 0
    min_chars: int = 1
    hint: str = ""


@dataclass(frozen=True)
class CharacterClass:
    """A detector for high-entropy runs of characters from an alphabet.

    A run matches if any ``window`` in it has at least ``min_bits`` of entropy per character.
    """

    kind: str
    alphabet: str
    window: int
    min_bits: float
    hint: str = ""

    @property
    def pattern(self) -> str:
        """The regex for candidates: maximal runs of at least ``window`` characters."""
        return f"[{re.escape(self.alphabet)}]{{{self.window},}}"


_LONG_RUN_PATTERN = "[A-Za-z0-9+/_-]{20}"

SECRET_FORMATS = (
    SecretFormat(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        group=2,
        min_chars=6,
        hint="[:=]",
    ),
    SecretFormat("access", "AKIA[A-Z0-9]{16,}", hint=_LONG_RUN_PATTERN),
    SecretFormat("hex", "[0-9a-f]{24,}", hint=_LONG_RUN_PATTERN),
)

# Each threshold is the highest multiple of 0.05 that at most one in 1,000 random windows falls
# below, for single-case hex, base32 and mixed-case alphanumeric windows respectively.
CHARACTER_CLASSES = (
    CharacterClass("entropy_hex", string.hexdigits, 20, 2.7, _LONG_RUN_PATTERN),
    CharacterClass(
        "entropy_base32", string.ascii_uppercase + "234567", 20, 3.1, _LONG_RUN_PATTERN
    ),
    CharacterClass(
        "entropy_base64",
        string.ascii_letters + string.digits + "+/_-",
        20,
        3.45,
        _LONG_RUN_PATTERN,
    ),
)

# High-entropy false positives: numbers, UUIDs, placeholders, alphabets, Subresource Integrity
# hashes, plain single-case words, and paths or identifiers made of words and numbers.
ALLOWLIST_PATTERNS = (
    r"^[0-9]+$",
    r"(?i)^[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}$",
    r"(?i)example|placeholder|changeme",
    r"(?i)abcdefghij|0123456789",
    r"^sha(256|384|512)-",
    r"^[A-Z_/-]+$",
    r"^(?:[A-Z]?[a-z]{2,}+|[/_-]++[a-z]*+[0-9]*+)++$",
)


@dataclass(frozen=True)
class SecretScanner:
    """A set of secret detectors. The allowlist suppresses entropy matches, never format matches."""

    formats: Sequence[SecretFormat] = SECRET_FORMATS
    classes: Sequence[CharacterClass] = CHARACTER_CLASSES
    allowed: Sequence[str] = ALLOWLIST_PATTERNS

    def spans(self, text: Column | str) -> Column:
        """Return the secrets in a text as an array of ``kind``, ``start`` and ``end`` structs.

        Positions are zero-based code point offsets, and ends are exclusive. Spans are sorted by
        start, then by detector order. A null or empty text yields an empty array.
        """
        text = text_or_empty(text)
        detectors = [*self.formats, *self.classes]
        hints = list(dict.fromkeys(detector.hint for detector in detectors))

        def run_detector(index: int, hint_matches: Column) -> Column:
            detector = detectors[index]
            candidates = _find_matches(text, detector.pattern)
            matches = F.filter(candidates, lambda m: self._holds(detector, m.text))
            spans = transform(
                matches, lambda m: struct(m.start, lit(index).alias("finder"), m.end)
            )
            return when(hint_matches[hints.index(detector.hint)], spans).otherwise(
                array()
            )

        all_spans = _let(
            array(*[text.rlike(hint) for hint in hints]),
            lambda hint_matches: concat(
                *[run_detector(i, hint_matches) for i in range(len(detectors))]
            ),
        )
        kinds = lit([detector.kind for detector in detectors])
        return transform(
            sort_array(all_spans),
            lambda span: struct(kinds[span.finder].alias("kind"), span.start, span.end),
        )

    def _holds(self, detector: SecretFormat | CharacterClass, match: Column) -> Column:
        if isinstance(detector, SecretFormat):
            value = (
                regexp_extract(match, detector.pattern, detector.group)
                if detector.group
                else match
            )
            return length(value) >= detector.min_chars
        is_allowed = lit(False)
        for pattern in self.allowed:
            is_allowed |= match.rlike(pattern)
        entropy = peak_entropy(match, detector.alphabet, detector.window)
        return ~is_allowed & (entropy >= detector.min_bits)


def with_secrets(
    docs: DataFrame, scanner: SecretScanner = SecretScanner()
) -> DataFrame:
    """Add or replace a ``secrets`` column containing the :meth:`SecretScanner.spans` of ``text``.

    Each row is scanned independently and in full, so there is no shuffle and no other column is read.
    """
    return docs.withColumn("secrets", scanner.spans("text"))


def redact_secrets(
    docs: DataFrame, scanner: SecretScanner = SecretScanner(), mask: str = "[SECRET]"
) -> DataFrame:
    """Replace each secret in ``text`` with ``mask``, merging overlapping or adjacent spans.

    All rows, other columns and null texts are preserved.
    """
    text = col("text")

    def redact(spans: Column) -> Column:
        return when(size(spans) > 0, _mask_spans(text, spans, mask)).otherwise(text)

    return docs.withColumn("text", _let(scanner.spans(text), redact))


def peak_entropy(candidate: Column, alphabet: str, window_size: int) -> Column:
    """Return the maximum Shannon entropy, in bits per character, over a string's sliding windows.

    Counts of the ``alphabet`` characters are updated incrementally. Each step changes two counts,
    and therefore two terms of the sum of ``c * log2(c)`` from which the entropy is derived.
    """
    terms = [
        round(n * math.log2(n) * _SCALE) if n else 0 for n in range(window_size + 2)
    ]
    deltas = lit([after - before for before, after in zip(terms, terms[1:])]).cast(
        "array<long>"
    )
    initial_state = struct(
        array_repeat(lit(0), len(alphabet)).alias("counts"),
        lit(0).cast("long").alias("total"),
        lit(terms[window_size]).cast("long").alias("least"),
    )

    def slide_window(state: Column, step: Column) -> Column:
        increment = deltas[
            state.counts[step.enters] - step.enters.eqNullSafe(step.leaves).cast("int")
        ]
        total = (
            state.total
            + increment
            - coalesce(deltas[state.counts[step.leaves] - 1], lit(0))
        )
        counts = transform(
            state.counts,
            lambda count, symbol: count
            + (symbol == step.enters).cast("int")
            - symbol.eqNullSafe(step.leaves).cast("int"),
        )
        min_total = when(step.is_full, least(state.least, total)).otherwise(state.least)
        return struct(
            counts.alias("counts"), total.alias("total"), min_total.alias("least")
        )

    def build_steps(symbols: Column) -> Column:
        return transform(
            symbols,
            lambda symbol, index: struct(
                symbol.alias("enters"),
                get(symbols, index - window_size).alias("leaves"),
                (index >= window_size - 1).alias("is_full"),
            ),
        )

    symbols = transform(
        split(candidate, ""), lambda char: instr(lit(alphabet), char) - 1
    )
    min_total = aggregate(_let(symbols, build_steps), initial_state, slide_window).least
    return math.log2(window_size) - min_total / (window_size * _SCALE)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Bind ``value`` so it is evaluated once, however often ``body`` references it."""
    return transform(array(value), body)[0]


def _prefix_sums(values: Column) -> Column:
    """Compute the prefix sums of a non-empty array, in blocks because each append copies the array."""

    def cumulative_sums(initial: Column, terms: Column) -> Column:
        initial_sums = array(initial).cast("array<int>")
        return aggregate(
            terms, initial_sums, lambda acc, x: array_append(acc, _last(acc) + x)
        )

    def sum_within_blocks(terms: Column) -> Column:
        starts = sequence(lit(1), size(terms), lit(_SUM_BLOCK))
        return transform(
            starts,
            lambda start: cumulative_sums(lit(0), F.slice(terms, start, _SUM_BLOCK)),
        )

    def add_block_offsets(blocks: Column) -> Column:
        offsets = cumulative_sums(lit(0), transform(blocks, lambda sums: _last(sums)))
        return zip_with(
            blocks,
            F.slice(offsets, 1, size(blocks)),
            lambda sums, offset: transform(
                F.slice(sums, 2, _SUM_BLOCK), lambda x: x + offset
            ),
        )

    return flatten(_let(_let(values, sum_within_blocks), add_block_offsets))


def _last(values: Column) -> Column:
    return element_at(values, -1)


def _find_matches(text: Column, pattern: str) -> Column:
    """Return each match's ``text``, ``start`` and ``end``, using match and gap lengths for offsets."""

    def add_offsets(match_texts: Column) -> Column:
        gaps = F.slice(split(text, pattern), 1, size(match_texts))
        ends = _prefix_sums(
            zip_with(gaps, match_texts, lambda gap, match: length(gap) + length(match))
        )
        matches = zip_with(
            match_texts,
            ends,
            lambda match, end: struct(
                match.alias("text"),
                (end - length(match)).alias("start"),
                end.alias("end"),
            ),
        )
        return when(size(match_texts) > 0, matches).otherwise(array())

    return _let(regexp_extract_all(text, lit(pattern), 0), add_offsets)


def _mask_spans(text: Column, spans: Column, mask: str) -> Column:
    """Join the gaps between spans with ``mask``. With starts and ends sorted independently, a gap
    exists exactly where an end precedes the next start."""
    gap_starts = array_prepend(sort_array(spans["end"]), 0)
    gap_ends = array_append(sort_array(spans["start"]), length(text))
    gaps = F.filter(
        zip_with(
            gap_starts,
            gap_ends,
            lambda a, b: struct(a.alias("start"), (b - a).alias("size")),
        ),
        lambda gap, index: (gap["size"] > 0) | index.isin(0, size(spans)),
    )

    # UTF-32 is fixed-width, so slicing doesn't scan the text. The decoder strips a leading byte
    # order mark, so prepend one to each gap to keep its content intact.
    def extract_gap(utf32: Column, gap: Column) -> Column:
        part = substring(utf32, 4 * gap.start + 1, 4 * gap["size"])
        return decode(concat(lit(codecs.BOM_UTF32_BE), part), "UTF-32")

    parts = _let(
        encode(text, "UTF-32"),
        lambda utf32: transform(gaps, lambda gap: extract_gap(utf32, gap)),
    )
    return array_join(parts, mask)
