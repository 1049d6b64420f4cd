"""Split documents into overlapping chunks and compute chunk statistics.

Each chunk's boundaries depend on the previous chunk, which no built-in function can express. An
Arrow UDF therefore splits each document, and Spark handles the rest.
"""

import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_min,
    arrays_zip,
    arrow_udf,
    col,
    greatest,
    lit,
    posexplode,
    posexplode_outer,
    transform,
    try_divide,
)

from lakelore.execution import with_arrow_batch_limit
from lakelore.functions.text import WHITE_SPACE

CHUNK_KEY = ("doc_id", "chunk_no")


@dataclass(frozen=True)
class Splitter:
    """Recursive character text splitter.

    Chunks have at most ``size`` characters and overlap by up to ``overlap``. Text is split before
    the coarsest of the ``separators`` it contains. Segments that are still too long are split on
    the finer separators, falling back to individual characters.
    """

    size: int = 1000
    overlap: int = 200
    separators: Sequence[str] = ("\n\n", "\n", " ")

    def __post_init__(self) -> None:
        if not 0 <= self.overlap < self.size:
            raise ValueError("overlap must be at least 0 and less than size")

    def split(self, text: str) -> list[tuple[int, str]]:
        """Return each chunk's offset and text, trimming whitespace and dropping empty chunks."""
        chunks = []
        for start, end in self._spans(text, 0, len(text), self.separators):
            if chunk := text[start:end].lstrip(WHITE_SPACE):
                chunks.append((end - len(chunk), chunk.rstrip(WHITE_SPACE)))
        return chunks

    def _spans(
        self, text: str, start: int, end: int, separators: Sequence[str]
    ) -> Iterator[tuple[int, int]]:
        if end - start <= self.size:
            yield start, end
            return
        boundaries = range(start, end + 1)
        remaining_separators = ()
        for i, separator in enumerate(separators):
            matches = re.compile(re.escape(separator)).finditer(text, start, end)
            if offsets := [match.start() for match in matches]:
                boundaries = sorted({start, *offsets, end})
                remaining_separators = separators[i + 1 :]
                break

        start_idx, max_idx = 0, len(boundaries) - 1
        while start_idx < max_idx:
            end_idx = max(
                bisect_right(boundaries, boundaries[start_idx] + self.size) - 1,
                start_idx + 1,
            )
            yield from self._spans(
                text, boundaries[start_idx], boundaries[end_idx], remaining_separators
            )
            if end_idx == max_idx:
                return
            # Use the largest allowed overlap that still leaves room for the next segment.
            min_offset = max(
                boundaries[end_idx] - self.overlap, boundaries[end_idx + 1] - self.size
            )
            start_idx = min(bisect_left(boundaries, min_offset), end_idx)

    def chunks_of(self, text: Column | str) -> Column:
        """Split a text column into an array of ``(start_index, text)`` structs, empty for null."""

        @arrow_udf("array<struct<start_index:int, text:string>>")
        def split_text(texts: pa.Array) -> pa.Array:
            chunk_type = pa.struct([("start_index", pa.int32()), ("text", pa.string())])
            list_type = pa.list_(chunk_type)
            # Convert one document at a time: Python strings can take up to 4x their UTF-8 size.
            chunk_arrays = [
                pa.array([self.split(text.as_py() or "")], list_type) for text in texts
            ]
            return pa.concat_arrays(chunk_arrays)

        return split_text(text)


DEFAULT_SPLITTER = Splitter()


def chunk_documents(
    documents: DataFrame,
    splitter: Splitter = DEFAULT_SPLITTER,
    keep_empty: bool = False,
) -> DataFrame:
    """Explode ``page_content`` into one row per chunk: ``chunk_no``, ``start_index`` and ``text``.

    All other columns are passed through. With ``keep_empty``, a document without chunks produces
    one row with all three chunk columns null.
    """
    explode = posexplode_outer if keep_empty else posexplode
    passthrough_cols = [
        column for column in documents.columns if column != "page_content"
    ]
    chunks = explode(splitter.chunks_of("page_content")).alias("chunk_no", "chunk")
    exploded = with_arrow_batch_limit(documents).select(*passthrough_cols, chunks)
    return exploded.select(*passthrough_cols, "chunk_no", "chunk.*")


def chunk_stats(
    documents: DataFrame, splitter: Splitter = DEFAULT_SPLITTER
) -> DataFrame:
    """Compute the chunk count and the mean, minimum and maximum chunk length per document."""
    lengths = transform(
        splitter.chunks_of("page_content"), lambda chunk: F.length(chunk["text"])
    )
    total_length = aggregate("lengths", lit(0.0), lambda acc, length: acc + length)
    docs_with_lengths = with_arrow_batch_limit(documents).withColumn("lengths", lengths)
    return docs_with_lengths.select(
        "doc_id",
        F.length("page_content").alias("doc_length"),
        F.size("lengths").cast("long").alias("chunk_count"),
        try_divide(total_length, F.size("lengths")).alias("avg_length"),
        array_min("lengths").alias("min_length"),
        array_max("lengths").alias("max_length"),
    )


def chunk_overlap(
    documents: DataFrame,
    splitter: Splitter = DEFAULT_SPLITTER,
    max_overlap: int = 300,
    tolerance: int = 50,
) -> DataFrame:
    """Measure the overlap between each chunk and the previous one.

    ``offset_overlap`` is the exact overlap, computed from offsets. ``detected_overlap`` is inferred
    from the text alone: the length of the previous chunk's longest suffix, up to ``max_overlap``,
    that starts within ``tolerance`` characters of the start of the current chunk.
    """

    def find_overlap_length(previous: str, current: str) -> int:
        # If a suffix is absent, all longer ones are too, so binary search gives an upper bound.
        prefix = current[: max_overlap + tolerance]
        lengths = range(1, min(max_overlap, len(previous)) + 1)
        upper_bound = bisect_left(
            lengths, True, key=lambda n: previous[-n:] not in prefix
        )
        return next(
            (
                n
                for n in range(upper_bound, 0, -1)
                if previous[-n:] in current[: n + tolerance]
            ),
            0,
        )

    @arrow_udf("int")
    def detect_overlap(previous: pa.Array, current: pa.Array) -> pa.Array:
        return pa.array(
            map(find_overlap_length, previous.to_pylist(), current.to_pylist()),
            pa.int32(),
        )

    chunks = col("chunks")
    adjacent_pairs = arrays_zip(
        chunks.alias("before"), F.slice(chunks, 2, F.size(chunks)).alias("after")
    )
    previous = col("pair.before")
    current = col("pair.after")
    offset_overlap = (
        previous["start_index"] + F.length(previous["text"]) - current["start_index"]
    )
    return (
        with_arrow_batch_limit(documents)
        .select("doc_id", splitter.chunks_of("page_content").alias("chunks"))
        .select("doc_id", posexplode(adjacent_pairs).alias("place", "pair"))
        .where(current.isNotNull())
        .select(
            "doc_id",
            (col("place") + 1).alias("chunk_no"),
            detect_overlap(previous["text"], current["text"]).alias("detected_overlap"),
            greatest(offset_overlap, lit(0)).alias("offset_overlap"),
        )
    )
