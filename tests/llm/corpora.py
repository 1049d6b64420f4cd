"""Small test corpora. All texts are synthetic."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, lit

from tests.support import create_dataframe

Document = tuple[int | None, str | None]

# Column names that the operators also use internally.
CONFLICTING_COLUMNS = (
    "block",
    "bucket",
    "text_hash",
    "count",
    "_range",
    "root",
    "spans",
    "keep",
    "row",
)

_SYLLABLES = "ka lo mi ren tu sa ve dor ni é pa shi".split()


def generate_text(seed: int, num_words: int) -> str:
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    )
    return " ".join(word + "." * (rng.random() < 0.1) for word in words)


def edge_case_documents() -> list[Document]:
    """Return rows with duplicates, shared passages, a frequent line and edge-case IDs and texts."""
    passage = generate_text(1, 60)
    line = generate_text(2, 7)
    rows = [
        (n, f"{generate_text(n, 30)} {line} {generate_text(-n - 99, 25)}")
        for n in range(100, 160)
    ]
    rows += [
        (n, f"{generate_text(n, n % 40)}\n{passage} {generate_text(n + 500, 9)}")
        for n in range(200, 215)
    ]
    rows += [(n, generate_text(3, 80)) for n in range(300, 340)]
    return rows + [
        (1, None),
        (2, ""),
        (3, " \t\r\n\x0b\x0c"),
        (4, "One"),
        (5, "a " * 400),
        (6, "a " * 90),
        (7, "😀é\u00a0\u2003 中文\x00 " * 40),
        (8, "x" + "😀é\u00a0\u2003 中文\x00 " * 12),
        (9, passage.replace(" ", "\t \n")),
        (-5, generate_text(4, 45)),
        (2**62, generate_text(4, 45).upper()),
        (10, generate_text(5, 50)),
        (10, generate_text(5, 50)),
        (11, f"{generate_text(6, 40)} left"),
        (11, f"right {generate_text(6, 40)} and {generate_text(6, 40)}"),
        (None, f"{passage} {generate_text(7, 30)}"),
        (None, None),
        (12, f"{generate_text(8, 30_000)} {generate_text(8, 100)}"),
    ]


def documents(
    spark: SparkSession, rows: Iterable[Document], lang: str | None = "en"
) -> DataFrame:
    """Create a three-partition documents DataFrame with extra columns to test name collisions."""
    metadata_columns = {
        "lang": lit(lang).cast("string"),
        "source": lit(None).cast("string"),
        "n_chars": length("text").cast("long"),
    }
    df = create_dataframe(spark, "doc_id long, text string", rows).repartition(3)
    return df.withColumns(
        metadata_columns | dict.fromkeys(CONFLICTING_COLUMNS, lit("extra"))
    )


def group_texts_by_id(rows: Iterable[Document]) -> list[tuple[int | None, list[str]]]:
    """Return the distinct texts per ID, sorted by ID with nulls last. Null texts become empty."""
    texts = {}
    for doc_id, text in rows:
        texts.setdefault(doc_id, set()).add(text or "")
    return [(i, sorted(texts[i])) for i in sorted(texts, key=lambda i: (i is None, i))]


def sample_documents(tables) -> list[Document]:
    return [(row["doc_id"], row["text"]) for row in tables.rows("documents")]
