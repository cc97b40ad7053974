"""Test data builders for small corpora. All texts are synthetic."""

import random
import re
from collections.abc import Hashable, Iterable

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import sample_data_dir

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
# Intermediate and output column names used by the operators.
CLASHING_NAMES = (
    *(
        "carried",
        "copies",
        "spans",
        "cuts",
        "edits",
        "terms",
        "text_key",
        "hashes",
        "fingerprint",
        "place",
    ),
    *(
        "rank",
        "variant",
        "anchors",
        "salt",
        "_salt",
        "kept",
        "n_words",
        "n_tokens",
        "ids",
        "start",
        "node",
        "segment",
    ),
)
_SYLLABLES = [consonant + vowel for consonant in "bdgklmnprst" for vowel in "aeioué"]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(
    seed: Hashable, num_words: int, syllable_range: tuple[int, int] = (1, 4)
) -> str:
    """Generate one line of synthetic words. Texts from different seeds have no phrases in common."""
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(*syllable_range)))
        for _ in range(num_words)
    )


def replace_words(text: str, *positions: int, mark: str = "changed") -> str:
    """Replace the word at each given position with ``mark`` followed by that position."""
    return " ".join(
        f"{mark}{i}" if i in positions else word
        for i, word in enumerate(text.split(" "))
    )


def make_document(
    doc_id: int | None,
    text: str | None,
    lang: str | None = "en",
    source: str | None = "web",
) -> dict:
    return {
        "doc_id": doc_id,
        "text": text,
        "lang": lang,
        "source": source,
        "n_chars": text and len(text) or None,
    }


def make_documents(texts: Iterable[str | None], first_id: int = 0) -> list[dict]:
    return [make_document(doc_id, text) for doc_id, text in enumerate(texts, first_id)]


def make_edge_case_documents() -> list[dict]:
    """Build rows covering nulls in every column, empty/short/long texts, special characters, and duplicate rows and IDs."""
    return [
        make_document(-1, None),
        make_document(-2, ""),
        make_document(-3, " \t\r\n\x0b\x0c"),
        make_document(-4, "One"),
        make_document(-5, "two Words"),
        make_document(
            -6,
            "\ufeff😀 no\u00a0break İß ΑΣ 東京\x00\x1c\x85\u2028 e\u0301 "
            + generate_text("signs", 60),
        ),
        make_document(
            -7, "\n".join(generate_text(("long", line), 100) for line in range(400))
        ),
        make_document(-8, "x" * 30_000),
        make_document(-9, generate_text("unlabelled", 80), lang=None, source=None),
        make_document(None, generate_text("nameless", 80)),
        make_document(None, None, None, None),
        *[make_document(-10, generate_text("twice", 80))] * 2,
        make_document(-11, generate_text("one of two", 80)),
        make_document(-11, generate_text("the other", 80)),
        make_document(2**62, generate_text("far", 80)),
    ]


def read_sample_rows(table: str = "documents", size: str = "sf0.001") -> list[dict]:
    return pq.read_table(f"{sample_data_dir(size)}/{table}.parquet").to_pylist()


def make_df(
    spark: SparkSession, rows: Iterable[dict], schema: pa.Schema = DOCUMENT_SCHEMA
) -> DataFrame:
    """Build a three-partition DataFrame with extra columns whose names collide with those the operators use."""
    df = spark.createDataFrame(pa.Table.from_pylist(list(rows), schema)).repartition(3)
    return df.withColumns({name: F.lit(name) for name in CLASHING_NAMES})


def reference_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the smallest node in its connected component, computed by merging sets."""
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components[a] |= components[b]
            components.update(dict.fromkeys(components[b], components[a]))
    return {node: min(members) for node, members in components.items()}
