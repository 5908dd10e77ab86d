"""Builders for small test corpora. All prose, low-quality text and vectors are synthetic."""

import random
from collections.abc import Callable, Hashable, Iterable, Sequence
from itertools import combinations, product
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.builders import create_df

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
LABELS_SCHEMA = "doc_id long, quality int"
EMBEDDINGS_SCHEMA = "vec_id long, embedding array<float>, label int"

_SYLLABLES = "ba ce di fo gu ha je ki lo mu na pe ri so tu va".split()
_WORDS = [
    "".join(parts) for size in (1, 2, 3) for parts in product(_SYLLABLES, repeat=size)
]
_FREQUENCIES = [1 / rank for rank in range(2, len(_WORDS) + 2)]

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\n\v\f",
    "one",
    "Two WORDS",
    "a a a a a a\na a a a a a\n\n--\n--\n",
    "ΟΔΟΣ İstanbul STRAßE e\N{COMBINING ACUTE ACCENT} \N{KELVIN SIGN}elvin",
    "no\N{NO-BREAK SPACE}break \N{IDEOGRAPHIC SPACE} \x00 \x1c \x85 \N{LINE SEPARATOR} end",
    "日本語のテキスト。😀 it's 12345 'S <|endoftext|>x",
]


def prose(seed: int, words: int = 120, words_per_line: int = 40) -> str:
    """Generate lines of text with Zipf-like word frequencies, as in natural language."""
    sampled_words = random.Random(seed).choices(_WORDS, _FREQUENCIES, k=words)
    lines = (
        sampled_words[i : i + words_per_line] for i in range(0, words, words_per_line)
    )
    return "\n".join(" ".join(line).capitalize() + "." for line in lines)


def junk(seed: int, words: int = 120) -> str:
    """Generate low-quality text with one of three defects: symbols, all caps or repeated words."""
    tokens = prose(seed, words).split()
    repeated = [word for word in tokens[:6] for _ in range(words // 6)]
    variants = (
        [f"{word}###" for word in tokens],
        [f"{word.upper()}!!" for word in tokens],
        repeated,
    )
    return " ".join(variants[seed % 3])


def replace_word(text: str, index: int, replacement: str) -> str:
    """Return `text` with the word at `index` replaced."""
    words = text.split(" ")
    words[index] = replacement
    return " ".join(words)


def documents(spark: SparkSession, texts: Iterable[str | None | tuple]) -> DataFrame:
    """Create a documents DataFrame from texts (numbered from 0) or `(doc_id, text)` pairs."""
    pairs = [
        item if isinstance(item, tuple) else (i, item) for i, item in enumerate(texts)
    ]
    rows = [(doc_id, text, "en", None, len(text or "")) for doc_id, text in pairs]
    return create_df(spark, rows, DOCUMENTS_SCHEMA)


def add_placeholder_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add literal columns, each with its own name as the value."""
    return df.withColumns({name: lit(name) for name in names})


def write_corpus(directory: Path, docs_df: DataFrame, labels=(), embeddings=()) -> str:
    """Write the documents, labels and embeddings tables as Parquet."""
    tables = {
        "documents": docs_df,
        "labels": create_df(docs_df.sparkSession, labels, LABELS_SCHEMA),
        "embeddings": create_df(docs_df.sparkSession, embeddings, EMBEDDINGS_SCHEMA),
    }
    for name, df in tables.items():
        df.coalesce(2).write.parquet(str(directory / f"{name}.parquet"))
    return str(directory)


def brute_force_components(
    nodes: Sequence[Hashable], has_edge: Callable[..., bool]
) -> dict:
    """Map each node to the smallest node in its connected component by checking all pairs."""
    components = {node: node for node in nodes}
    for src, dst in combinations(nodes, 2):
        if components[src] != components[dst] and has_edge(src, dst):
            low, high = sorted((components[src], components[dst]))
            components = {
                node: low if root == high else root for node, root in components.items()
            }
    return components
