"""Synthetic corpora and reference implementations for testing the corpus operators."""

import random
import re
from collections.abc import Callable, Sequence
from itertools import combinations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

# Internal and output column names used by the operators, including spelling variants.
CONFLICTING_COLUMNS = (
    "text_hash",
    "_own",
    "_id",
    "_hash",
    "_text",
    "_item",
    "_lines",
    "_score",
    "_match",
    "_block",
    "row",
    "node",
    "count",
    "name",
    "group",
    "number",
    "position",
    "repeats",
    "line",
    "key",
    "KEPT",
    "keep_id",
    "component_id",
    "n_shingles",
    "score",
    "size",
    "shard",
    "slot",
    "removed",
    "host",
    "rule",
    "verdict",
    "length",
    "offset",
    "ids",
    "n_tokens",
    "rank",
    "a.b",
    "n_links",
    "lot",
    "links",
    "runs",
    "collapsed",
    "groups",
    "id_pairs",
    "_row",
    "block",
    "weight",
)


def create_documents_df(
    spark: SparkSession, rows: Sequence[tuple], partitions: int = 3
) -> DataFrame:
    ids = [row[0] for row in rows]
    texts = [row[1] for row in rows]
    table = pa.table(
        {"doc_id": pa.array(ids, pa.int64()), "text": pa.array(texts, pa.string())}
    )
    return spark.createDataFrame(table).repartition(partitions)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, lit("extra")))


def generate_words(rng: random.Random, count: int) -> list[str]:
    return [
        "".join(rng.choices("abcdeéfgh", k=rng.randint(2, 7))) for _ in range(count)
    ]


def lowercase_ascii(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def tokenize(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", lowercase_ascii(text))


def brute_force_components(items: Sequence, has_edge: Callable) -> list[int]:
    """Label each item with the smallest index in its connected component by checking all pairs."""
    labels = list(range(len(items)))
    for a, b in combinations(range(len(items)), 2):
        if labels[a] != labels[b] and has_edge(items[a], items[b]):
            low, high = sorted((labels[a], labels[b]))
            labels = [low if label == high else label for label in labels]
    return labels


def levenshtein(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, a_char in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, b_char in enumerate(b):
            row.append(
                min(row[j] + 1, prev_row[j + 1] + 1, prev_row[j] + (a_char != b_char))
            )
    return row[-1]


def get_shingles(text: str | None, width: int = 5) -> set[tuple]:
    words = tokenize(text)
    starts = range(max(1, len(words) - width + 1) if words else 0)
    return {tuple(words[start : start + width]) for start in starts}


def generate_templated_texts(
    rng: random.Random, count: int, slots: int = 13, values: int = 6
) -> list[str]:
    """Generate texts that differ only in a few slots: all similar, but rarely near-duplicates."""
    template_parts = [" ".join(generate_words(rng, 12)) for _ in range(slots)]
    return [
        " ".join(
            f"{words} slot{n}-{rng.randrange(values)}"
            for n, words in enumerate(template_parts)
        )
        for _ in range(count)
    ]


def brute_force_runs(
    words: Sequence, min_length: int = 6, min_exponent: int = 4
) -> list[tuple]:
    """Return (start, length, period) for every run by scanning the words once per period."""
    period_by_span = {}
    for period in range(1, len(words) // min_exponent + 1):
        start = 0
        for end in range(period, len(words) + 1):
            if end == len(words) or words[end] != words[end - period]:
                if end - start >= max(min_length, min_exponent * period):
                    period_by_span.setdefault((start, end - start), period)
                start = end - period + 1
    return sorted(
        ((*span, period) for span, period in period_by_span.items()),
        key=lambda run: run[::2],
    )


def remove_runs(words: Sequence[str], runs: Sequence[tuple]) -> str:
    drop_indices = {
        i
        for start, length, period in runs
        for i in range(start + period, start + length)
    }
    return " ".join(word for i, word in enumerate(words) if i not in drop_indices)
