"""URL allowlists and blocklists, applied through a Bloom filter cascade.

A URL expands to lookup *keys*: each parent domain of its host combined with each prefix of its
path. The first filter holds the rule keys, the second holds the first's false positives in the
corpus, the third the rule keys that pass the second, and so on until none remain. The cascade is
then exact for every key of that corpus, at a few bytes per rule, and pages are classified map-side,
without a join. It must be rebuilt for each corpus.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrow_udf,
    bit_or,
    bool_or,
    call_function,
    coalesce,
    col,
    concat,
    explode,
    flatten,
    left,
    lit,
    regexp_extract,
    regexp_replace,
    sort_array,
    struct,
    transform,
    when,
)

from gridhaul.llm.frames import (
    Batches,
    ascii_lower,
    unique_column_name,
    map_batches,
    map_slices,
)
from gridhaul.llm.kernels.arrays import Ragged, lengths_to_offsets, run_starts
from gridhaul.llm.kernels.bloom import (
    BloomFilterCascade,
    BloomFilter,
    Shape,
    fingerprints,
)
from gridhaul.workspace import stage

ALLOW, BLOCK = "allow", "block"
SUBSEQUENT_LEVEL_ERROR_RATE = 1 / 16
# Enough for about 50 million rules. The cascade is sent to every executor.
MAX_CASCADE_BYTES = 256 << 20
URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)"


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW
) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to each row based on its ``url``.

    The host runs from the first ``://`` to a ``/``, ``?`` or ``#`` and is ASCII-lowercased; the
    path runs from there to a ``?`` or ``#``. Both are empty for a null URL or one without ``://``.

    `rules` has ``host``, ``path`` and ``verdict``. A rule matches its host and all subdomains by
    path prefix. The longest rule wins, with ties broken by the longer host. A rule listed with both
    verdicts blocks. Rules without a host or a valid verdict are ignored, and a null path matches
    every path. An unmatched URL gets a null ``rule`` and the `default` verdict. Duplicate rows get
    the same verdict, and existing columns with the output names are replaced.
    """
    rules = stage(_deduplicate_rules(rules))
    url = coalesce(col("url").cast("string"), lit(""))
    parsed = pages.drop("host", "path", "rule", "verdict").withColumns(
        {
            "host": ascii_lower(regexp_extract(url, URL_PARTS_PATTERN, 1)),
            "path": regexp_extract(url, URL_PARTS_PATTERN, 2),
        }
    )
    keys = _keys(rules)
    rule_cascade = build_cascade(
        rules.select("key"), parsed.select(explode(keys).alias("key"))
    )
    block_cascade = build_cascade(
        rules.where("blocks").select("key"), rules.select("key")
    )

    @arrow_udf("rule string, blocks boolean")
    def find_first_match(candidates: pa.Array) -> pa.Array:
        flat_keys = candidates.flatten()
        hashes = fingerprints(flat_keys)
        indices = Ragged(
            np.arange(len(flat_keys)),
            lengths_to_offsets(candidates.value_lengths().to_numpy()),
        )
        matches = indices.where(rule_cascade.contains(hashes))
        first_indices = np.zeros(len(candidates), np.int64)
        first_indices[matches.lengths > 0] = matches.values[run_starts(matches.owners)]
        selected = pa.array(first_indices, mask=matches.lengths == 0)
        fields = [
            flat_keys.take(selected),
            pa.array(block_cascade.contains(hashes)).take(selected),
        ]
        return pa.StructArray.from_arrays(fields, ["rule", "blocks"])

    match_col = unique_column_name(parsed, "match")
    is_blocked = col(match_col)["blocks"]
    return (
        # Spark cannot pass nested lambdas directly to a Python UDF; the explode separates the two.
        parsed.withColumn(match_col, explode(array(keys)))
        .withColumn(match_col, find_first_match(match_col))
        .withColumn("rule", col(match_col)["rule"])
        .withColumn(
            "verdict",
            when(is_blocked, BLOCK).when(~is_blocked, ALLOW).otherwise(default),
        )
        .drop(match_col)
    )


def build_cascade(
    members: DataFrame,
    universe: DataFrame,
    first_error_rate: float | None = None,
    max_bytes: int = MAX_CASCADE_BYTES,
) -> BloomFilterCascade:
    """Build a cascade that separates `members` from the rest of `universe` by their ``key`` column.

    By default the first filter has about as many false positives as members, so the size is linear
    in the members and logarithmic in the universe. Raises `ValueError` if it exceeds `max_bytes`.
    """
    included = stage(members.distinct())
    excluded = universe
    levels: list[BloomFilter] = []
    while num_keys := included.count():
        error_rate = SUBSEQUENT_LEVEL_ERROR_RATE
        if not levels:
            error_rate = first_error_rate or min(
                error_rate, num_keys / max(1, universe.count())
            )
        shape = Shape.fitting(num_keys, error_rate, seed=len(levels))
        if 8 * shape.words + sum(level.bits.nbytes for level in levels) > max_bytes:
            raise ValueError(
                f"the cascade would exceed {max_bytes} bytes; split the list"
            )
        levels.append(_build_bloom_filter(included, shape))
        false_positives = _apply_bloom_filter(excluded, levels[-1])
        if len(levels) == 1:
            false_positives = false_positives.distinct().join(
                included, "key", "left_anti"
            )
        included, excluded = stage(false_positives), included
    return BloomFilterCascade(tuple(levels))


def _build_bloom_filter(keys: DataFrame, shape: Shape) -> BloomFilter:
    def set_bits(batches: Batches) -> Batches:
        bits = np.zeros(shape.words, np.uint64)
        for batch in batches:
            hashes = fingerprints(batch["key"])
            for probe in range(shape.probes):
                np.bitwise_or.at(bits, *shape.places(hashes, probe))
        word_indices = np.flatnonzero(bits)
        yield pa.record_batch(
            {"word": word_indices, "bits": bits[word_indices].view(np.int64)}
        )

    words = map_batches(keys, set_bits, "word long, bits long")
    merged = words.groupBy("word").agg(bit_or("bits").alias("bits")).toArrow()
    bits = np.zeros(shape.words, np.int64)
    bits[merged["word"].to_numpy()] = merged["bits"].to_numpy()
    return BloomFilter(shape, bits.view(np.uint64))


def _apply_bloom_filter(keys: DataFrame, bloom_filter: BloomFilter) -> DataFrame:
    def probe(batch: pa.RecordBatch) -> dict:
        return {
            "key": batch["key"].take(bloom_filter.passing(fingerprints(batch["key"])))
        }

    return map_slices(keys, probe, "key string", ["key"])


def _deduplicate_rules(rules: DataFrame) -> DataFrame:
    path = regexp_replace(coalesce("path", lit("")), "^(?=[^/])", "/")
    return (
        rules.where((col("host") != "") & col("verdict").isin(ALLOW, BLOCK))
        .groupBy(ascii_lower(col("host")).alias("host"), path.alias("path"))
        .agg(bool_or(col("verdict") == BLOCK).alias("blocks"))
        .withColumn("key", concat("host", "path"))
    )


def _keys(rules: DataFrame) -> Column:
    """Return a URL's keys in priority order, for the host label counts and path lengths in `rules`."""
    label_counts, path_lengths = (
        lit(sorted(values)).cast("array<int>")
        for values in rules.selectExpr(
            "collect_set(size(split(host, '[.]')))", "collect_set(length(path))"
        ).first()
    )
    hosts = transform(
        label_counts,
        lambda count: call_function("substring_index", col("host"), lit("."), -count),
    )
    paths = array_distinct(transform(path_lengths, lambda length: left("path", length)))

    def build_sort_key(host: Column, path: Column) -> Column:
        key = concat(host, path)
        return struct(F.length(key), F.length(host), key.alias("key"))

    candidates = transform(
        array_distinct(hosts),
        lambda host: transform(paths, lambda path: build_sort_key(host, path)),
    )
    return sort_array(flatten(candidates), asc=False)["key"]
