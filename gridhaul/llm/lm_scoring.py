"""Score documents with a log-bilinear language model trained on the corpus itself.

The most frequent words have dedicated tokens in the neural model. Every other word maps to a suffix
bucket token and gets a share of that token's probability based on its exact corpus count. The model
is therefore normalized over the same events as the unigram baseline (all known words plus one
unknown word), so the two scores of a text are directly comparable.

Every training text is used for both counting and training. Texts are encoded once and partitioned
by content hash into rounds and into shards (the ``lot`` column) of about a million tokens. Each
task trains on one shard, and Spark averages the shards' parameters in fixed point after every
round. The model thus depends only on the rows, not on their order, the file layout or the cluster.
The word count table grows with the corpus and stays distributed; only a bounded number of the most
frequent words is sent to the tasks.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, inline, lit, log10, pmod, xxhash64, zeroifnull

from gridhaul.llm.frames import (
    Batches,
    map_batches,
    map_slices,
    stage_with_row_ids,
    select_texts,
)
from gridhaul.llm.kernels.arrays import (
    SLICE_BYTES,
    Ragged,
    slices,
    thrifty_memory,
    binary_to_ragged,
)
from gridhaul.llm.kernels.log_bilinear import LogBilinear, trigrams
from gridhaul.llm.kernels.vocabulary import (
    NUM_SUFFIX_BUCKETS,
    START_TOKEN,
    Vocabulary,
    hash_suffix_tokens,
    split_words_with_end_marker,
)
from gridhaul.operators.groups import explode_range
from gridhaul.workspace import scratch_folder, stage

SMOOTHING = 0.5
LEARNING_RATE = 0.3
# Parameters are quantized to integer multiples of this so that their sum is order-independent.
RESOLUTION = 2.0**-24
PARTIAL_SCORES_SCHEMA = (
    "doc_id long, n_tokens long, n_known long, count_gain double, context_gain double,"
    " rare array<struct<word: string, lift: float>>"
)


@dataclass(frozen=True)
class LanguageModel:
    """A trained model. `rare_counts` has ``word`` and ``count`` for known words not in `vocabulary`."""

    network: LogBilinear
    vocabulary: Vocabulary
    rare_counts: DataFrame
    train_tokens: int
    distinct_tokens: int


def train_language_model(
    docs: DataFrame,
    own_tokens: int = 1535,
    dimensions: int = 16,
    epochs: int = 1,
    rounds: int = 3,
    listed_words: int = 1 << 18,
    lot_tokens: int = 1 << 20,
) -> LanguageModel:
    """Train on the full corpus for `epochs` epochs, averaging parameters `rounds` times per epoch.

    Texts are ASCII-lowercased, split on ASCII whitespace and terminated with an end-of-text token.
    A null or empty text contains only that token. Duplicate rows count once per occurrence.
    `listed_words` limits the number of word counts sent to the tasks and does not affect scores.
    Each task trains on about `lot_tokens` tokens per round, regardless of corpus size.
    """
    texts = select_texts(docs)
    counts = stage(_word_counts(texts))
    vocabulary, rare_counts = _split_by_count(
        counts, own_tokens, max(own_tokens, listed_words)
    )
    bucket_totals = np.zeros((NUM_SUFFIX_BUCKETS, 2), np.int64)
    for bucket, *totals in (
        counts.groupBy("ending").agg(F.sum("count"), F.count("*")).collect()
    ):
        bucket_totals[bucket] = totals
    token_counts = vocabulary.token_masses(bucket_totals @ [1, SMOOTHING], SMOOTHING)
    unigram_probs = (
        token_counts / token_counts.sum()
        if token_counts.any()
        else np.full(len(token_counts), 1 / len(token_counts))
    )

    network = LogBilinear.untrained(unigram_probs, dimensions)
    num_shards = max(1, -(-int(bucket_totals[:, 0].sum()) // (rounds * lot_tokens)))
    encoded = _stage_by_round(texts, vocabulary.modelled(), rounds)
    for round_index in range(epochs * rounds):
        round_data = encoded.where(col("round") == round_index % rounds)
        network = _train_round(
            round_data, network, vocabulary.token_type, num_shards, round_index
        )
    return LanguageModel(
        network, vocabulary, rare_counts, *bucket_totals.sum(axis=0).tolist()
    )


def score_documents(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_known``, ``base_score`` and ``score`` for each row.

    Both scores are log10 probabilities of the whole text: ``base_score`` under a unigram baseline
    with add-0.5 smoothing, ``score`` under the model. A null or empty text is scored as a single
    end-of-text token. Duplicate rows and null ids are scored normally, and other columns are
    dropped. A model trained on an empty corpus has no known words and scores every text 0.
    """
    partial_scores = stage_with_row_ids(
        _partial_scores(select_texts(docs), model), "row"
    )
    rare_scores = (
        partial_scores.select("row", inline("rare"))
        .join(model.rare_counts, "word")
        .groupBy("row")
        .agg(
            F.count("*").alias("more_known"),
            F.sum(log10(1 + col("count") / SMOOTHING)).alias("more_count_gain"),
            F.sum("lift").alias("more_context_gain"),
        )
    )
    unknown_prob = SMOOTHING / (
        model.train_tokens + SMOOTHING * (model.distinct_tokens + 1)
    )
    count_gain = col("count_gain") + zeroifnull("more_count_gain")
    base_score = col("n_tokens") * float(np.log10(unknown_prob)) + count_gain
    return partial_scores.join(rare_scores, "row", "left").select(
        "doc_id",
        "n_tokens",
        (col("n_known") + zeroifnull("more_known")).alias("n_known"),
        base_score.alias("base_score"),
        (base_score + col("context_gain") + zeroifnull("more_context_gain")).alias(
            "score"
        ),
    )


def _word_counts(texts: DataFrame) -> DataFrame:
    def count_words(batch: pa.RecordBatch) -> dict:
        words, codes = split_words_with_end_marker(batch["text"])
        counts = np.bincount(codes.values, minlength=len(words))
        words = words.filter(pa.array(counts > 0))
        return {
            "word": words,
            "ending": hash_suffix_tokens(words),
            "count": counts[counts > 0],
        }

    counts = map_slices(
        texts, count_words, "word string, ending int, count long", limit=4 * SLICE_BYTES
    )
    return counts.groupBy("word", "ending").agg(F.sum("count").alias("count"))


def _split_by_count(
    counts: DataFrame, own_tokens: int, max_words: int
) -> tuple[Vocabulary, DataFrame]:
    """Return a vocabulary of up to `max_words` most frequent words, and the counts of the rest.

    There are few distinct counts, so the cutoff is found first from their histogram. Many words can
    tie at the cutoff; only as many as are needed to reach `own_tokens` are included.
    """
    cutoff, remaining_slots = 0, max_words
    for count, num_words in sorted(
        counts.groupBy("count").agg(F.count("*")).collect(), reverse=True
    ):
        if num_words > remaining_slots:
            cutoff = count
            break
        remaining_slots -= num_words
    in_vocab = col("count") > cutoff
    is_tied = col("count") == cutoff
    num_ties_needed = max(0, own_tokens - (max_words - remaining_slots))
    if (
        last_tied_word := counts.where(is_tied)
        .orderBy("word")
        .limit(num_ties_needed)
        .agg(F.max("word"))
        .first()[0]
    ):
        in_vocab |= is_tied & (col("word") <= last_tied_word)
    vocab_table = counts.where(in_vocab).toArrow()
    vocab_table = vocab_table.sort_by([("count", "descending"), ("word", "ascending")])
    words = vocab_table["word"].combine_chunks()
    frequencies = vocab_table["count"].to_numpy()
    vocabulary = Vocabulary(words, frequencies, min(own_tokens, len(vocab_table)))
    return vocabulary, counts.where(~in_vocab).select("word", "count")


def _stage_by_round(texts: DataFrame, vocabulary: Vocabulary, rounds: int) -> DataFrame:
    """Stage each row's ``tokens``, content hash (``draw``) and training ``round``.

    Duplicate rows are numbered so that they hash differently. The output is partitioned by round,
    so each round reads only its own files.
    """

    def encode(batch: pa.RecordBatch) -> dict:
        values, offsets = vocabulary.read(batch["text"]).tokens
        tokens = Ragged(values.astype(vocabulary.token_type), offsets)
        return {"doc_id": batch["doc_id"], "tokens": tokens.to_binary()}

    encoded = map_slices(texts, encode, "doc_id long, tokens binary")
    row_counts = encoded.groupBy(*encoded.columns).count()
    with_rounds = (
        explode_range(row_counts, "copy", lit(1).cast("long"), col("count"))
        .select("tokens", xxhash64(*encoded.columns, "copy").alias("draw"))
        .withColumn("round", pmod("draw", lit(rounds)))
    )
    with_rounds.write.parquet(
        path := scratch_folder(texts.sparkSession), partitionBy="round"
    )
    return texts.sparkSession.read.schema(with_rounds.schema).parquet(path)


def _train_round(
    encoded: DataFrame,
    network: LogBilinear,
    token_type: np.dtype,
    num_shards: int,
    round_index: int,
) -> LogBilinear:
    """Train on each shard starting from `network`, then average the resulting parameters."""

    def train_shard(shard: pa.Table) -> pa.Table:
        with thrifty_memory():
            tokens = binary_to_ragged(
                shard.sort_by("draw")["tokens"].combine_chunks(), token_type
            )
            rng = np.random.default_rng([round_index, shard["lot"][0].as_py()])
            learning_rate = LEARNING_RATE / np.sqrt(1 + round_index)
            parameters = network.trained(
                trigrams(tokens, START_TOKEN), learning_rate, rng
            )
        quantized = np.rint(parameters.ravel() / RESOLUTION).astype(np.int64)
        return pa.table({"cell": np.arange(len(quantized)), "steps": quantized})

    sharded = encoded.withColumn(
        "lot", pmod(xxhash64("draw"), lit(num_shards)).cast("int")
    )
    by_shard = sharded.repartitionById(num_shards, "lot").groupBy("lot")
    by_parameter = by_shard.applyInArrow(train_shard, "cell long, steps long").groupBy(
        "cell"
    )
    means = by_parameter.agg(
        (F.sum("steps") / F.count("*") * RESOLUTION).alias("mean")
    ).toArrow()
    parameters = network.parameters.copy()
    parameters.reshape(-1)[means["cell"].to_numpy()] = means["mean"].to_numpy()
    return LogBilinear(network.shares, parameters)


def _partial_scores(texts: DataFrame, model: LanguageModel) -> DataFrame:
    """Score in-vocabulary words relative to unknown words, and collect the others in ``rare``."""
    network = model.network
    vocabulary = model.vocabulary

    def score_batches(batches: Batches) -> Batches:
        normalizer = None
        for batch in slices(batches):
            normalizer = normalizer or network.normaliser()
            words, counts, codes, tokens = vocabulary.read(batch["text"])
            context_gains = normalizer.lifts(
                trigrams(tokens, START_TOKEN)
            ) / np.float32(np.log(10))
            in_vocab = counts[codes.values] > 0
            starts = codes.offsets[:-1]
            count_gains = np.log10(1 + counts / SMOOTHING)[codes.values]
            rare_codes = codes.where(~in_vocab)
            fields = [words.take(rare_codes.values), pa.array(context_gains[~in_vocab])]
            rare_words = Ragged(
                pa.StructArray.from_arrays(fields, ["word", "lift"]), rare_codes.offsets
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_tokens": codes.lengths,
                    "n_known": codes.lengths - rare_codes.lengths,
                    "count_gain": np.add.reduceat(count_gains, starts),
                    "context_gain": np.add.reduceat(
                        context_gains * in_vocab, starts, dtype=float
                    ),
                    "rare": rare_words.to_lists(),
                }
            )

    return map_batches(texts, score_batches, PARTIAL_SCORES_SCHEMA)
