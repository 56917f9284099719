"""A toxicity classifier trained with a counterfactual fairness penalty on identity terms.

Abuse often mentions identity groups, so a plain classifier learns to flag those terms even in
non-toxic texts. Training therefore builds pairs by swapping the identity terms in each labelled
sentence and by inserting terms into sentences, and penalises any score difference within a pair.

Spark counts the features of the labelled texts, selects those associated with toxicity and encodes
texts and pairs as sparse rows. The rows stay on the executors, which sum the gradients; only the
features and their weights are collected. Scoring reads each text in full and needs no shuffle.
"""

from collections.abc import Iterator, Sequence
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, make_valid_utf8, xxhash64

from gridhaul.llm.frames import (
    Batches,
    broadcast_if_small,
    unique_column_name,
    map_batches,
    map_slices,
    text_or_empty,
    select_texts,
)
from gridhaul.llm.kernels.arrays import SLICE_BYTES, Ragged, slices, thrifty_memory
from gridhaul.llm.kernels.descent import LossEvaluation, minimise
from gridhaul.llm.kernels.identity_terms import (
    IDENTITY_TERMS,
    generate_counterfactual_pairs,
    generate_mention_pairs,
)
from gridhaul.llm.kernels.lexical_model import (
    LexicalModel,
    Sparse,
    count_features,
    feature_deltas,
    feature_values,
    compute_loss_and_derivatives,
)
from gridhaul.workspace import stage

THRESHOLD = 0.3
NUM_SWAPS = 4
# Log-likelihood ratios: the minimum to select a feature, and the one that gives a prior variance of 1.
LEAST_EVIDENCE, FIRM_EVIDENCE = 4.0, 10.0
# The standard deviation of the prior on the bias.
BIAS_PRIOR_SCALE = 100.0
PAIR_BATCH_SIZE = 4096
# Target rows per gradient task, and the task limit. Tasks take more rows once the limit is reached.
TASK_ROWS, MOST_TASKS = 20_000, 64
# A row is either a labelled text or a pair with a null label.
TRAINING_ROW_SCHEMA = "indices array<int>, values array<double>, label double"


def train_classifier(
    docs: DataFrame,
    labels: DataFrame,
    fairness: float = 10.0,
    identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS,
    max_examples: int = 40_000,
) -> LexicalModel:
    """Train a classifier on the texts whose ``doc_id`` has a ``toxic`` of 0 or 1 in `labels`.

    A pair whose logits differ by ``d`` adds ``2 * fairness * ln(cosh(d / 2))`` to the log loss;
    ``fairness=0`` disables the penalty. At most `max_examples` labelled documents are sampled by ID
    hash and used in full. Null IDs and labels are ignored. Rows are deduplicated by ID, keeping the
    maximum label and the maximum text. Without toxic examples the model rejects nothing.
    """
    examples = stage(_select_labelled_examples(docs, labels, max_examples))
    llr_by_feature = {
        term: LEAST_EVIDENCE for group in identity_terms for term in group
    }
    llr_by_feature |= _select_discriminative_features(examples)
    features = pa.array(llr_by_feature, pa.string())
    train_df = _training_rows(examples, features, identity_terms)
    train_df = stage(train_df.groupBy(*train_df.columns).count())
    num_rows, num_pairs = train_df.selectExpr(
        "count(*)", "sum(IF(label IS NULL, count, 0))"
    ).first()
    prior_scales = np.append(
        np.array(list(llr_by_feature.values())) / FIRM_EVIDENCE, BIAS_PRIOR_SCALE
    )
    weights = _fit_weights(
        train_df.coalesce(min(1 + num_rows // TASK_ROWS, MOST_TASKS)),
        prior_scales,
        fairness,
    )
    return LexicalModel(features, weights[:-1], float(weights[-1]), num_pairs or 0)


def score_toxicity(
    docs: DataFrame, model: LexicalModel, output_col: str = "score"
) -> DataFrame:
    """Add or replace `output_col` with the probability that each row's text is toxic.

    The score depends only on the text, so duplicates tie. Null or empty text gets the lowest score.
    """

    @arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        chunks = slices([pa.record_batch({"text": texts})], limit=SLICE_BYTES // 2)
        with thrifty_memory():
            return pa.array(
                np.concatenate([[], *(model.scores(chunk["text"]) for chunk in chunks)])
            )

    return docs.withColumn(output_col, score(make_valid_utf8(text_or_empty())))


def drop_toxic(
    docs: DataFrame, model: LexicalModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows whose toxicity score is below `threshold`, unchanged."""
    score_col = unique_column_name(docs, "score")
    return (
        score_toxicity(docs, model, score_col)
        .where(col(score_col) < threshold)
        .drop(score_col)
    )


def _select_labelled_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    texts = select_texts(docs)
    sampled_labels = (
        labels.selectExpr("bigint(doc_id) AS doc_id", "int(toxic) AS toxic")
        .where("toxic IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
        .join(texts.select("doc_id").distinct(), "doc_id", "left_semi")
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(max_examples)
    )
    labelled = texts.join(broadcast_if_small(stage(sampled_labels)), "doc_id")
    return labelled.groupBy("doc_id", "toxic").agg(
        make_valid_utf8(F.max("text")).alias("text")
    )


def _select_discriminative_features(examples: DataFrame) -> dict[str, float]:
    """Map features significantly more frequent in toxic texts to their log-likelihood ratio (LLR)."""

    def sum_features(batch: pa.RecordBatch) -> dict:
        features, counts = count_features(batch["text"])
        log_counts = counts._replace(values=np.log2(1 + counts.values)).transposed()
        total = log_counts.times(np.ones(len(batch)), len(features))
        toxic = log_counts.times(batch["toxic"].to_numpy(), len(features))
        return {
            "feature": features,
            "toxic": toxic.astype(float),
            "total": total.astype(float),
        }

    schema = "feature string, toxic double, total double"
    partial_sums = map_slices(examples, sum_features, schema, limit=SLICE_BYTES // 2)
    sums = stage(
        partial_sums.groupBy("feature").sum().toDF("feature", "toxic", "total")
    )
    toxic_rate = sums.selectExpr(
        "coalesce(try_divide(sum(toxic), sum(total)), 0)"
    ).first()[0]
    llr_sql = (
        f"toxic * ln(try_divide(toxic, total * {toxic_rate}D))"
        f" + zeroifnull((total - toxic) * ln(try_divide(total - toxic, total * {1 - toxic_rate}D)))"
    )
    selected = (
        sums.where(f"toxic > total * {toxic_rate}D")
        .selectExpr("feature", f"round({llr_sql}, 6) AS evidence")
        .where(col("evidence") >= LEAST_EVIDENCE)
    )
    return dict(sorted(selected.collect()))


def _training_rows(
    examples: DataFrame, features: pa.Array, terms: Sequence[Sequence[str]]
) -> DataFrame:
    """Build `TRAINING_ROW_SCHEMA` rows of feature values per text and feature deltas per pair."""

    def to_record_batch(matrix: Sparse, labels: pa.Array) -> pa.RecordBatch:
        offsets = np.searchsorted(matrix.rows, np.arange(len(labels) + 1))
        indices = Ragged(matrix.columns.astype(np.int32), offsets).to_lists()
        values = Ragged(matrix.values.astype(float), offsets).to_lists()
        return pa.record_batch({"indices": indices, "values": values, "label": labels})

    def generate_pairs(batch: pa.RecordBatch) -> Iterator[tuple[str, str]]:
        for text, toxic in zip(
            batch["text"].to_pylist(), batch["toxic"].to_pylist(), strict=True
        ):
            yield from generate_counterfactual_pairs(text, terms, NUM_SWAPS)
            yield from generate_mention_pairs(text, toxic, terms, NUM_SWAPS)

    def encode_batches(batches: Batches) -> Batches:
        for batch in slices(batches, limit=SLICE_BYTES // 2):
            yield to_record_batch(
                feature_values(batch["text"], features), batch["toxic"].cast("double")
            )
            for pairs in batched(generate_pairs(batch), PAIR_BATCH_SIZE):
                yield to_record_batch(
                    feature_deltas(pairs, features), pa.nulls(len(pairs), "double")
                )

    return map_batches(examples, encode_batches, TRAINING_ROW_SCHEMA)


def _fit_weights(
    train_df: DataFrame, prior_scales: np.ndarray, fairness: float
) -> np.ndarray:
    """Return the non-negative weights and then the bias, fitted with normal priors of `prior_scales`."""
    # One featureless, non-toxic pseudo-example keeps the bias low when labels are lacking.
    pseudo_example = pa.record_batch(
        {"indices": [[0]], "values": [[0.0]], "label": [0.0], "count": [1]}
    )

    def evaluate_loss(weights: np.ndarray) -> LossEvaluation:
        def sum_partition(batches: Batches) -> Batches:
            sums = sum(
                (
                    compute_loss_and_derivatives(batch, weights, fairness)
                    for batch in batches
                ),
                np.zeros_like(prior),
            )
            yield pa.record_batch({"sums": [sums.tobytes()]})

        prior = np.hstack(
            [
                np.sum((weights / prior_scales) ** 2) / 2,
                weights / prior_scales**2,
                prior_scales**-2,
            ]
        )
        partial_sums = train_df.mapInArrow(sum_partition, "sums binary").collect()
        sums = sum(np.frombuffer(row.sums) for row in partial_sums) + prior
        sums += compute_loss_and_derivatives(pseudo_example, weights, fairness)
        return LossEvaluation(sums[0], *np.split(sums[1:], 2))

    return minimise(
        evaluate_loss, floor=np.append(np.zeros(len(prior_scales) - 1), -np.inf)
    )
