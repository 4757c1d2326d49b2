"""A toxicity classifier regularized with counterfactual logit pairing.

In labelled data, some identity terms occur mostly in abusive text, so a plain classifier learns to
flag the terms themselves. Here every labelled sentence with an identity term is paired with a copy
that has the term swapped, and the squared difference of their logits is added to the loss (Garg et
al., "Counterfactual fairness in text classification through robustness", 2019). The model is a
sparse logistic regression, so an insult carries the same weight regardless of text length.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from statistics import NormalDist

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    broadcast,
    col,
    count,
    desc,
    lit,
    log,
    min_by,
    pmod,
    struct,
    when,
    xxhash64,
)

from tallymill.llm.batches import Ragged, counts_to_offsets, slices, slice_batches
from tallymill.llm.columns import sanitize_text, expand_struct
from tallymill.llm.toxicity_features import (
    IDENTITY_TERMS,
    IdentityTermSwapper,
    text_features,
)
from tallymill.runtime.scratch import release, write_scratch_table, write_table
from tallymill.runtime.storage import Location, qualify_uri, escape_glob

_STEPS = 600
_INITIAL_WORKING_SET_ENTRIES = 1 << 17
_MODEL_SCHEMA = "features array<string>, weights array<double>, bias double"


@dataclass(frozen=True)
class ToxicityModel:
    features: pa.Array
    weights: np.ndarray
    bias: float

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is toxic."""
        feature_ids = text_features(texts, self.features).per_text
        logits = np.bincount(
            feature_ids.owners(), self.weights[feature_ids.values], len(texts)
        )
        return _sigmoid(logits + self.bias)


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    *,
    identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS,
    pairing: float = 1.0,
    sparsity: float = 0.25,
    miss_cost: float = 1.0,
    significance: float = 0.001,
    max_examples: int = 50_000,
) -> ToxicityModel:
    """Train a model on the documents whose ``toxic`` value in ``labels`` is 0 or 1.

    Identical texts are deduplicated and take the majority label; ties are toxic. At most
    ``max_examples`` distinct texts per class are sampled by id hash and reweighted to the original
    class size. The same limit applies to distinct counterfactual feature changes. Training uses
    every feature associated with the label at the ``significance`` level, which takes four bytes
    of application memory per selected feature in each text. ``pairing`` is the strength of the
    counterfactual penalty and ``sparsity`` that of the L1 penalty, which determines the features
    the model keeps. ``miss_cost`` is the cost of a false negative relative to a false positive.

    Null labels are ignored, and a document with conflicting labels is toxic. Without any labels
    the model scores everything just under 0.5.
    """
    docs = docs.select("doc_id", sanitize_text().alias("text"))
    docs = docs.withColumn("digest", xxhash64("text"))
    labelled = write_scratch_table(_deduplicate_labelled_texts(docs, labels))
    class_sizes = dict(labelled.groupBy("toxic").count().collect())
    clean, toxic = (
        _sample_class(labelled, label, class_sizes, max_examples) for label in (0, 1)
    )
    sample = clean.union(toxic)
    examples = docs.join(broadcast(sample), ["doc_id", "digest"]).select(
        "text", "toxic", "share"
    )

    sample_sizes = dict(sample.groupBy("toxic").count().collect())
    features = _select_significant_features(examples, sample_sizes, significance)
    featurized = write_scratch_table(
        _featurize(examples, features, IdentityTermSwapper(identity_terms))
    )

    group_cols = "toxic", "added", "removed"
    counts = featurized.groupBy(*group_cols).agg(F.round(F.sum("share")).alias("count"))
    ordered = counts.orderBy(desc("count"), *group_cols)
    texts = ordered.where(col("toxic").isNotNull()).toArrow()
    swaps = ordered.where(col("toxic").isNull()).limit(max_examples).toArrow()
    release(labelled, featurized)
    class_weights = {
        label: n * (miss_cost if label else 1) for label, n in class_sizes.items()
    }
    weights, bias = _fit(texts, swaps, class_weights, len(features), pairing, sparsity)
    return ToxicityModel(features.filter(weights != 0), weights[weights != 0], bias)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a ``score`` between 0 and 1 and ``predicted``, which is 1 if the score is at least 0.5.

    The score depends only on the text. Null and empty texts score like any without model features.
    """

    @arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(
            np.concatenate([model.scores(texts[chunk]) for chunk in slices(texts)])
        )

    scored = expand_struct(docs, struct(score(sanitize_text()).alias("score")))
    return scored.withColumn("predicted", (col("score") >= 0.5).cast("int"))


def save_toxicity(
    spark: SparkSession, model: ToxicityModel, location: Location
) -> None:
    """Save a model as a new single-row Parquet table with ``features, weights, bias``."""
    row = model.features.to_pylist(), model.weights.tolist(), model.bias
    write_table(spark.createDataFrame([row], _MODEL_SCHEMA), location)


def load_toxicity(spark: SparkSession, location: Location) -> ToxicityModel:
    """Load a model saved by :func:`save_toxicity` for scoring an unlabelled corpus."""
    uri = escape_glob(qualify_uri(spark, location))
    [(features, weights, bias)] = spark.read.schema(_MODEL_SCHEMA).parquet(uri).take(2)
    return ToxicityModel(
        pa.array(features, pa.string()), np.array(weights, float), bias
    )


def _deduplicate_labelled_texts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the majority label and smallest ``doc_id`` for each distinct labelled text.

    That document may have duplicate rows. Each duplicate then gets an equal ``share`` of one
    example's weight, so the text is counted once without having to be shuffled.
    """
    labels_by_doc = labels.where(col("toxic").isin(0, 1)).groupBy("doc_id")
    shares = docs.groupBy("doc_id", "digest").agg((1 / count("*")).alias("share"))
    labelled = shares.join(
        labels_by_doc.agg(F.max("toxic").cast("int").alias("toxic")), "doc_id"
    )
    return labelled.groupBy("digest").agg(
        F.min("doc_id").alias("doc_id"),
        min_by("share", "doc_id").alias("share"),
        (avg("toxic") >= 0.5).cast("int").alias("toxic"),
    )


def _sample_class(
    labelled: DataFrame, label: int, class_sizes: dict[int, int], limit: int
) -> DataFrame:
    id_hash = xxhash64("doc_id")
    in_sample = pmod(id_hash, lit(max(class_sizes.get(label, 0) // limit, 1))) == 0
    return (
        labelled.where((col("toxic") == label) & in_sample)
        .orderBy(id_hash)
        .limit(limit)
    )


def _select_significant_features(
    examples: DataFrame, sample_sizes: dict[int, int], significance: float
) -> pa.Array:
    """Return all features significantly associated with the label according to a G-test."""

    def count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            names, feature_ids = text_features(batch["text"])
            label, share = batch["toxic"].to_numpy(), batch["share"].to_numpy()
            weights = (
                np.repeat(share * (label == y), feature_ids.counts) for y in (0, 1)
            )
            counts = [
                np.bincount(feature_ids.values, w, len(names)).astype(float)
                for w in weights
            ]
            yield pa.record_batch([names, *counts], ["feature", "clean", "toxic"])

    def entropy(*counts: Column) -> Column:
        return sum(when(n > 0, -n * log(n / sum(counts))).otherwise(0) for n in counts)

    n_clean, n_toxic = (lit(sample_sizes.get(label, 0)) for label in (0, 1))
    clean = F.round(F.sum("clean"))
    toxic = F.round(F.sum("toxic"))
    conditional_entropy = entropy(clean, toxic) + entropy(
        n_clean - clean, n_toxic - toxic
    )
    selected = (
        examples.mapInArrow(
            count_features, "feature string, clean double, toxic double"
        )
        .groupBy("feature")
        .agg((2 * (entropy(n_clean, n_toxic) - conditional_entropy)).alias("evidence"))
        .where(col("evidence") >= NormalDist().inv_cdf(significance / 2) ** 2)
    )
    return (
        selected.select("feature")
        .toArrow()["feature"]
        .combine_chunks()
        .cast(pa.string())
        .sort()
    )


def _featurize(
    examples: DataFrame, features: pa.Array, swapper: IdentityTermSwapper
) -> DataFrame:
    """Return each text's features as ``added``, plus a null-labelled feature diff per term swap."""
    list_type = pa.list_(pa.int32())
    schema = pa.schema(
        {
            "toxic": pa.int32(),
            "added": list_type,
            "removed": list_type,
            "share": pa.float64(),
        }
    )

    def featurize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            feature_ids = text_features(batch["text"], features).per_text
            added = pa.ListArray.from_arrays(
                counts_to_offsets(feature_ids.counts), feature_ids.values.astype("i4")
            )
            columns = [batch["toxic"], added, [[]] * len(added), batch["share"]]
            yield pa.record_batch(columns, schema=schema)

            for share in batch["share"].unique().to_pylist():
                pairs = swapper.pairs(
                    batch["text"].filter(pc.equal(batch["share"], share))
                )
                if sentences := [text for pair in pairs for text in pair]:
                    encoded = list(
                        text_features(pa.array(sentences), features).per_text.rows()
                    )
                    added = list(map(np.setdiff1d, encoded[1::2], encoded[::2]))
                    removed = list(map(np.setdiff1d, encoded[::2], encoded[1::2]))
                    columns = [
                        [None] * len(added),
                        added,
                        removed,
                        [share] * len(added),
                    ]
                    yield pa.record_batch(columns, schema=schema)

    return examples.mapInArrow(
        featurize, "toxic int, added array<int>, removed array<int>, share double"
    )


@dataclass(frozen=True)
class _Incidence:
    """A sparse binary matrix, stored in row blocks to keep temporary arrays small."""

    blocks: list[Ragged]
    n_columns: int

    @classmethod
    def of(cls, index_lists: pa.ChunkedArray, n_columns: int) -> "_Incidence":
        """Create a matrix view over per-row lists of column indices."""
        chunks = index_lists.chunks or [pa.array([], index_lists.type)]
        blocks = [
            Ragged(c.flatten().to_numpy(), c.value_lengths().to_numpy()) for c in chunks
        ]
        return cls(blocks, n_columns)

    def only(self, mask: np.ndarray) -> "_Incidence":
        """Return the submatrix of the columns selected by ``mask``."""
        filtered_blocks = [block.where(mask[block.values]) for block in self.blocks]
        values, counts = map(np.concatenate, zip(*filtered_blocks, strict=True))
        return _Incidence([Ragged(counts_to_offsets(mask)[values], counts)], mask.sum())

    def times(self, vector: np.ndarray) -> np.ndarray:
        sums = [
            np.bincount(b.owners(), vector[b.values], len(b.counts))
            for b in self.blocks
        ]
        return np.concatenate(sums)

    def transposed_times(self, vector: np.ndarray) -> np.ndarray:
        parts = Ragged(
            vector, np.array([len(block.counts) for block in self.blocks])
        ).rows()
        return sum(
            np.bincount(block.values, np.repeat(part, block.counts), self.n_columns)
            for block, part in zip(self.blocks, parts, strict=True)
        )


@dataclass(frozen=True)
class _Loss:
    """Logistic loss plus the counterfactual penalty. Parameters are the weights, then the bias."""

    present: _Incidence
    added: _Incidence
    removed: _Incidence
    label: np.ndarray
    weight: np.ndarray
    stiffness: np.ndarray

    def only(self, mask: np.ndarray) -> "_Loss":
        """Restrict the loss to the features selected by ``mask``, fixing other weights at zero."""
        present, added, removed = (
            m.only(mask) for m in (self.present, self.added, self.removed)
        )
        return replace(self, present=present, added=added, removed=removed)

    def gradient(self, params: np.ndarray) -> np.ndarray:
        """Compute the gradient. One empty, non-toxic pseudo-example keeps the bias negative."""
        error = self.weight * (
            _sigmoid(self.present.times(params) + params[-1]) - self.label
        )
        pair_error = self.stiffness * (
            self.added.times(params) - self.removed.times(params)
        )
        weight_grad = self.present.transposed_times(
            error
        ) + self.added.transposed_times(pair_error)
        weight_grad = weight_grad - self.removed.transposed_times(pair_error)
        return np.append(weight_grad, error.sum() + _sigmoid(params[-1]))

    def safe_steps(self) -> np.ndarray:
        """Return a step size for each parameter, based on an upper bound on the curvature."""
        ones = np.ones(self.present.n_columns)
        curvature = self.weight * (self.present.times(ones) + 1) / 4
        pair_curvature = self.stiffness * (
            self.added.times(ones) + self.removed.times(ones)
        )
        bound = self.present.transposed_times(curvature) + self.added.transposed_times(
            pair_curvature
        )
        return 1 / (
            np.append(
                bound + self.removed.transposed_times(pair_curvature), curvature.sum()
            )
            + 1
        )


def _fit(
    texts: pa.Table,
    swaps: pa.Table,
    class_weights: dict[int, float],
    n_features: int,
    pairing: float,
    sparsity: float,
) -> tuple[np.ndarray, float]:
    """Minimize the L1-regularized loss over all features using a growing working set.

    A weight stays at zero while its absolute gradient is at most ``sparsity``, which holds for most
    features. The rest are activated in order of estimated gain and fitted, until no inactive
    feature violates that condition.
    """
    index_lists = texts["added"], swaps["added"], swaps["removed"]
    label = texts["toxic"].to_numpy()
    weight = texts["count"].to_numpy().astype(float)
    for class_label, total in class_weights.items():
        weight[label == class_label] *= total / max(
            weight[label == class_label].sum(), 1
        )
    pair_weight = 2 * pairing * swaps["count"].to_numpy()
    loss = _Loss(
        *(_Incidence.of(ids, n_features) for ids in index_lists),
        label,
        weight,
        pair_weight,
    )

    params = np.zeros(n_features + 1)
    active = np.zeros(n_features, bool)
    step_sizes = loss.safe_steps()
    column_nnz = loss.present.transposed_times(np.ones(len(label)))
    while True:
        trainable = np.append(active, True)
        params[trainable] = _proximal_gradient_descent(
            loss.only(active), params[trainable], sparsity
        )
        violation = abs(loss.gradient(params)[:-1]) - sparsity
        candidates = np.flatnonzero(~active & (violation > 0))
        if not len(candidates):
            return params[:-1], float(params[-1])
        gains = violation[candidates] ** 2 * step_sizes[candidates]
        ranked = candidates[np.argsort(-gains, kind="stable")]
        # Limit working set growth so the cost of a descent at most roughly doubles per pass.
        nnz_budget = max(column_nnz[active].sum(), _INITIAL_WORKING_SET_ENTRIES)
        active[ranked[counts_to_offsets(column_nnz[ranked])[:-1] < nnz_budget]] = True


def _proximal_gradient_descent(
    loss: _Loss, params: np.ndarray, sparsity: float
) -> np.ndarray:
    """Run accelerated proximal gradient descent starting from ``params``."""
    step_sizes, lookahead = loss.safe_steps(), params
    thresholds = np.append(step_sizes[:-1] * sparsity, 0)
    for step in range(_STEPS):
        updated = lookahead - step_sizes * loss.gradient(lookahead)
        updated = np.sign(updated) * np.maximum(abs(updated) - thresholds, 0)
        params, lookahead = updated, updated + step / (step + 3) * (updated - params)
    return params


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
