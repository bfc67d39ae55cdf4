"""Score documents using count-based heuristics and logistic regression on hashed word and character n-grams."""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import reduce
from itertools import starmap

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count_if,
    desc,
    expr,
    inline,
    lit,
    pmod,
    row_number,
    shiftright,
    sort_array,
    struct,
    try_divide,
    when,
    xxhash64,
)

from pagelift.llm.batches import (
    to_list_array,
    columns_except,
    lengths,
    slice_by_size,
    with_arrow_columns,
)
from pagelift.llm.documents import text_or_empty
from pagelift.llm.logistic import Classifier
from pagelift.llm.text_statistics import NUM_BUCKETS, NGRAM_HASH_BITS, TextBatch
from pagelift.operators.joins import attach
from pagelift.storage import observed, stage

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
LABELS = ("quality", "toxic")
# One in this many labelled documents is held out of training for calibration.
_CALIBRATION_MODULUS = 5
_SUM_BATCH_SIZE = 2**21
_COUNTS_SCHEMA = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"
_SUM_COLUMNS = [
    f"{label}_{name}" for label in LABELS for name in ("values", "squares", "products")
]


class FeatureSpace:
    """Maps selected n-gram hash buckets to feature columns.

    A feature value is the square root of the bucket's relative frequency among the text's n-grams of the same kind.
    """

    def __init__(self, buckets: list[int]):
        self.buckets = np.unique(np.array(buckets, np.int64))
        self._wanted = np.zeros(NUM_BUCKETS, bool)
        self._wanted[self.buckets] = True

    def columns(self, buckets: list[int] | np.ndarray) -> np.ndarray:
        return np.searchsorted(self.buckets, buckets)

    def matrix(self, batch: TextBatch) -> np.ndarray:
        shape = len(batch.texts), len(self.buckets)
        frequencies = np.zeros(shape)
        for chunks in batch.hashed_grams():
            totals = counts = 0
            for rows, buckets in chunks:
                totals += np.diff(
                    np.searchsorted(rows, np.arange(shape[0] + 1, dtype=rows.dtype))
                )
                hits = np.flatnonzero(self._wanted[buckets])
                counts += np.bincount(
                    rows[hits] * shape[1] + self.columns(buckets[hits]),
                    minlength=frequencies.size,
                )
            frequencies += counts.reshape(shape) / np.maximum(totals, 1)[:, None]
        return np.sqrt(frequencies)


@dataclass(frozen=True)
class QualityModel:
    """Holds, for each trained label, its column indices in ``space`` and a calibrated classifier over them."""

    space: FeatureSpace
    classifiers: Mapping[str, tuple[np.ndarray, Classifier]]

    def probabilities(self, batch: TextBatch) -> list:
        """Return one probability column per label in :data:`LABELS`, all null for an untrained label."""
        features = self.space.matrix(batch)
        scores = {
            label: clf.probabilities(features[:, columns])
            for label, (columns, clf) in self.classifiers.items()
        }
        return [scores.get(label, [None] * len(features)) for label in LABELS]


def score_documents(
    docs: DataFrame,
    model: QualityModel,
    min_quality: float = 0.5,
    max_toxicity: float = 0.3,
) -> DataFrame:
    """Add text statistics, probabilities and a filter decision for each ``text``, without a shuffle.

    - ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``, ``n_repeat_words``: see :class:`TextBatch`
    - ``quality_probability``, ``toxic_probability``: null if the model lacks that label, which disables its filter
    - ``base_failed``: fewer than :data:`MIN_WORDS` words, or more than :data:`MAX_REPEAT_PERCENT` percent repeated
    - ``rejected_as``: the first of ``base``, ``low_quality`` and ``toxic`` that applies, or null
    - ``kept``: whether ``rejected_as`` is null

    Null and empty texts have no words, so they fail the base check. Texts are never truncated. Duplicate rows get the
    same result, existing columns with the same names are overwritten, and empty input produces empty output.
    """

    def compute_metrics(texts: pa.Array) -> list:
        batch = TextBatch.of(texts)
        counts = [
            batch.n_words(),
            batch.word_chars(),
            batch.n_symbols(),
            batch.n_dup_lines(),
            batch.n_repeat_words(),
        ]
        return [*counts, *model.probabilities(batch)]

    schema = f"{_COUNTS_SCHEMA}, quality_probability double, toxic_probability double"
    base_failed = expr(
        f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words"
    )
    rejected_as = (
        when(base_failed, "base")
        .when(col("quality_probability") < min_quality, "low_quality")
        .when(col("toxic_probability") > max_toxicity, "toxic")
    )
    scored_docs = with_arrow_columns(
        docs, [text_or_empty()], schema, compute_metrics
    ).withColumns(
        {
            "base_failed": base_failed,
            "kept": rejected_as.isNull(),
            "rejected_as": rejected_as,
        }
    )
    probability_columns = [f"{label}_probability" for label in LABELS]
    return scored_docs.select(
        *columns_except(scored_docs, probability_columns), *probability_columns
    )


def drop_rejected(
    docs: DataFrame, model: QualityModel, **thresholds: float
) -> DataFrame:
    """Return the rows that :func:`score_documents` marks as ``kept``, unchanged."""
    return (
        score_documents(
            docs.select("text", struct("*").alias("row")), model, **thresholds
        )
        .where("kept")
        .select("row.*")
    )


def train(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 8000,
    features_per_kind: int = 160,
) -> QualityModel:
    """Train classifiers for the 0/1 columns ``quality`` and ``toxic`` of ``labels``, joined to ``docs`` on ``doc_id``.

    At most ``max_rows`` labelled documents are used, sampled by ID hash. For each label and kind of n-gram, Spark
    selects the ``features_per_kind`` most predictive buckets, and only that bounded matrix is collected to the driver.

    Conflicting labels are resolved by majority vote; ties, nulls and labels without a document are ignored. If several
    texts share an ID, the lexicographically smallest is used. A label is skipped unless it has both positive and
    negative training examples.
    """
    class_count_exprs = {
        f"{label}_{value}": count_if(~col("held_out") & (col(label) == value))
        for label in LABELS
        for value in (0, 1)
    }
    sample, class_counts = observed(
        stage, _sample_labelled_documents(docs, labels, max_rows), **class_count_exprs
    )
    trainable_labels = [
        label
        for label in LABELS
        if class_counts[f"{label}_0"] and class_counts[f"{label}_1"]
    ]
    if not trainable_labels:
        return QualityModel(FeatureSpace([]), {})

    top_buckets = _select_top_features(
        sample.where("NOT held_out"), class_counts, trainable_labels, features_per_kind
    )
    space = FeatureSpace(
        [bucket for buckets in top_buckets.values() for bucket in buckets]
    )

    def vectorize(texts: pa.Array) -> list[pa.Array]:
        return [
            to_list_array(
                space.matrix(TextBatch.of(texts)).ravel(),
                [len(space.buckets)] * len(texts),
            )
        ]

    vectorized_sample = with_arrow_columns(
        sample, [col("text")], "features array<float>", vectorize
    )
    table = vectorized_sample.drop("text").toArrow()
    columns = {label: space.columns(buckets) for label, buckets in top_buckets.items()}
    return QualityModel(
        space,
        {
            label: (indices, _fit(table, label, indices))
            for label, indices in columns.items()
        },
    )


def _fit(sample: pa.Table, label: str, columns: np.ndarray) -> Classifier:
    """Fit and calibrate a classifier on the given ``columns`` of the sample's ``features``, copying only those."""
    blocks = (
        chunk.flatten().to_numpy().reshape(len(chunk), -1)
        for chunk in sample["features"].chunks
        if len(chunk)
    )
    features = np.concatenate([block[:, columns] for block in blocks])
    targets = sample[label].fill_null(-1).to_numpy()
    held_out = sample["held_out"].to_numpy()
    # Sort by ID so that the model does not depend on how the rows were partitioned.
    rows = np.argsort(sample["doc_id"].to_numpy())
    rows = rows[targets[rows] >= 0]
    train_idx = rows[~held_out[rows]]
    calib_idx = rows[held_out[rows]]
    return Classifier.fit(features[train_idx], targets[train_idx]).calibrated(
        features[calib_idx], targets[calib_idx]
    )


def _sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, max_rows: int
) -> DataFrame:
    vote_exprs = (
        expr(
            f"CASE WHEN avg(int({label})) > 0.5 THEN 1 WHEN avg(int({label})) < 0.5 THEN 0 END AS {label}"
        )
        for label in LABELS
    )
    majority_labels = (
        labels.where("doc_id IS NOT NULL")
        .groupBy("doc_id")
        .agg(*vote_exprs)
        .dropna("all", subset=LABELS)
    )
    sampled_labels = majority_labels.orderBy(xxhash64("doc_id")).limit(max_rows)
    texts = attach(docs.select("doc_id", "text"), sampled_labels, ["doc_id"])
    # Repartition across all cores: extracting n-grams from these few megabytes costs far more than shuffling them.
    repartitioned = texts.repartition(
        docs.sparkSession.sparkContext.defaultParallelism, "doc_id"
    )
    sample = repartitioned.groupBy("doc_id", *LABELS).agg(
        F.min(text_or_empty()).alias("text")
    )
    return sample.withColumn(
        "held_out", pmod(F.hash("doc_id"), lit(_CALIBRATION_MODULUS)) == 0
    )


def _select_top_features(
    sample: DataFrame, class_counts: Mapping[str, int], labels: list[str], k: int
) -> dict[str, list]:
    """Return, for each label, the ``k`` buckets per n-gram kind whose values correlate with it most strongly."""
    partial_sums = sample.mapInArrow(
        _sum_by_bucket,
        ", ".join(["bucket long", *(f"{name} float" for name in _SUM_COLUMNS)]),
    )
    sums = partial_sums.groupBy("bucket").agg(
        *(F.sum(name).alias(name) for name in _SUM_COLUMNS)
    )
    scores = []
    for label in labels:
        n_rows = class_counts[f"{label}_0"] + class_counts[f"{label}_1"]
        covariance = (
            col(f"{label}_products")
            - col(f"{label}_values") * class_counts[f"{label}_1"] / n_rows
        )
        variance = col(f"{label}_squares") - col(f"{label}_values") ** 2 / n_rows
        scores.append(
            struct(
                lit(label).alias("label"),
                try_divide(covariance**2, variance).alias("score"),
            )
        )
    ngram_kind = shiftright("bucket", NGRAM_HASH_BITS)
    rank = row_number().over(
        Window.partitionBy("label", ngram_kind).orderBy(desc("score"), "bucket")
    )
    top_features = (
        sums.select("bucket", inline(array(*scores)))
        .withColumn("place", rank)
        .where(f"place <= {k}")
    )
    return dict(
        top_features.groupBy("label").agg(sort_array(collect_list("bucket"))).collect()
    )


def _sum_by_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield per-bucket partial sums of feature values, their squares and their products with each non-null label."""
    for part in (
        batch[rows]
        for batch in batches
        for rows in slice_by_size(lengths(batch["text"]), _SUM_BATCH_SIZE)
    ):
        labels = [part[label].fill_null(-1).to_numpy() for label in LABELS]
        for chunks in TextBatch.of(part["text"]).hashed_grams():
            cell_keys, counts = reduce(_merge_counts, starmap(_count_cells, chunks))
            buckets, rows = np.divmod(cell_keys, 2**32)
            values = np.sqrt(counts / np.bincount(rows, counts)[rows])
            bucket_starts, terms = np.flatnonzero(np.diff(buckets, prepend=-1)), []
            for label in labels:
                terms += [
                    values * (label[rows] >= 0),
                    values**2 * (label[rows] >= 0),
                    values * (label[rows] == 1),
                ]
            sums = [
                np.add.reduceat(term, bucket_starts).astype(np.float32)
                for term in terms
            ]
            yield pa.record_batch(
                [buckets[bucket_starts], *sums], names=["bucket", *_SUM_COLUMNS]
            )


def _count_cells(
    rows: np.ndarray, buckets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (bucket, row) pairs as sorted, packed 64-bit keys, along with their counts."""
    return np.unique(buckets.astype(np.int64) << 32 | rows, return_counts=True)


def _merge_counts(
    *counted: tuple[np.ndarray, np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    cell_keys, counts = map(np.concatenate, zip(*counted))
    order = np.argsort(cell_keys, kind="stable")
    group_starts = np.flatnonzero(np.diff(cell_keys[order], prepend=-1))
    return cell_keys[order[group_starts]], np.add.reduceat(counts[order], group_starts)
