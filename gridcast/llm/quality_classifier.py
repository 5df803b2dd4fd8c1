"""Document quality scoring with co-training (Blum and Mitchell, 1998).

Two classifiers use separate feature sets. The *content* view uses character, word and repetition
features. The *page* view uses only metadata: source, language, size and layout. Both are first
trained on the labelled documents. In each round, each view then pseudo-labels the unlabelled
documents it is most confident about, and the other trains on them. Finally, both are calibrated
and combined using held-out labels.
"""

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridcast.llm import arrays
from gridcast.llm.corpus import binary_labels, documents, draw_sample
from gridcast.llm.logistic import Logistic, sigmoid
from gridcast.llm.tasks import Columns, map_partitions, map_texts
from gridcast.llm.words import Words, window_hashes
from gridcast.llm.workspace import Workspace, materialize_result

VIEWS = ("content", "page")

_WORD_BUCKETS = 64
_SOURCE_BUCKETS = 32
_LANG_BUCKETS = 16
_SIZE_STEPS = 16
_PHRASE_LENGTHS = (1, 3)
# Byte classes: lowercase and non-ASCII, uppercase, digits, whitespace, and one per punctuation mark.
_PUNCTUATION = list(rb"""!"#$%&'()*+,-./:;<=>?@[\]^_`{|}~""")
_BYTE_CLASSES = np.zeros(256, np.int64)
_BYTE_CLASSES[ord("A") : ord("Z") + 1] = 1
_BYTE_CLASSES[ord("0") : ord("9") + 1] = 2
_BYTE_CLASSES[: ord(" ") + 1] = 3
_BYTE_CLASSES[_PUNCTUATION] = 4 + np.arange(len(_PUNCTUATION))
_N_BYTE_CLASSES = 4 + len(_PUNCTUATION)
_FEATURE_DIMS = {
    "content": _N_BYTE_CLASSES + _WORD_BUCKETS + len(_PHRASE_LENGTHS),
    "page": _SOURCE_BUCKETS + _LANG_BUCKETS + 4 * _SIZE_STEPS,
}
_PENALTIES = {"content": 0.02, "page": 1.0}
_CALIBRATION_FOLDS = 4
# A view rejects a pseudo-label if it gives the opposite class at least this probability.
_VETO_THRESHOLD = 0.75


@dataclass(frozen=True)
class CoTrainingSettings:
    """Co-training settings. Up to ``max_labelled`` labelled documents are sampled by id hash.

    In each of the ``turns`` rounds, a view pseudo-labels up to ``per_turn`` documents from the whole
    corpus, stratified by the label distribution, with a probability of at least ``confidence``.
    """

    max_labelled: int = 20_000
    turns: int = 3
    per_turn: int = 1000
    confidence: float = 0.9
    seed: int = 0


@dataclass(frozen=True)
class _View:
    """The classifier for one view and the model that calibrates its logits."""

    name: str
    classifier: Logistic
    calibration: Logistic

    @classmethod
    def fit(
        cls, name: str, labelled: pa.Table, pseudo_labelled: pa.Table, holdout: pa.Table
    ) -> "_View":
        """Fit and calibrate a view. Pseudo-labels get at most half the total weight of true labels."""
        rows = pa.concat_tables([labelled, pseudo_labelled])
        pseudo_weight = min(1, len(labelled) / max(2 * len(pseudo_labelled), 1))
        weights = np.repeat([1, pseudo_weight], [len(labelled), len(pseudo_labelled)])
        classifier = Logistic.fit(
            _get_feature_matrix(rows, name),
            _get_labels(rows),
            _PENALTIES[name],
            weights,
        )
        logits = classifier.logits(_get_feature_matrix(holdout, name))
        return cls(name, classifier, _calibrate(logits[:, None], _get_labels(holdout)))

    def logits(self, rows: pa.Table | pa.RecordBatch) -> np.ndarray:
        raw_logits = self.classifier.logits(_get_feature_matrix(rows, self.name))
        return self.calibration.logits(raw_logits[:, None]).round(9)


def classify_quality(
    docs: DataFrame,
    labels: DataFrame,
    settings: CoTrainingSettings = CoTrainingSettings(),
) -> DataFrame:
    """Train on the ``quality`` column (0 or 1) of ``labels`` and score every document.

    Returns ``doc_id``, the calibrated ``content_score`` and ``page_score``, their combined ``score``
    (the probability that quality is 1), and ``kept``, which is true for scores of at least 0.5.

    Null, conflicting and orphaned labels are ignored. With no labels, every document scores 0.5 and
    is kept; with a single class, every document is assigned that class. Null text is treated as
    empty, and null metadata as a separate category. Duplicate rows are scored separately, and rows
    with a null ``doc_id`` are dropped.
    """
    rows = documents(docs, "lang", "source", "n_chars")
    extracted = map_texts(
        rows, _extract_features, "doc_id long, content binary, page binary"
    )
    features = materialize_result(extracted, "views")
    examples = features.join(binary_labels(labels, "quality"), "doc_id", "left")
    with Workspace(docs.sparkSession, "co-training") as workspace:
        views, ensemble = _co_train(workspace.store(examples), settings)

    def score_batch(batch: pa.RecordBatch) -> Columns:
        logits = np.column_stack([view.logits(batch) for view in views])
        view_scores = {
            f"{name}_score": sigmoid(view_logits)
            for name, view_logits in zip(VIEWS, logits.T)
        }
        return view_scores | {
            "doc_id": batch["doc_id"],
            "score": ensemble.probabilities(logits),
        }

    schema = "doc_id long, content_score double, page_score double, score double"
    scored = map_partitions(features, lambda batches: map(score_batch, batches), schema)
    return scored.withColumn("kept", F.col("score") >= 0.5)


def _co_train(
    examples: DataFrame, settings: CoTrainingSettings
) -> tuple[list[_View], Logistic]:
    labelled_df = examples.filter(F.col("label").isNotNull())
    sample_df = draw_sample(
        labelled_df, "doc_id", settings.max_labelled, labelled_df.count(), settings.seed
    )
    sample = sample_df.toArrow().sort_by("label")
    is_holdout = np.arange(1, len(sample) + 1) % _CALIBRATION_FOLDS == 0
    train = sample.filter(~is_holdout)
    holdout = sample.filter(is_holdout)
    class_priors = np.bincount(_get_labels(sample), minlength=2) / max(len(sample), 1)
    quotas = np.ceil(settings.per_turn * class_priors).astype(int).tolist()

    unlabelled_df = examples.filter(F.col("label").isNull()).drop("label")
    pseudo_labelled = {name: sample.slice(0, 0) for name in VIEWS}
    views = [_View.fit(name, train, pseudo_labelled[name], holdout) for name in VIEWS]
    for _ in range(settings.turns):
        candidates = _select_pseudo_labels(
            unlabelled_df, views, pseudo_labelled, settings.confidence, quotas
        )
        selected = _select_most_confident(candidates, quotas)
        for name in VIEWS:
            new_rows = selected.filter(pc.field("pupil") == name).select(
                sample.column_names
            )
            pseudo_labelled[name] = pa.concat_tables(
                [pseudo_labelled[name], new_rows.cast(sample.schema)]
            )
        views = [
            _View.fit(name, train, pseudo_labelled[name], holdout) for name in VIEWS
        ]
    logits = np.column_stack([view.logits(holdout) for view in views])
    return views, _calibrate(logits, _get_labels(holdout))


def _select_pseudo_labels(
    unlabelled_df: DataFrame,
    views: list[_View],
    pseudo_labelled: dict[str, pa.Table],
    min_confidence: float,
    quotas: list[int],
) -> DataFrame:
    """Return new, confident pseudo-labels that the student view (``pupil``) does not reject.

    One pass covers both views and both classes. Each task emits at most the quota for each pair.
    """
    seen_ids = {
        name: rows["doc_id"].to_numpy() for name, rows in pseudo_labelled.items()
    }
    sort_keys = [("sureness", "descending"), ("doc_id", "ascending")]

    def find_candidates(rows: pa.Table) -> Iterator[tuple[str, int, pa.Table]]:
        ids = rows["doc_id"].to_numpy()
        logits = [view.logits(rows) for view in views]
        for student, student_logits, teacher_logits in zip(
            VIEWS, logits, reversed(logits)
        ):
            margin = np.abs(teacher_logits)
            disagreement = sigmoid(-np.sign(teacher_logits) * student_logits)
            is_confident = (sigmoid(margin) >= min_confidence) & (
                disagreement < _VETO_THRESHOLD
            )
            is_candidate = is_confident & ~np.isin(ids, seen_ids[student])
            scored = rows.append_column("sureness", pa.array(margin))
            for label in range(len(quotas)):
                yield student, label, scored.filter(
                    is_candidate & ((teacher_logits > 0) == label)
                )

    def select_top_candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        top_candidates: dict[tuple[str, int], pa.Table] = {}
        for batch in batches:
            for student, label, rows in find_candidates(pa.table(batch)):
                combined = pa.concat_tables(
                    [top_candidates.get((student, label), rows[:0]), rows]
                )
                top_indices = pc.sort_indices(combined, sort_keys)[: quotas[label]]
                top_candidates[student, label] = combined.take(top_indices)
        for (student, label), rows in top_candidates.items():
            label_columns = {
                "pupil": [student] * len(rows),
                "label": [label] * len(rows),
            }
            yield dict(zip(rows.column_names, rows.columns)) | label_columns

    schema = "doc_id long, content binary, page binary, label int, sureness double, pupil string"
    return map_partitions(unlabelled_df, select_top_candidates, schema)


def _select_most_confident(candidates: DataFrame, quotas: list[int]) -> pa.Table:
    window = Window.partitionBy("pupil", "label").orderBy(F.desc("sureness"), "doc_id")
    ranked = candidates.withColumn("place", F.row_number().over(window))
    selected = ranked.filter(F.col("place") <= F.lit(quotas)[F.col("label")])
    return selected.toArrow().sort_by("doc_id")


def _calibrate(logits: np.ndarray, labels: np.ndarray) -> Logistic:
    """Fit Platt scaling on the logit columns, or average them if a class has under two labels."""
    n_negative, n_positive = np.bincount(labels, minlength=2)
    if min(n_negative, n_positive) < 2:
        return Logistic(np.full(logits.shape[1], 1 / logits.shape[1]), 0.0)
    smoothed_labels = np.where(
        labels == 1, (n_positive + 1) / (n_positive + 2), 1 / (n_negative + 2)
    )
    return Logistic.fit(logits, smoothed_labels, penalty=0.1)


def _get_labels(rows: pa.Table) -> np.ndarray:
    return rows["label"].to_numpy().astype(np.int64)


def _get_feature_matrix(rows: pa.Table | pa.RecordBatch, view: str) -> np.ndarray:
    return arrays.unpack(rows[view])[0].reshape(-1, _FEATURE_DIMS[view]) / 255


def _extract_features(batch: pa.RecordBatch) -> Columns:
    """Extract features in [0, 1] for both views and quantize each to one byte."""
    words = Words(batch["text"])
    columns = {"doc_id": batch["doc_id"]}
    for name, blocks in (
        ("content", _extract_content_features(words)),
        ("page", _extract_page_features(batch, words)),
    ):
        quantized = np.rint(255 * np.column_stack(blocks)).astype(np.uint8)
        columns[name] = arrays.pack(
            quantized.ravel(), np.arange(len(batch) + 1) * _FEATURE_DIMS[name]
        )
    return columns


def _extract_content_features(words: Words) -> list[np.ndarray]:
    """Compute byte-class frequency, hashed-word frequency and n-gram repetition features."""

    def sqrt_frequencies(
        classes: np.ndarray, sizes: np.ndarray, n_classes: int
    ) -> np.ndarray:
        flat_indices = np.repeat(np.arange(len(sizes)) * n_classes, sizes) + classes
        counts = np.bincount(flat_indices, minlength=len(sizes) * n_classes).reshape(
            -1, n_classes
        )
        return np.sqrt(counts / np.maximum(sizes, 1)[:, None])

    def duplicate_ngram_ratio(length: int) -> np.ndarray:
        starts, sizes = words.windows(length)
        hashes = window_hashes(words.hashes, length)[starts]
        keys = np.sort(
            arrays.parent_indices(sizes).astype(np.uint64) << 40 | hashes >> 24
        )
        repeat_doc_indices = (keys[1:][keys[1:] == keys[:-1]] >> 40).astype(np.int64)
        return np.bincount(repeat_doc_indices, minlength=len(sizes)) / np.maximum(
            sizes, 1
        )

    buckets = (words.hashes % _WORD_BUCKETS).astype(np.int64)
    return [
        sqrt_frequencies(
            _BYTE_CLASSES[words.data], np.diff(words.bounds), _N_BYTE_CLASSES
        ),
        sqrt_frequencies(buckets, words.counts, _WORD_BUCKETS),
        *map(duplicate_ngram_ratio, _PHRASE_LENGTHS),
    ]


def _extract_page_features(batch: pa.RecordBatch, words: Words) -> list[np.ndarray]:
    """Encode source, language, and log-scaled size, line count, line length and bytes per word."""

    def hash_encode(name: str, n_buckets: int) -> np.ndarray:
        hashes = [zlib.crc32(repr(value).encode()) for value in batch[name].to_pylist()]
        return np.eye(n_buckets)[np.array(hashes) % n_buckets]

    def encode_log_bins(values: np.ndarray, steps_per_doubling: float) -> np.ndarray:
        positions = np.minimum(
            np.log2(np.maximum(values, 1)) * steps_per_doubling, _SIZE_STEPS - 1
        )
        return np.maximum(1 - np.abs(positions[:, None] - np.arange(_SIZE_STEPS)), 0)

    n_bytes = np.diff(words.bounds)
    n_lines = arrays.row_sums(words.data == ord("\n"), words.bounds)
    return [
        hash_encode("source", _SOURCE_BUCKETS),
        hash_encode("lang", _LANG_BUCKETS),
        encode_log_bins(batch["n_chars"].fill_null(0).to_numpy(), 0.8),
        encode_log_bins(n_lines, 1.2),
        encode_log_bins(n_bytes / n_lines, 1.2),
        encode_log_bins(n_bytes / np.maximum(words.counts, 1), 4),
    ]
