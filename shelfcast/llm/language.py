"""Language identification with averaged subword embeddings and a linear softmax (Joulin et al. 2017).

Subwords are the character n-grams of a text's lower-cased letter sequences, hashed into buckets.
The model is trained by stochastic gradient descent on excerpts from a bounded sample, and calibrated on full
held-out texts. Inference does not require a shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.arrays import (
    extend_hash,
    list_array,
    list_sums,
    mix64,
    lengths_to_offsets,
    concat_ranges,
)
from shelfcast.llm.words import Words, text_slices
from shelfcast.operators.lookup import join_lookup, temp_column_name
from shelfcast.sources.scratch import materialize, scratch_scope
from shelfcast.sources.tables import create_small_table

UNDETERMINED = "und"

_NO_SUBWORD = 0
_SAMPLE_SLICE_BYTES = 1 << 19
_CALIBRATION_STRIDE = 5
# Prefixes of about one and three words, used to calibrate for short texts even if the corpus has none.
_SHORT_TEXT_SUBWORDS = (16, 64)
_SAMPLE_ORDER = [("lang", "ascending"), ("draw", "ascending")]


@dataclass(frozen=True)
class LanguageSettings:
    """Model and training hyperparameters.

    At most ``max_documents`` documents are sampled, with an equal quota per language. Training uses ``excerpts``
    evenly spaced windows of ``excerpt_subwords`` subwords per document; 64 subwords are about three words.
    Calibration and prediction use full texts. A prediction is rejected if its calibrated probability is below
    ``min_probability``.
    """

    buckets: int = 1 << 18
    dimensions: int = 16
    longest_subword: int = 4
    max_documents: int = 8000
    steps: int = 1500
    batch_size: int = 32
    learning_rate: float = 1.0
    min_probability: float = 0.65
    seed: int = 42
    excerpts: int = 8
    excerpt_subwords: int = 64


@dataclass(frozen=True)
class Calibration:
    """Converts logits into probabilities calibrated to the accuracy on held-out text.

    Logits are scaled by ``sharpness`` times the square root of the subword count. ``noise`` is the label noise
    rate. A text is treated as an unknown language if the fraction of its subwords seen in training is below
    ``min_familiarity``.
    """

    sharpness: float = LanguageSettings.excerpt_subwords**-0.5
    noise: float = 0.0
    min_familiarity: float = 0.0

    def probabilities(
        self, logits: np.ndarray, subword_counts: np.ndarray
    ) -> np.ndarray:
        """Return calibrated probabilities, with one row per text and one column per language."""
        scaled = logits * (self.sharpness * np.sqrt(subword_counts))[:, None]
        return (1 - self.noise) * _softmax(scaled) + self.noise / logits.shape[1]


@dataclass(frozen=True)
class LanguageModel:
    """A fitted language identification model.

    Averaging commutes with the output layer, so ``logits`` stores each bucket's embedding premultiplied by the
    output weights, one row per language. ``familiar`` is a mask of the buckets seen in training.
    """

    settings: LanguageSettings
    languages: tuple[str, ...]
    logits: np.ndarray
    familiar: np.ndarray
    calibration: Calibration

    def evidence(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each full text's subword count, fraction of subwords seen in training, and mean logits."""
        words = Words(texts)
        word_ids, vocabulary = words.encode()
        buckets, word_offsets = _subword_buckets(vocabulary, self.settings)

        def sum_per_text(values: np.ndarray) -> np.ndarray:
            word_sums = list_sums(
                values.sum(axis=0, dtype=np.float32), word_offsets
            ).astype(np.float64)
            return list_sums(word_sums[word_ids], words.offsets)

        counts = sum_per_text(buckets != _NO_SUBWORD)
        means = np.stack(
            [sum_per_text(row[buckets]) for row in (self.familiar, *self.logits)]
        ) / np.maximum(counts, 1)
        return counts, means[0], means[1:].T

    def predict(self, texts: pa.Array) -> pa.StructArray:
        """Return ``lang_pred``, ``score`` and ``rejected`` for each text."""
        subword_counts, familiarity, logits = self.evidence(texts)
        probabilities = self.calibration.probabilities(logits, subword_counts)
        lang_pred = np.where(
            subword_counts > 0,
            np.array(self.languages)[probabilities.argmax(axis=1)],
            UNDETERMINED,
        )
        score = probabilities.max(axis=1)
        rejected = (subword_counts == 0) | (score < self.settings.min_probability)
        rejected |= familiarity < self.calibration.min_familiarity
        score[lang_pred == UNDETERMINED] = 0.0
        return pa.StructArray.from_arrays(
            [lang_pred, score, rejected], ["lang_pred", "score", "rejected"]
        )


@scratch_scope()
def fit_language_model(
    documents: DataFrame, settings: LanguageSettings = LanguageSettings()
) -> LanguageModel:
    """Fit a model on the ``text`` and ``lang`` of sampled documents, holding out one in five for calibration.

    Rows with no language or no letters are ignored. If no rows remain, the model predicts ``und`` for every
    text and rejects only those with no letters. The model does not depend on row order.
    """
    texts = _sample_texts(documents, settings)
    sample = _sample_excerpts(texts, settings)
    if not len(sample):
        zero_logits = np.zeros((1, settings.buckets), np.float32)
        return LanguageModel(
            settings, (UNDETERMINED,), zero_logits, zero_logits[0] > 0, Calibration()
        )
    languages, lang_starts, labels = np.unique(
        sample["lang"].to_pylist(), return_index=True, return_inverse=True
    )
    excerpts = (
        sample["excerpts"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(len(sample), settings.excerpts, -1)
    )
    held_out = (
        np.arange(len(sample)) - lang_starts[labels] + 1
    ) % _CALIBRATION_STRIDE == 0

    logits = _run_gradient_descent(
        excerpts[~held_out], labels[~held_out], len(languages), settings
    )
    seen_buckets = (
        np.bincount(excerpts[~held_out].ravel(), minlength=settings.buckets) > 0
    )
    default_calibration = Calibration(settings.excerpt_subwords**-0.5)
    model = LanguageModel(
        settings, tuple(languages.tolist()), logits, seen_buckets, default_calibration
    )
    if not held_out.any():
        return model
    evidence = _whole_text_evidence(texts, sample.filter(held_out), model)
    return replace(
        model,
        calibration=_calibrate(logits, excerpts[held_out], evidence, labels[held_out]),
    )


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, its calibrated probability ``score``, and ``rejected``, based only on the full ``text``.

    Rejected texts keep their most probable language. Null texts and texts with no letters are labelled ``und``,
    scored 0 and rejected. Ties between languages are broken alphabetically. All rows, including duplicates, and
    all other columns are preserved. Empty input returns no rows.
    """

    @F.arrow_udf("lang_pred string, score double, rejected boolean")
    def predict(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [model.predict(texts[rows]) for rows in text_slices(texts)]
        )

    prediction_col = temp_column_name()
    fields = {
        name: F.col(prediction_col)[name] for name in ("lang_pred", "score", "rejected")
    }
    return (
        documents.withColumn(prediction_col, predict("text"))
        .withColumns(fields)
        .drop(prediction_col)
    )


def drop_unidentified(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Filter out documents whose prediction is rejected, leaving the rest unchanged."""
    predictions = identify_languages(
        documents.select("text", F.struct("*").alias("document")), model
    )
    return predictions.filter(~F.col("rejected")).select("document.*")


def _subword_buckets(
    vocabulary: pa.BinaryArray, settings: LanguageSettings
) -> tuple[np.ndarray, np.ndarray]:
    """Return hash buckets by subword length (rows) and start position (columns), along with the word offsets.

    Non-letter characters are boundaries, which may only appear at the start or end of a subword.
    """
    joined = (
        b" ".join([b"", *vocabulary.to_numpy(zero_copy_only=False), b""])
        .decode(errors="replace")
        .lower()
    )
    characters = np.frombuffer(joined.encode("utf-32-le"), "<U1")
    count = len(characters) - 1
    padding = (0, settings.longest_subword)
    is_letter = np.pad(np.strings.isalpha(characters), padding)
    symbols = (np.pad(characters.view("<u4"), padding) * is_letter + 1).astype(
        np.uint64
    )

    buckets = np.empty((settings.longest_subword, count), np.int64)
    hashes = np.zeros(count, np.uint64)
    has_letter = np.zeros(count, bool)
    within_word = np.ones(count, bool)
    for offset in range(settings.longest_subword):
        hashes = extend_hash(hashes, symbols[offset : offset + count])
        has_letter |= is_letter[offset : offset + count]
        buckets[offset] = (
            ((mix64(hashes) >> 32) * (settings.buckets - 1) >> 32) + 1
        ) * (has_letter & within_word)
        if offset:
            within_word &= is_letter[offset : offset + count]
    return buckets, np.flatnonzero(characters.view("<u4") == ord(" "))


def _sample_texts(documents: DataFrame, settings: LanguageSettings) -> DataFrame:
    """Materialize a deduplicated sample of about ``max_documents`` texts, each with a pseudorandom ``draw``."""
    labelled = documents.select("lang", "text").dropna()
    lang_counts = materialize(
        labelled.groupBy("lang").agg(F.count("*").alias("documents"))
    )
    quota = settings.max_documents / max(lang_counts.count(), 1)
    sampled = (
        join_lookup(labelled, lang_counts, ["lang"], spread="text")
        .withColumn("draw", F.xxhash64(F.lit(settings.seed), "text") / 2.0**64 + 0.5)
        .filter(F.col("draw") * F.col("documents") <= quota)
    )
    return materialize(sampled.select("lang", "draw", "text").distinct())


def _sample_excerpts(texts: DataFrame, settings: LanguageSettings) -> pa.Table:
    """Collect at most ``max_documents`` fixed-size rows of excerpts, sorted by language."""
    excerpts = texts.mapInArrow(
        partial(_extract_excerpts, settings),
        "lang string, draw double, excerpts array<int>",
    )
    return (
        excerpts.orderBy("draw", "lang")
        .limit(settings.max_documents)
        .toArrow()
        .sort_by(_SAMPLE_ORDER)
    )


def _whole_text_evidence(
    texts: DataFrame, held_out: pa.Table, model: LanguageModel
) -> pa.Table:
    """Compute ``LanguageModel.evidence`` for each row of ``held_out``, in order. The texts stay on the executors."""

    @F.arrow_udf("subwords double, familiarity double, logits array<double>")
    def compute_evidence(texts: pa.Array) -> pa.Array:
        chunks = (model.evidence(texts[rows]) for rows in text_slices(texts))
        subword_counts, familiarity, logits = map(
            np.concatenate, zip(*chunks, strict=True)
        )
        logits = list_array(
            logits.ravel(), np.arange(len(logits) + 1) * logits.shape[1]
        )
        return pa.StructArray.from_arrays(
            [subword_counts, familiarity, logits], ["subwords", "familiarity", "logits"]
        )

    keys = set(
        zip(held_out["lang"].to_pylist(), held_out["draw"].to_pylist(), strict=True)
    )
    matched = join_lookup(
        texts,
        create_small_table(texts.sparkSession, keys, "lang string, draw double"),
        ["lang", "draw"],
    )
    evidence = matched.withColumn("evidence", compute_evidence("text")).select(
        "lang", "draw", "evidence.*"
    )
    return evidence.toArrow().sort_by(_SAMPLE_ORDER)


def _extract_excerpts(
    settings: LanguageSettings, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Extract evenly spaced excerpts from each text, so that short and long texts are equally represented."""
    for batch in batches:
        for rows in text_slices(batch["text"], _SAMPLE_SLICE_BYTES):
            words = Words(batch["text"][rows])
            word_ids, vocabulary = words.encode()
            buckets, word_offsets = _subword_buckets(vocabulary, settings)
            word_widths = np.diff(word_offsets)[word_ids]
            text_buckets = buckets.T[concat_ranges(word_offsets[word_ids], word_widths)]
            is_subword = text_buckets != _NO_SUBWORD
            counts = list_sums(
                is_subword.sum(axis=1), lengths_to_offsets(word_widths)[words.offsets]
            )

            lengths = counts[counts > 0]
            starts = (
                np.outer(lengths, np.arange(settings.excerpts)) // settings.excerpts
            )
            indices = starts[:, :, None] + np.arange(settings.excerpt_subwords)
            indices = (
                lengths_to_offsets(lengths)[:-1, None, None]
                + indices % lengths[:, None, None]
            )
            excerpts = text_buckets[is_subword][indices.ravel()].astype(np.int32)
            text_offsets = (
                np.arange(len(lengths) + 1)
                * settings.excerpts
                * settings.excerpt_subwords
            )
            yield (
                batch[rows]
                .select(["lang", "draw"])
                .filter(counts > 0)
                .append_column("excerpts", list_array(excerpts, text_offsets))
            )


def _run_gradient_descent(
    excerpts: np.ndarray, labels: np.ndarray, n_classes: int, settings: LanguageSettings
) -> np.ndarray:
    """Minimise cross-entropy on random excerpts. Embeddings start at zero, so unseen subwords contribute nothing."""
    rng = np.random.default_rng(settings.seed)
    embeddings = np.zeros((settings.buckets, settings.dimensions), np.float32)
    output_weights = rng.normal(0, 0.5, (settings.dimensions, n_classes)).astype(
        np.float32
    )
    for step in range(settings.steps):
        lr = settings.learning_rate * (1 - step / settings.steps)
        batch = rng.integers(len(labels), size=settings.batch_size)
        subwords = excerpts[
            batch, rng.integers(settings.excerpts, size=settings.batch_size)
        ]
        hidden = embeddings[subwords].mean(axis=1)
        error = _softmax(hidden @ output_weights)
        error[np.arange(len(batch)), labels[batch]] -= 1
        np.subtract.at(
            embeddings,
            subwords,
            (lr / settings.excerpt_subwords * error @ output_weights.T)[:, None],
        )
        output_weights -= lr / len(batch) * hidden.T @ error
    return np.ascontiguousarray((embeddings @ output_weights).T)


def _calibrate(
    logits: np.ndarray, excerpts: np.ndarray, evidence: pa.Table, labels: np.ndarray
) -> Calibration:
    """Grid-search the maximum-likelihood calibration on the full held-out texts and their short prefixes."""
    subwords = excerpts[:, 0]
    lengths = evidence["subwords"].to_numpy()
    prefix_sizes = [min(size, subwords.shape[1]) for size in _SHORT_TEXT_SUBWORDS]
    prefix_logits = [
        np.stack([row[subwords[:, :size]].mean(axis=1) for row in logits], 1)
        for size in prefix_sizes
    ]
    full_text_logits = (
        evidence["logits"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(len(labels), len(logits))
    )
    mean_logits = np.concatenate([*prefix_logits, full_text_logits])
    counts = np.concatenate(
        [*(np.minimum(lengths, size) for size in prefix_sizes), lengths]
    )
    label_indices = np.arange(len(mean_logits)), np.tile(labels, len(prefix_sizes) + 1)
    min_familiarity = float(np.median(evidence["familiarity"])) / 2
    grid = product(
        np.geomspace(0.01, 1, 25).tolist(), np.geomspace(1e-4, 0.3, 8).tolist()
    )
    return max(
        (Calibration(sharpness, noise, min_familiarity) for sharpness, noise in grid),
        key=lambda calibration: np.log(
            calibration.probabilities(mean_logits, counts)[label_indices]
        ).sum(),
    )


def _softmax(logits: np.ndarray) -> np.ndarray:
    weights = np.exp(logits - logits.max(axis=1, keepdims=True))
    return weights / weights.sum(axis=1, keepdims=True)
