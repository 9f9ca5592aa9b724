"""Detect toxic spans and score documents using linear-chain conditional random field marginals.

A token is a lowercased run of letters and digits in any script. Models are trained on a bounded
sample. Scoring processes every token of every document and requires no shuffle.
"""

from __future__ import annotations

import json
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    broadcast,
    col,
    expr,
    inline,
    lit,
    sequence,
    size,
    struct,
    transform,
    xxhash64,
)

from ebbwatch.llm.arrays import TokenizedBatch, alphanumeric, find_true_runs
from ebbwatch.llm.crf import TokenSequences, CrfTagger
from ebbwatch.llm.optimize import minimize
from ebbwatch.llm.rows import SPANS_TYPE, text_bytes, valid_text
from ebbwatch.llm.tasks import with_udf_columns
from ebbwatch.llm.token_labels import tag_tokens
from ebbwatch.runtime.files import Folder
from ebbwatch.runtime.scratch import Workspace

SEQUENCE_TOKENS = 32
PASSAGE_TOKENS = 256
# The prior treats a text as clean unless its tokens are toxic.
_PRIOR_COEFFICIENTS = np.array([-4.0, 1.0, 3.0])
_CALIBRATION_PENALTY = 0.1
_MODEL_FILE = "toxicity.json"


@dataclass(frozen=True)
class ToxicityModel:
    """A CRF tagger and the logistic ``coefficients`` that map its marginals to a document score.

    The score uses the maximum marginal and the highest expected toxic token count in any window
    of ``PASSAGE_TOKENS`` tokens, so clean text around a toxic passage does not dilute it.
    """

    tagger: CrfTagger
    coefficients: np.ndarray

    @classmethod
    def fit(
        cls, docs: DataFrame, labels: DataFrame, max_documents: int = 12_000
    ) -> ToxicityModel:
        """Train on ``labels`` (``doc_id``, 0/1 ``toxic``), deriving token tags with ``tag_tokens``.

        Samples at most ``max_documents`` distinct labelled texts by hash. Labels with nulls or no
        match in ``docs`` are ignored and do not count toward the limit. An ID with conflicting
        labels is toxic. Duplicate texts count once and are toxic if at least half of their labelled
        IDs are. Unless both classes are present, the model flags nothing as toxic.
        """
        with Workspace(docs.sparkSession) as workspace:
            texts = _sample_training_texts(workspace, docs, labels, max_documents)
            tokenized = with_udf_columns(
                texts, _tokenize_to_lists, "tokens array<string>", valid_text()
            )
            train_docs = workspace.table(tokenized.drop("text"))
            tagger = fit_tagger(workspace.table(tag_tokens(train_docs)))
            compute_features = partial(_compute_calibration_features, tagger)
            features = with_udf_columns(
                train_docs, compute_features, "top double, peak double", "tokens"
            )
            rows = np.array(
                sorted(features.select("toxic", "top", "peak").collect()), float
            )
        return cls(tagger, _fit_calibration(*rows.reshape(-1, 3).T))

    def score(self, docs: DataFrame) -> DataFrame:
        """Add ``score`` (0 to 1), ``toxic_tokens`` (expected count) and ``spans`` to ``docs``.

        Spans are the half-open code point offsets of token runs with toxic probability above 0.5.
        Only the text column is read, and rows are scored independently. Null or empty text has no
        spans and gets the baseline score of a text with no evidence of toxicity.
        """
        schema = f"score double, toxic_tokens double, spans {SPANS_TYPE}"
        return with_udf_columns(docs, partial(_score_batch, self), schema, valid_text())

    def drop_toxic(self, docs: DataFrame, threshold: float) -> DataFrame:
        """Return the rows that score below ``threshold``, with their columns unchanged."""
        nested = docs.select(struct("*").alias("row"), "text")
        return self.score(nested).filter(col("score") < threshold).select("row.*")

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model as a JSON file under ``path``, failing if one already exists."""
        payload = {
            "features": [values.to_pylist() for values in self.tagger.features],
            "weights": self.tagger.weights.tolist(),
            "bias": self.tagger.bias,
            "coupling": self.tagger.coupling,
            "coefficients": self.coefficients.tolist(),
        }
        if not Folder(spark, path).create_text(_MODEL_FILE, json.dumps(payload)):
            raise FileExistsError(f"{path} already holds a toxicity model")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> ToxicityModel:
        """Load a model written by ``save``."""
        payload = json.loads(Folder(spark, path).read_text(_MODEL_FILE))
        features = [pa.array(values, pa.string()) for values in payload["features"]]
        tagger = CrfTagger(
            features, np.array(payload["weights"]), payload["bias"], payload["coupling"]
        )
        return cls(tagger, np.array(payload["coefficients"]))


def fit_tagger(tagged_docs: DataFrame, max_sequences: int = 12_000) -> CrfTagger:
    """Train the CRF on lowercased ``tokens`` and their aligned boolean ``tags``.

    Rows are split into sequences of ``SEQUENCE_TOKENS`` tokens. At most ``max_sequences`` are
    sampled by hash and collected to the driver: half with a toxic token and half without.
    """
    starts = sequence(lit(1), size("tokens"), lit(SEQUENCE_TOKENS))
    chunks = transform(
        starts,
        lambda start: struct(
            *(
                F.slice(name, start, SEQUENCE_TOKENS).alias(name)
                for name in ("tokens", "tags")
            )
        ),
    )
    sequences = tagged_docs.filter("size(tokens) > 0").select(inline(chunks))
    sequences = sequences.withColumn("draw", xxhash64("tokens", "tags"))
    has_toxic = array_contains("tags", True)
    toxic_sample, clean_sample = (
        sequences.filter(condition).orderBy("draw").limit(max_sequences // 2)
        for condition in (has_toxic, ~has_toxic)
    )
    sample = toxic_sample.unionByName(clean_sample).toArrow().sort_by("draw")
    tags = sample["tags"].combine_chunks().flatten().to_numpy(zero_copy_only=False)
    return CrfTagger.fit(TokenSequences.of(sample["tokens"].combine_chunks()), tags)


def _sample_training_texts(
    workspace: Workspace, docs: DataFrame, labels: DataFrame, max_documents: int
) -> DataFrame:
    """Return ``toxic`` and ``text`` for each sampled text, using its hash as ``doc_id``.

    Sampling runs on IDs and hashes, so only the sampled texts are shuffled.
    """
    labels = labels.filter("doc_id IS NOT NULL AND toxic IS NOT NULL").groupBy("doc_id")
    labels = labels.agg(F.max(col("toxic").cast("boolean")).alias("toxic"))
    hashed = docs.select("doc_id", "text", xxhash64(text_bytes()).alias("digest"))
    by_digest = hashed.drop("text").distinct().join(labels, "doc_id").groupBy("digest")
    majority_vote = expr("2 * count_if(toxic) >= count(*)")
    deduplicated = by_digest.agg(
        F.min("doc_id").alias("doc_id"), majority_vote.alias("toxic")
    )
    sample = workspace.table(deduplicated.orderBy("digest").limit(max_documents))
    texts = hashed.join(broadcast(sample), ["doc_id", "digest"]).groupBy(
        "digest", "toxic"
    )
    return texts.agg(F.max("text").alias("text")).withColumnRenamed("digest", "doc_id")


def _token_byte_mask(data: np.ndarray) -> np.ndarray:
    """Return the ``alphanumeric`` mask, excluding Latin-1, general and CJK punctuation."""
    mask = alphanumeric(data)
    latin_idx = np.flatnonzero(data == 0xC2)
    punct_idx = np.flatnonzero((data | 1) == 0xE3)
    punct_idx = punct_idx[data[punct_idx + 1] == 0x80]
    mask[
        np.concatenate(
            [latin_idx, latin_idx + 1, punct_idx, punct_idx + 1, punct_idx + 2]
        )
    ] = False
    return mask


def _tokenize(texts: pa.Array) -> tuple[TokenizedBatch, TokenSequences]:
    words = TokenizedBatch.of(texts, _token_byte_mask)
    return words, TokenSequences(
        pc.utf8_lower(words.vocabulary), words.ids, words.bounds
    )


def _tokenize_to_lists(texts: pa.Array) -> tuple:
    _, tokens = _tokenize(texts)
    return (
        pa.ListArray.from_arrays(tokens.bounds, tokens.vocabulary.take(tokens.ids)),
    )


def _aggregate_marginals(marginals: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the maximum, maximum sliding-window sum and total of each text's marginals."""
    stats = np.zeros((len(offsets) - 1, 3))
    for text_idx, (start, end) in enumerate(pairwise(offsets.tolist())):
        if start < end:
            sums = marginals[start:end].cumsum()
            total = sums[-1]
            sums[PASSAGE_TOKENS:] -= sums[:-PASSAGE_TOKENS].copy()
            stats[text_idx] = marginals[start:end].max(), sums.max(), total
    # Round off floating-point noise that depends on a text's position in the batch.
    return stats.T.round(9)


def _compute_calibration_features(tagger: CrfTagger, tokens: pa.Array) -> tuple:
    sequences = TokenSequences.of(tokens)
    return tuple(
        _aggregate_marginals(tagger.marginals(sequences), sequences.bounds)[:2]
    )


def _build_design_matrix(
    max_marginal: np.ndarray, max_window_sum: np.ndarray
) -> np.ndarray:
    return np.stack(
        [np.ones(len(max_marginal)), max_marginal, np.log1p(max_window_sum)], axis=1
    )


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))


def _fit_calibration(
    labels: np.ndarray, max_marginal: np.ndarray, max_window_sum: np.ndarray
) -> np.ndarray:
    design_matrix = _build_design_matrix(max_marginal, max_window_sum)
    if len(np.unique(labels)) < 2:
        return _PRIOR_COEFFICIENTS * [1, 1, 0]

    def compute_loss_and_gradient(coefficients: np.ndarray) -> tuple[float, np.ndarray]:
        logits = design_matrix @ coefficients
        delta = coefficients - _PRIOR_COEFFICIENTS
        log_loss = np.logaddexp(0, logits).sum() - logits @ labels
        gradient = (_sigmoid(logits) - labels) @ design_matrix
        return (
            log_loss + _CALIBRATION_PENALTY / 2 * (delta @ delta),
            gradient + _CALIBRATION_PENALTY * delta,
        )

    return minimize(compute_loss_and_gradient, _PRIOR_COEFFICIENTS, tolerance=1e-9)


def _score_batch(model: ToxicityModel, texts: pa.Array) -> tuple:
    words, sequences = _tokenize(texts)
    marginals = model.tagger.marginals(sequences)
    max_marginal, max_window_sum, toxic_tokens = _aggregate_marginals(
        marginals, words.bounds
    )
    scores = _sigmoid(
        (_build_design_matrix(max_marginal, max_window_sum) * model.coefficients).sum(
            axis=1
        )
    )

    run_starts, run_ends = find_true_runs(marginals > 0.5, words.bounds)
    byte_spans = np.stack([words.starts[run_starts], words.ends[run_ends - 1]], axis=1)
    spans_by_text = np.split(
        byte_spans, np.searchsorted(run_starts, words.bounds[1:-1])
    )
    spans = [
        (
            _to_code_point_spans(texts[text_idx].as_buffer(), text_spans)
            if len(text_spans)
            else []
        )
        for text_idx, text_spans in enumerate(spans_by_text)
    ]
    return scores, toxic_tokens, spans


def _to_code_point_spans(text: pa.Buffer, spans: np.ndarray) -> list[tuple[int, int]]:
    continuation_offsets = np.flatnonzero(np.frombuffer(text, np.uint8) >> 6 == 0b10)
    return list(
        map(tuple, (spans - np.searchsorted(continuation_offsets, spans)).tolist())
    )
