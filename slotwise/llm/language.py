"""Language identification with a byte-level convolutional network trained on a bounded sample of labelled texts."""

from collections import defaultdict
from collections.abc import Iterable
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from slotwise.llm.arrays import iter_slices
from slotwise.llm.byte_network import PADDING, ByteNetwork, NetworkConfig
from slotwise.llm.frames import null_to_empty, with_struct_fields
from slotwise.relational.lookup import lookup_join
from slotwise.storage import checkpoint

UNDETERMINED = "und"

_PREDICTION_TYPE = pa.struct(
    [
        ("lang_pred", pa.string()),
        ("score", pa.float64()),
        ("runner_up_score", pa.float64()),
    ]
)
_SLICE_BYTES = 2**20
_WINDOWS_PER_BATCH = 32
# ASCII digits, punctuation and whitespace are language-neutral.
_NEUTRAL_BYTES = frozenset(byte for byte in range(128) if not chr(byte).isalpha())


class Prediction(NamedTuple):
    """A text's predicted language, its score, and the score of the second most likely language."""

    lang_pred: str = UNDETERMINED
    score: float = 0.0
    runner_up_score: float = 0.0


@dataclass(frozen=True)
class LanguageModel:
    """A classifier, its class labels and the byte values seen in training. All are empty without training data."""

    languages: tuple[str, ...]
    network: ByteNetwork | None
    familiar_bytes: bytes

    def predict(self, texts: Iterable[str]) -> list[Prediction]:
        """Predict each text's language from the length-weighted average of its per-window probabilities."""
        encoded = [
            _preprocess_text(text) if any(map(str.isalpha, text)) else b""
            for text in texts
        ]
        if self.network is None or not any(encoded):
            return [Prediction()] * len(encoded)
        window_size = self.network.window_bytes
        padded = [text + PADDING * (-len(text) % window_size) for text in encoded]
        windows = np.frombuffer(b"".join(padded), np.uint8).reshape(-1, window_size)
        batches = np.split(
            windows, range(_WINDOWS_PER_BATCH, len(windows), _WINDOWS_PER_BATCH)
        )
        probabilities = np.concatenate(
            [self.network.probabilities(batch) for batch in batches]
        )

        text_ids = np.repeat(
            np.arange(len(padded)), [len(text) // window_size for text in padded]
        )
        lengths = np.count_nonzero(windows != PADDING[0], axis=1)
        scores = np.stack(
            [
                np.bincount(text_ids, column * lengths, len(padded))
                for column in probabilities.T
            ],
            axis=1,
        )
        top_two = np.sort(scores, axis=1)[:, ::-1][:, :2]
        return [
            (
                Prediction(
                    self.languages[class_id],
                    *top_scores / total * self._familiar_share(text),
                )
                if total
                else Prediction()
            )
            for text, class_id, top_scores, total in zip(
                encoded, scores.argmax(axis=1), top_two, scores.sum(axis=1)
            )
        ]

    def _familiar_share(self, text: bytes) -> float:
        """Return the fraction of known bytes. It scales the scores, as softmax is overconfident on unseen scripts."""
        return 1 - len(text.translate(None, self.familiar_bytes)) / len(text)


def _preprocess_text(text: str) -> bytes:
    return f" {text.lower()} ".encode()


def has_letter(text: Column) -> Column:
    """Return whether the text contains at least one Unicode letter."""
    return text.rlike(r"\p{L}")


def fit_language_model(
    labelled_df: DataFrame,
    max_texts: int = 8000,
    excerpt_length: int = 1024,
    design: NetworkConfig = NetworkConfig(),
) -> LanguageModel:
    """Train a classifier on the ``text`` and ``lang`` columns, skipping rows with a null label or no letters.

    Samples at most ``max_texts`` distinct excerpts of up to ``excerpt_length`` characters, roughly balanced across
    languages. Sampling and excerpt offsets are based on text hashes, so the model does not depend on row order.
    """
    valid_df = labelled_df.select("text", "lang").where(
        F.col("lang").isNotNull() & has_letter(F.col("text"))
    )
    counts_df = checkpoint(valid_df.groupBy("lang").count())
    texts_per_language = max_texts / max(1, counts_df.count())

    text_hash = F.xxhash64("text")
    sample_key = F.shiftrightunsigned(text_hash, 11) / 2.0**53 * F.col("count")
    start = (
        F.pmod(
            text_hash, F.greatest(F.lit(1), F.length("text") - excerpt_length + 1)
        ).cast("int")
        + 1
    )
    sampled_df = lookup_join(valid_df, counts_df, ["lang"], spread_by=["text"]).where(
        sample_key < texts_per_language
    )
    excerpts_df = sampled_df.select(
        sample_key.alias("ticket"), "lang", F.substring("text", start, excerpt_length)
    )

    examples = defaultdict(list)
    for _, language, text in (
        excerpts_df.distinct().orderBy("ticket", "lang").take(max_texts)
    ):
        examples[language].append(_preprocess_text(text))
    if not examples:
        return LanguageModel((), None, b"")
    languages = tuple(sorted(examples))
    known_bytes = _NEUTRAL_BYTES.union(*map(b"".join, examples.values()))
    network = ByteNetwork.fit([examples[name] for name in languages], design)
    return LanguageModel(languages, network, bytes(sorted(known_bytes)))


def predict_language(text: str | Column, model: LanguageModel) -> Column:
    """Return a ``Prediction`` struct column with scores from 0 to 1, computed only from each row's full text.

    Returns ``und`` with score 0 if the text is null or has no letters, or if the model has no languages. Ties are
    broken alphabetically by language. Text in a script not seen in training gets a low score.
    """

    @F.arrow_udf(from_arrow_type(_PREDICTION_TYPE))
    def predict(texts: pa.Array) -> pa.Array:
        results = (
            model.predict(batch.to_pylist())
            for batch in iter_slices(texts, _SLICE_BYTES)
        )
        return pa.array(
            [prediction for batch in results for prediction in batch], _PREDICTION_TYPE
        )

    return predict(null_to_empty(text))


def with_language(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Add the ``Prediction`` fields for ``text`` as columns, replacing existing columns with the same names."""
    return with_struct_fields(documents, predict_language("text", model))


def filter_by_language_score(
    documents: DataFrame,
    model: LanguageModel,
    min_score: float = 0.5,
    min_pair_score: float = 0.8,
) -> DataFrame:
    """Return the unmodified rows whose text scores at least ``min_score`` for one of the model's languages.

    Rows whose top two scores sum to at least ``min_pair_score`` also pass, to allow long quotes in a second language.
    """
    predictions_df = with_language(
        documents.select("text", F.struct("*").alias("row")), model
    )
    is_confident = (F.col("score") >= min_score) | (
        F.col("score") + F.col("runner_up_score") >= min_pair_score
    )
    return predictions_df.where(
        (F.col("lang_pred") != UNDETERMINED) & is_confident
    ).select("row.*")
