"""Word-based language identification with backoff to progressively shorter character n-grams.

See Jauhiainen, Lindén and Jauhiainen, "HeLI, a Word-Based Backoff Method for Language
Identification" (2016). A word in any language's vocabulary is scored by its log frequency in each
language. An out-of-vocabulary word gets the mean score of its longest in-vocabulary n-grams.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from dealprism.llm.columns import text_or_empty, with_fields
from dealprism.llm.tasks import make_arrow_udf, slice_by_bytes
from dealprism.operators.rowsets import filter_not_null
from dealprism.scratch import staged
from dealprism.session import add_library_to_worker_path

UNDETERMINED = "und"
# A feature's `gram` is its character n-gram length, or this sentinel for whole words.
_WHOLE_WORD_GRAM = 0
_SLICE_BYTES = 8 << 20
_WORDS_PER_BATCH = 100_000
# Lowercases ASCII letters, maps other ASCII to spaces, and preserves multibyte characters.
_ASCII_FOLDING = bytes(
    n if n > 127 or chr(n).isalpha() else 32 for n in range(256)
).lower()


@dataclass(frozen=True)
class LanguageTrainingConfig:
    """Feature selection settings, applied after counting all features in all training texts.

    Each language keeps features with a relative frequency of at least `min_share` among its words
    or its n-grams of the same length. This bounds the model at
    languages * (longest_gram + 1) / min_share entries for any corpus. Because the model is
    broadcast to every worker, exceeding `max_entries` raises an error; it is never truncated.
    """

    longest_gram: int = 4
    min_share: float = 1e-5
    max_entries: int = 5_000_000


@dataclass(frozen=True)
class _Features:
    """A word or n-gram vocabulary, with one row of log frequencies per language."""

    keys: pa.Array
    log_shares: np.ndarray

    def find(self, keys: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of in-vocabulary keys and their column indices in `log_shares`."""
        col_idx = pc.index_in(keys, self.keys).fill_null(-1).to_numpy()
        known_idx = np.flatnonzero(col_idx >= 0)
        return known_idx, col_idx[known_idx]


@dataclass(frozen=True)
class LanguageModel:
    """A trained language identifier, with sorted languages and features indexed by `gram`."""

    languages: list[str]
    features: list[_Features]

    def identify(self, docs_df: DataFrame) -> DataFrame:
        """Add or replace `lang_pred` and `score`, using only the full `text` of each row.

        The score is the predicted language's mean per-word likelihood, normalized across languages.
        Ties go to the first language. Null texts and texts without letters get `und` with score 0,
        as do all texts if the model has no languages. Rows are scored independently.
        """
        spark = docs_df.sparkSession
        broadcast_model = spark.sparkContext.broadcast(self)
        schema = "lang_pred string, score double"
        predict_udf = make_arrow_udf(
            spark, lambda texts: broadcast_model.value.predict(texts), schema
        )
        return with_fields(docs_df, predict_udf(text_or_empty()), "lang_pred", "score")

    def predict(self, texts: pa.Array) -> pa.Array:
        """Return a struct of `lang_pred` and `score` for each text."""
        labels = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        has_letters = np.asarray(pc.match_substring_regex(texts, r"\p{L}"))
        if self.languages and has_letters.any():
            batch_scores = [
                self._text_scores(batch)
                for batch in slice_by_bytes(texts, _SLICE_BYTES)
            ]
            mean_scores = np.hstack(batch_scores)[:, has_letters]
            labels[has_letters] = np.array(self.languages, object)[
                mean_scores.argmax(axis=0)
            ]
            scores[has_letters] = 1 / np.exp(mean_scores - mean_scores.max(axis=0)).sum(
                axis=0
            )
        return pa.StructArray.from_arrays(
            [pa.array(labels), scores], ["lang_pred", "score"]
        )

    def _text_scores(self, texts: pa.Array) -> np.ndarray:
        tokens = _split_on_ascii_non_letters(texts)
        encoded = tokens.values.dictionary_encode()
        words, token_idx = _words_of(encoded.dictionary)
        word_stats = np.vstack([self._word_scores(words), np.ones(len(words))])
        token_stats = np.stack(
            [np.bincount(token_idx, row, len(encoded.dictionary)) for row in word_stats]
        )
        sums = _sum_segments(
            token_stats, encoded.indices.to_numpy(), tokens.value_lengths().to_numpy()
        )
        return sums[:-1] / np.maximum(sums[-1], 1)

    def _word_scores(self, words: pa.Array) -> np.ndarray:
        scores = np.zeros((len(self.languages), len(words)))
        known_idx, col_idx = self.features[_WHOLE_WORD_GRAM].find(words)
        scores[:, known_idx] = self.features[_WHOLE_WORD_GRAM].log_shares[:, col_idx]
        unscored_idx = np.delete(np.arange(len(words)), known_idx)
        for ngram_size in reversed(range(1, len(self.features))):
            ngrams, word_idx = _extract_ngrams(words.take(unscored_idx), ngram_size)
            known_idx, col_idx = self.features[ngram_size].find(ngrams)
            log_freqs = self.features[ngram_size].log_shares
            match_counts = np.bincount(word_idx[known_idx], minlength=len(unscored_idx))
            scores[:, unscored_idx] = _sum_segments(
                log_freqs, col_idx, match_counts
            ) / np.maximum(match_counts, 1)
            unscored_idx = unscored_idx[match_counts == 0]
        return scores


def fit_language_model(
    docs_df: DataFrame, config: LanguageTrainingConfig = LanguageTrainingConfig()
) -> LanguageModel:
    """Fit a model on the lowercased word and n-gram counts of `text` for each non-null `lang`.

    Null and empty texts are ignored, and duplicate rows are counted each time. Empty input
    produces a model with no languages.
    """
    spark = docs_df.sparkSession
    add_library_to_worker_path(spark)
    examples_df = filter_not_null(docs_df, ["lang"]).select(
        col("lang").cast("string"), text_or_empty().alias("text")
    )
    count_ngrams = partial(_count_ngrams, longest=config.longest_gram)
    with (
        staged(spark, _count_features(examples_df, _count_words)) as words_df,
        staged(spark, _count_features(words_df, count_ngrams)) as ngrams_df,
    ):
        return _build_model(
            _collect_frequent_features(words_df.unionByName(ngrams_df), config), config
        )


def _count_features(df: DataFrame, count_batches: Callable) -> DataFrame:
    counts_df = df.mapInArrow(
        count_batches, "lang string, feature string, n long, gram long"
    )
    return counts_df.groupBy("lang", "feature", "gram").agg(F.sum("n").alias("n"))


def _collect_frequent_features(
    counts_df: DataFrame, config: LanguageTrainingConfig
) -> pa.Table:
    """Collect features that meet `min_share`. Staging the totals avoids reshuffling the counts."""
    aggregated_df = counts_df.groupBy("lang", "gram").agg(F.sum("n").alias("total"))
    with staged(counts_df.sparkSession, aggregated_df) as totals_df:
        frequency = (col("n") / col("total")).alias("share")
        frequencies_df = counts_df.join(totals_df, ["lang", "gram"]).select(
            "lang", "gram", "feature", frequency
        )
        entries_df = frequencies_df.filter(col("share") >= config.min_share)
        if (num_entries := entries_df.count()) > config.max_entries:
            raise ValueError(
                f"the model would have {num_entries} entries; raise min_share"
            )
        return entries_df.toArrow()


def _build_model(entries: pa.Table, config: LanguageTrainingConfig) -> LanguageModel:
    """Build the model, using frequency `min_share / 10` for features missing from a language."""
    languages = pc.unique(entries["lang"]).sort()
    features = []
    for ngram_size in range(config.longest_gram + 1):
        ngram_entries = entries.filter(pc.equal(entries["gram"], ngram_size))
        encoded = ngram_entries["feature"].combine_chunks().dictionary_encode()
        shape = len(languages), len(encoded.dictionary)
        log_freqs = np.full(shape, math.log(config.min_share / 10), np.float32)
        lang_idx = pc.index_in(ngram_entries["lang"], languages).to_numpy()
        log_freqs[lang_idx, encoded.indices.to_numpy()] = np.log(
            ngram_entries["share"].to_numpy()
        )
        keys = encoded.dictionary
        if ngram_size != _WHOLE_WORD_GRAM:
            keys = _to_binary_keys(
                _to_code_points("".join(keys.to_pylist())).reshape(-1, ngram_size)
            )
        features.append(_Features(keys, log_freqs))
    return LanguageModel(languages.to_pylist(), features)


def _count_words(examples: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for lang, batch in _split_by_language(examples):
        for texts in slice_by_bytes(batch["text"], _SLICE_BYTES):
            tokens, counts = (
                _split_on_ascii_non_letters(texts).values.value_counts().flatten()
            )
            words, token_idx = _words_of(tokens)
            yield _build_count_batch(
                lang, words, counts.take(token_idx), _WHOLE_WORD_GRAM
            )


def _count_ngrams(
    words: Iterable[pa.RecordBatch], longest: int
) -> Iterator[pa.RecordBatch]:
    """Count n-grams up to length `longest` as prefixes of a sliding window over each word."""
    for lang, batch in _split_by_language(_coalesce_batches(words, _WORDS_PER_BATCH)):
        code_points, word_idx = _to_padded_code_points(
            batch["feature"], " " + "\0" * (longest - 1)
        )
        starts = np.flatnonzero(code_points)
        windows = _extract_windows(code_points, starts, longest)
        counts = batch["n"].to_numpy()[word_idx[starts]]
        for ngram_size in range(longest, 0, -1):
            windows, counts = _merge_window_counts(windows[:, :ngram_size], counts)
            is_complete = windows[:, -1] != 0
            ngrams = pa.array(
                windows[is_complete].view(f"<U{ngram_size}").ravel().tolist(),
                pa.string(),
            )
            yield _build_count_batch(lang, ngrams, counts[is_complete], ngram_size)


def _merge_window_counts(
    windows: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct windows and their summed counts."""
    encoded = _to_binary_keys(windows).dictionary_encode()
    sums, window_idx = np.zeros((2, len(encoded.dictionary)), np.int64)
    np.add.at(sums, encoded.indices.to_numpy(), counts)
    window_idx[encoded.indices.to_numpy()] = np.arange(len(windows))
    return windows[window_idx], sums


def _coalesce_batches(
    batches: Iterable[pa.RecordBatch], min_rows: int
) -> Iterator[pa.RecordBatch]:
    """Concatenate consecutive batches to at least `min_rows` rows; the last may be smaller."""
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= min_rows:
            yield pa.concat_batches(buffer)
            buffer = []
    if buffer:
        yield pa.concat_batches(buffer)


def _split_by_language(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[pa.Scalar, pa.RecordBatch]]:
    for batch in batches:
        for lang in batch["lang"].unique():
            yield lang, batch.filter(pc.equal(batch["lang"], lang))


def _build_count_batch(
    lang: pa.Scalar, features: pa.Array, counts, ngram_size: int
) -> pa.RecordBatch:
    langs, ngram_sizes = (
        pa.repeat(value, len(features)) for value in (lang, ngram_size)
    )
    return pa.record_batch(
        {"lang": langs, "feature": features, "n": counts, "gram": ngram_sizes}
    )


def _split_on_ascii_non_letters(texts: pa.Array) -> pa.Array:
    """Lowercase ASCII letters and split each text on ASCII non-letters, without using a regex."""
    offsets, data = _get_offsets_and_bytes(texts)
    buffers = [
        None,
        pa.py_buffer(offsets),
        pa.py_buffer(data.translate(_ASCII_FOLDING)),
    ]
    return pc.ascii_split_whitespace(
        pa.Array.from_buffers(pa.string(), len(texts), buffers)
    )


def _words_of(tokens: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split tokens into lowercase words and return them with their parent token indices.

    Tokens with only ASCII letters are already words, so they skip the slower regex split.
    """
    is_word = np.asarray(pc.ascii_is_alpha(tokens))
    ascii_idx = np.flatnonzero(is_word)
    other_idx = np.flatnonzero(~is_word)
    splits = pc.split_pattern_regex(
        pc.utf8_lower(tokens.take(other_idx)), r"[^\p{L}\p{M}]+"
    )
    is_nonempty = pc.not_equal(splits.values, "")
    token_idx = other_idx[splits.value_parent_indices().filter(is_nonempty).to_numpy()]
    return (
        pa.concat_arrays([tokens.take(ascii_idx), splits.values.filter(is_nonempty)]),
        np.r_[ascii_idx, token_idx],
    )


def _extract_ngrams(words: pa.Array, ngram_size: int) -> tuple[pa.Array, np.ndarray]:
    """Return the n-grams of space-padded words and the word index of each n-gram."""
    code_points, word_idx = _to_padded_code_points(words, " ")
    end_word_idx = word_idx[ngram_size - 1 :]
    starts = np.flatnonzero(word_idx[: len(end_word_idx)] == end_word_idx)
    return (
        _to_binary_keys(_extract_windows(code_points, starts, ngram_size)),
        word_idx[starts],
    )


def _to_padded_code_points(
    words: pa.Array, suffix: str
) -> tuple[np.ndarray, np.ndarray]:
    """Pad words with a leading space and `suffix`; return code points and their word indices."""
    padded = pc.binary_join_element_wise(" ", words.cast(pa.string()), suffix, "")
    word_idx = np.repeat(np.arange(len(words)), pc.utf8_length(padded).to_numpy())
    return _to_code_points(_get_offsets_and_bytes(padded)[1].decode()), word_idx


def _extract_windows(
    code_points: np.ndarray, starts: np.ndarray, width: int
) -> np.ndarray:
    if not len(starts):
        return np.zeros((0, width), code_points.dtype)
    return sliding_window_view(code_points, width)[starts]


def _get_offsets_and_bytes(texts: pa.Array) -> tuple[np.ndarray, bytes]:
    """Return the zero-based offsets and concatenated bytes of a string array."""
    texts = texts.cast(pa.string())
    _, offsets_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int32, len(texts) + 1, 4 * texts.offset)
    return offsets - offsets[0], data_buffer[offsets[0] : offsets[-1]].to_pybytes()


def _to_code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def _to_binary_keys(windows: np.ndarray) -> pa.Array:
    """View each row of code points as one fixed-size binary value."""
    key_type = pa.binary(windows.shape[1] * windows.itemsize)
    return pa.Array.from_buffers(
        key_type, len(windows), [None, pa.py_buffer(windows.ravel())]
    )


def _sum_segments(
    values: np.ndarray, col_idx: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Sum the selected columns of each row over consecutive segments of the given lengths."""
    sums = np.zeros((len(values), len(lengths)))
    nonempty_idx = np.flatnonzero(lengths)
    starts = (np.cumsum(lengths) - lengths)[nonempty_idx]
    col_idx = col_idx.astype(np.intp)
    for row_sums, row in zip(sums, values):
        row_sums[nonempty_idx] = np.add.reduceat(
            row.astype(float).take(col_idx), starts
        )
    return sums
