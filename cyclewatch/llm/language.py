"""Identify languages by rank-order profiles of character n-grams (Cavnar and Trenkle, 1994).

A profile ranks the most frequent n-grams of one to three characters. A document is assigned the language
with the smallest out-of-place distance: each n-gram contributes the difference between its document rank
and its language rank, or the profile size if it is missing from the language profile.
"""

import sys
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, arrow_udf, col, desc, inline

from cyclewatch.llm.arrays import chunk_by_bytes, ranges, find_run_starts
from cyclewatch.llm.shuffles import broadcast_object
from cyclewatch.llm.tables import utf8_safe_text
from cyclewatch.operators.ordering import top_n_per_group

UNDETERMINED = "und"
PROFILE_SIZE = 400
# Limits the combined size of all profiles to about 50 MB.
MAX_PROFILE_ENTRIES = 2_000_000

_SPACE = ord(" ")
_CODE_BITS = 21
_CHUNK_BYTES = 2**20


def _has_letter(text: str) -> bool:
    return any(map(str.isalpha, text))


class _NgramCounter:
    """Count n-grams of lowercased letters and marks, collapsing word separators to a single space.

    Each n-gram's code points are bit-packed into one integer, so distinct n-grams never collide.
    """

    def __init__(self):
        self._folded = np.zeros(sys.maxunicode + 1, np.int64)

    def __call__(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        code_points = self._fold(f" {unicodedata.normalize('NFC', text)} ")
        is_letter = code_points != _SPACE
        code_points = code_points[np.append(True, is_letter[1:] | is_letter[:-1])]
        is_letter = code_points != _SPACE
        bigrams = code_points[:-1] << _CODE_BITS | code_points[1:]
        trigrams = (bigrams[:-1] << _CODE_BITS | code_points[2:])[is_letter[1:-1]]
        ngrams = np.concatenate(
            [np.sort(code_points[is_letter]), np.sort(bigrams), np.sort(trigrams)]
        )
        run_starts = find_run_starts(ngrams)
        return ngrams[run_starts], np.diff(run_starts, append=len(ngrams))

    def _fold(self, text: str) -> np.ndarray:
        code_points = np.frombuffer(text.encode("utf-32-le"), "<u4")
        folded = self._folded.take(code_points)
        if folded.all():
            return folded
        for code_point in np.unique(code_points[folded == 0]).tolist():
            is_word_char = unicodedata.category(chr(code_point))[0] in "LM"
            self._folded[code_point] = (
                ord(chr(code_point).lower()[0]) if is_word_char else _SPACE
            )
        return self._folded.take(code_points)


@dataclass(frozen=True)
class LanguageProfiles:
    """Profiles for all languages, with one entry per (n-gram, language) pair, sorted by n-gram."""

    languages: list[str]
    size: int
    grams: np.ndarray
    language_numbers: np.ndarray
    ranks: np.ndarray

    def closest(self, ngrams: np.ndarray, counts: np.ndarray) -> tuple[str, float]:
        """Return the closest language and its score, given a text's sorted n-grams and their counts."""
        profile = ngrams[np.argsort(-counts, kind="stable")[: self.size]]
        starts = np.searchsorted(self.grams, profile)
        match_counts = np.searchsorted(self.grams, profile, "right") - starts
        entry_indices = ranges(starts, match_counts)
        rank_distances = np.abs(
            self.ranks[entry_indices] - np.repeat(np.arange(len(profile)), match_counts)
        )
        scores = np.bincount(
            self.language_numbers[entry_indices],
            self.size - rank_distances,
            len(self.languages),
        )
        return self.languages[scores.argmax()], float(scores.max()) / (
            self.size * len(profile)
        )


def _count_ngrams_by_language(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    count_ngrams = _NgramCounter()
    for batch in batches:
        for chunk in chunk_by_bytes(batch["text"], _CHUNK_BYTES):
            grouped = (
                pa.table(batch[chunk])
                .group_by("lang", use_threads=False)
                .aggregate([("text", "list")])
            )
            for language, texts in zip(
                grouped["lang"].to_pylist(), grouped["text_list"].to_pylist()
            ):
                ngrams, counts = count_ngrams(" ".join(filter(_has_letter, texts)))
                yield pa.record_batch(
                    {
                        "lang": pa.repeat(language, len(ngrams)),
                        "gram": ngrams,
                        "count": counts,
                    }
                )


def fit_language_profiles(
    labelled_documents: DataFrame, size: int = PROFILE_SIZE
) -> LanguageProfiles:
    """Build a ranked n-gram profile for each `lang` from the full `text` of its rows.

    Rows with a null language or no letters are ignored, and duplicate rows are each counted. Frequency ties
    are broken by n-gram length, then by code point. Only the profiles are collected to the driver.
    """
    texts = labelled_documents.filter(col("lang").isNotNull()).select(
        col("lang").cast("string"), utf8_safe_text()
    )
    partial_counts = texts.mapInArrow(
        _count_ngrams_by_language, "lang string, gram long, count long"
    )
    totals = partial_counts.groupBy("lang", "gram").agg(F.sum("count").alias("count"))
    top_ngrams = (
        top_n_per_group(totals, ["lang"], [desc("count"), "gram"], size)
        .limit(MAX_PROFILE_ENTRIES + 1)
        .toArrow()
    )
    if len(top_ngrams) > MAX_PROFILE_ENTRIES:
        raise ValueError(f"`lang` has too many values for profiles of {size} n-grams")

    top_ngrams = top_ngrams.sort_by(
        [("lang", "ascending"), ("count", "descending"), ("gram", "ascending")]
    )
    languages, offsets, language_ids = np.unique(
        top_ngrams["lang"].to_numpy(), return_index=True, return_inverse=True
    )
    ngrams = top_ngrams["gram"].to_numpy()
    ranks = np.arange(len(top_ngrams)) - offsets[language_ids]
    order = np.argsort(ngrams)
    return LanguageProfiles(
        languages.tolist(), size, ngrams[order], language_ids[order], ranks[order]
    )


def identify_language(documents: DataFrame, profiles: LanguageProfiles) -> DataFrame:
    """Add `lang_pred` and `score` columns, computed from the full `text` alone and without a shuffle.

    The score is 1 if the text's n-gram ranks match the language profile exactly, and 0 if they share no
    n-grams. Ties are broken by language name. Text that is null or has no letters gets `und` with score 0,
    as does all text if the profiles are empty. Returns one row per input row, including duplicates and rows
    with nulls. Existing `lang_pred` and `score` columns are replaced, and all others are preserved.
    """
    broadcast_profiles = broadcast_object(documents.sparkSession, profiles)

    @arrow_udf("lang_pred string, score double")
    def identify(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        count_ngrams = _NgramCounter()
        local_profiles = broadcast_profiles.value

        def predict_language(text: str) -> tuple[str, float]:
            if local_profiles.languages and _has_letter(text):
                return local_profiles.closest(*count_ngrams(text))
            return UNDETERMINED, 0.0

        result_type = pa.struct({"lang_pred": pa.string(), "score": pa.float64()})
        for texts in batches:
            yield pa.array(
                [predict_language(text.as_py()) for text in texts], result_type
            )

    return documents.drop("lang_pred", "score").select(
        "*", inline(array(identify(utf8_safe_text())))
    )
