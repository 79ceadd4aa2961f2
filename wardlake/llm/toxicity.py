"""Toxicity scoring with gradient-boosted trees over dense features, calibrated by isotonic regression.

The features are the match densities of a seed lexicon and a learned lexicon, the proximity of matches to
second-person pronouns, and the rates of all-caps words, emphatic punctuation and obfuscated spellings. The learned
lexicon contains words and prefixes associated with toxic labels, so it adapts to the languages in the corpus.
"""

import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    col,
    count,
    count_if,
    lit,
    log,
    pmod,
    when,
)

from wardlake.llm.batches import (
    WHITESPACE_MASK,
    TokenizedTexts,
    make_byte_mask,
    count_bytes,
    from_bytes,
    slice_batches,
    translate_bytes,
    make_text_udf,
    get_bytes_and_offsets,
    divide_or_zero,
    split_words,
)
from wardlake.llm.boosting import (
    IsotonicCalibrator,
    BoostedTrees,
    fit_forest,
    fit_isotonic,
)
from wardlake.llm.corpus import sample_labelled_documents, store, text_or_empty

# Default seed lexicon of common English insults, independent of the training labels.
INSULTS = (
    "asshole bastard bitch cretin dumb dumbass fuck fucking idiot idiots imbecile jerk loser losers moron morons "
    "pathetic scum scumbag shit stupid worthless"
).split()
# Second-person pronouns in English, German, French and Spanish.
SECOND_PERSON_PRONOUNS = (
    "you your yours yourself u ur du dich dir dein deine euch tu toi vous votre tú usted ustedes vosotros"
).split()

# Monotonic constraint per feature: 1 for non-decreasing, 0 for unconstrained. Lexicon hits are expressed as rates
# because raw counts grow with text length.
FEATURES = {
    "words": 0,
    "given_density": 1,
    "certain_density": 1,
    "lexicon_density": 1,
    "weighted_density": 1,
    "density_beyond_one": 1,
    "second_person": 0,
    "second_person_proximity": 1,
    "capital_words": 0,
    "emphatic_marks": 0,
    "disguised_words": 0,
    "disguised_hits": 1,
}

_NUM_FOLDS = 4
_STEM_LENGTHS = range(3, 9)
# A document contributes one vote to a prefix per distinct word with that prefix, up to this cap.
_MAX_VOTES = 3
# A lexicon entry needs this minimum odds ratio over the base toxic rate, and minimum evidence (log-likelihood ratio).
_MIN_ODDS_RATIO = 10
_MIN_EVIDENCE = 8.0
_CERTAIN_EVIDENCE = 16.0
# Isotonic calibration produces ties, so blend in the raw probability with this weight to break them.
_TIE_BREAK_WEIGHT = 1e-3

_MASKING_CHARS = "@$*!"
_SEPARATORS = WHITESPACE_MASK | make_byte_mask(string.punctuation) & ~make_byte_mask(
    _MASKING_CHARS
)
_UNICODE_PUNCTUATION = "“”‘’«»„…¡¿"
_OBFUSCATION_BYTES = make_byte_mask(_MASKING_CHARS + string.digits)
_LEETSPEAK_TABLE = np.frombuffer(bytes.maketrans(b"013457@$!", b"oieastasi"), np.uint8)


@dataclass(frozen=True)
class Lexicon:
    """Seed words (``given``) and learned ``entries`` with their log-likelihood ratios (``evidence``).

    Entries with a trailing space match whole words; the rest match prefixes.
    """

    given: Sequence[str]
    entries: pa.Array
    evidence: np.ndarray

    def features(self, texts: pa.Array) -> np.ndarray:
        """Return the feature matrix, with one row per text and columns in ``FEATURES`` order."""
        words, normalized, is_obfuscated = _tokenize_texts(texts)
        is_seed = np.asarray(pc.is_in(normalized, pa.array(self.given, pa.string())))
        evidence = np.where(is_seed, _CERTAIN_EVIDENCE, 0.0)
        entry_evidence = np.append(self.evidence, 0.0)
        for entries in _iter_candidate_entries(normalized):
            evidence = np.maximum(
                evidence,
                entry_evidence[
                    pc.index_in(entries, self.entries).fill_null(-1).to_numpy()
                ],
            )

        hits = np.flatnonzero((evidence > 0)[words.ids])
        hit_ids = words.ids[hits]
        pronouns = np.flatnonzero(
            np.asarray(pc.is_in(normalized, pa.array(SECOND_PERSON_PRONOUNS)))[
                words.ids
            ]
        )
        is_all_caps = pc.and_(
            pc.utf8_is_upper(words.vocabulary),
            pc.greater(pc.utf8_length(normalized), 1),
        )

        def density(
            positions: np.ndarray, weights: np.ndarray | None = None
        ) -> np.ndarray:
            return divide_or_zero(
                np.bincount(words.owner[positions], weights, len(texts)), words.counts
            )

        features = {
            "words": words.counts,
            "given_density": density(hits, is_seed[hit_ids]),
            "certain_density": density(hits, evidence[hit_ids] >= _CERTAIN_EVIDENCE),
            "lexicon_density": density(hits),
            "weighted_density": density(hits, np.log(evidence[hit_ids])),
            "density_beyond_one": divide_or_zero(
                np.maximum(words.count(hits) - 1, 0), words.counts
            ),
            "second_person": density(pronouns),
            "second_person_proximity": density(
                hits, _compute_pronoun_proximity(hits, pronouns, words.owner)
            ),
            "capital_words": divide_or_zero(words.total(is_all_caps), words.counts),
            "emphatic_marks": divide_or_zero(
                count_bytes(texts, make_byte_mask("!?")), words.counts
            ),
            "disguised_words": divide_or_zero(words.total(is_obfuscated), words.counts),
            "disguised_hits": density(hits, is_obfuscated[hit_ids]),
        }
        return np.column_stack([features[name] for name in FEATURES])


@dataclass(frozen=True)
class ToxicityModel:
    lexicon: Lexicon
    forest: BoostedTrees
    calibration: IsotonicCalibrator

    def score(self, texts: pa.Array) -> pa.Array:
        raw_scores = self.forest.probability(self.lexicon.features(texts))
        return pa.array(
            (1 - _TIE_BREAK_WEIGHT) * self.calibration(raw_scores)
            + _TIE_BREAK_WEIGHT * raw_scores
        )


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    sample_size: int = 20_000,
    lexicon_size: int = 20_000,
    seed_words: Sequence[str] = INSULTS,
) -> ToxicityModel:
    """Train a model to predict ``labels.toxic`` from at most ``sample_size`` labelled documents.

    Training is cross-fitted to avoid target leakage: the trees are fitted on features from out-of-fold lexicons,
    and the calibrator on out-of-fold (OOF) predictions. Rows with a null id or label are ignored. If there are no
    toxic labels, every score is close to 0.
    """
    sample = sample_labelled_documents(docs, labels, "toxic", sample_size)
    # Deduplicate texts, or every rare word in a heavily duplicated toxic text would enter the lexicon.
    sample = sample.groupBy("text", "label").agg(F.min("doc_id").alias("doc_id"))
    sample = store(sample.withColumn("fold", pmod(F.hash("text"), lit(_NUM_FOLDS))))
    *oof_lexicons, lexicon = _learn_lexicons(sample, lexicon_size, list(seed_words))

    def featurize_fold(fold: int, oof_lexicon: Lexicon) -> DataFrame:
        feature_udf = make_text_udf(
            lambda texts: pa.array(list(oof_lexicon.features(texts))), "array<double>"
        )
        return sample.filter(col("fold") == fold).select(
            "doc_id", "label", "fold", feature_udf("text").alias("features")
        )

    table = (
        reduce(DataFrame.union, map(featurize_fold, range(_NUM_FOLDS), oof_lexicons))
        .toArrow()
        .sort_by("doc_id")
    )
    features = pc.list_flatten(table["features"]).to_numpy().reshape(-1, len(FEATURES))
    targets = table["label"].to_numpy()
    folds = table["fold"].to_numpy()

    fit = partial(fit_forest, directions=list(FEATURES.values()), trees=40, depth=3)
    oof_scores = np.zeros(len(targets))
    for fold in range(_NUM_FOLDS):
        is_held_out = folds == fold
        oof_scores[is_held_out] = fit(
            features[~is_held_out], targets[~is_held_out]
        ).probability(features[is_held_out])
    return ToxicityModel(
        lexicon, fit(features, targets), fit_isotonic(oof_scores, targets)
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each row's ``doc_id`` and ``score``, the estimated probability that its full text is toxic.

    The score depends only on the text, and null text is treated as empty. Rows are scored independently in one pass
    without a shuffle, so ids may be null or duplicated and identical texts get identical scores.
    """
    return docs.select(
        "doc_id", make_text_udf(model.score, "double")(text_or_empty()).alias("score")
    )


def _learn_lexicons(
    sample: DataFrame, max_entries: int, seed_words: list[str]
) -> list[Lexicon]:
    """Return one out-of-fold lexicon per fold, then one learned from all folds, each capped at ``max_entries``."""
    num_docs, num_toxic = sample.agg(count("*"), count_if(col("label") == 1)).first()
    prior = (num_toxic + 0.5) / (num_docs + 1)
    votes = sample.mapInArrow(
        _count_votes, "entry string, fold int, toxic long, clean long"
    )

    def oof_evidence(fold: int) -> Column:
        toxic, clean = (
            F.sum(when(col("fold") != fold, col(name)).otherwise(0))
            for name in ("toxic", "clean")
        )
        smoothed_rate = (toxic + prior) / (toxic + clean + 1)
        evidence = toxic * log(smoothed_rate / prior) + clean * log(
            (1 - smoothed_rate) / (1 - prior)
        )
        is_predictive = (toxic > _MAX_VOTES) & (
            toxic * (1 - prior) >= _MIN_ODDS_RATIO * prior * clean
        )
        return when(is_predictive & (evidence >= _MIN_EVIDENCE), evidence).otherwise(
            0.0
        )

    scored_entries = votes.groupBy("entry").agg(
        array(*map(oof_evidence, range(_NUM_FOLDS + 1))).alias("evidence")
    )
    max_evidence = array_max("evidence")
    table = (
        scored_entries.filter(max_evidence > 0)
        .orderBy(max_evidence.desc(), "entry")
        .limit(max_entries)
        .toArrow()
    )
    evidence = pc.list_flatten(table["evidence"]).to_numpy().reshape(-1, _NUM_FOLDS + 1)
    return [
        Lexicon(seed_words, pa.array(table["entry"].to_pylist(), pa.string()), column)
        for column in evidence.T
    ]


def _count_votes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield toxic and clean vote counts per candidate entry and fold, pre-aggregated within each batch slice."""
    for batch in slice_batches(batches, "text"):
        words, normalized, _ = _tokenize_texts(batch["text"])
        normalized = normalized.dictionary_encode()
        word_row_keys = np.unique(
            normalized.indices.to_numpy()[words.ids].astype(np.int64) * len(batch)
            + words.owner
        )
        word_ids, word_rows = np.divmod(word_row_keys, len(batch))
        folds = batch["fold"].to_numpy()
        is_toxic = batch["label"].to_numpy() == 1
        for entries in _iter_candidate_entries(normalized.dictionary):
            entries = entries.dictionary_encode()
            entry_ids = (
                entries.indices.fill_null(-1).to_numpy().astype(np.int64)[word_ids]
            )
            entry_row_keys, votes = np.unique(
                (entry_ids * len(batch) + word_rows)[entry_ids >= 0], return_counts=True
            )
            entry_ids, entry_rows = np.divmod(entry_row_keys, len(batch))
            votes = np.minimum(votes, _MAX_VOTES)
            group_keys, group_ids = np.unique(
                entry_ids * _NUM_FOLDS + folds[entry_rows], return_inverse=True
            )
            yield pa.record_batch(
                {
                    "entry": entries.dictionary.take(group_keys // _NUM_FOLDS),
                    "fold": (group_keys % _NUM_FOLDS).astype(np.int32),
                    "toxic": np.bincount(
                        group_ids, votes * is_toxic[entry_rows]
                    ).astype(np.int64),
                    "clean": np.bincount(
                        group_ids, votes * ~is_toxic[entry_rows]
                    ).astype(np.int64),
                }
            )


def _tokenize_texts(texts: pa.Array) -> tuple[TokenizedTexts, pa.Array, np.ndarray]:
    """Return the tokenized texts, their normalized vocabulary, and a mask of obfuscated terms such as ``1d!ot``."""
    words = split_words(texts, _SEPARATORS)
    trimmed = pc.utf8_lower(
        pc.utf8_trim(words.vocabulary, _MASKING_CHARS + _UNICODE_PUNCTUATION)
    )
    data, offsets = get_bytes_and_offsets(trimmed)
    substitution_counts = count_bytes(trimmed, _OBFUSCATION_BYTES)
    is_obfuscated = (substitution_counts > 0) & (substitution_counts < np.diff(offsets))
    return (
        words,
        pc.if_else(
            is_obfuscated,
            from_bytes(translate_bytes(_LEETSPEAK_TABLE, data), offsets),
            trimmed,
        ),
        is_obfuscated,
    )


def _iter_candidate_entries(words: pa.Array) -> Iterator[pa.Array]:
    """Yield the whole-word entries, then the prefixes of each stem length (null unless the word is longer)."""
    yield pc.binary_join_element_wise(words, "", " ")
    lengths = pc.utf8_length(words)
    for length in _STEM_LENGTHS:
        yield pc.if_else(
            pc.greater(lengths, length), pc.utf8_slice_codeunits(words, 0, length), None
        )


def _compute_pronoun_proximity(
    hits: np.ndarray, pronouns: np.ndarray, row_ids: np.ndarray
) -> np.ndarray:
    """Return each hit's inverse word distance to the nearest pronoun in the same text, or 0 if there is none."""
    if not len(pronouns):
        return np.zeros(len(hits))
    next_idx = np.searchsorted(pronouns, hits)
    nearest = pronouns[np.clip([next_idx - 1, next_idx], 0, len(pronouns) - 1)]
    return divide_or_zero(row_ids[nearest] == row_ids[hits], abs(nearest - hits)).max(
        axis=0
    )
