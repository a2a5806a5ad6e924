"""Toxicity scoring using a support vector machine with a subsequence string kernel, trained on labelled sentences.

A sentence's toxicity is that of its highest-scoring word, so training is multiple-instance learning (Andrews,
Tsochantaridis and Hofmann, 2003). Spark finds each sentence's highest-scoring word (its witness) under the current SVM,
which is then refitted on the witnesses of toxic sentences and the hard negatives from clean ones. The most important of
these words serve as Nystroem landmarks. Finally, logistic regression calibrates a text's top margins into a
probability, adjusting for length because long texts are more likely to contain a high-scoring word by chance.
"""

from collections import Counter
from dataclasses import dataclass
from itertools import chain, zip_longest

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.llm.batches import map_texts
from skyledger.llm.frames import bind_once, sanitize_text, expand_struct
from skyledger.llm.string_kernel import KernelSvm, Landmarks, SubsequenceKernel, fit_svm
from skyledger.llm.toxic_words import (
    CLEAN_MARGIN,
    FEATURE_SCHEMA,
    NUM_TOP_MARGINS,
    ToxicityFeatureExtractor,
    generate_obfuscations,
    extract_unique_words,
)
from skyledger.sources.scratch import materialize

MAX_LABELLED = 20_000
THRESHOLD = 0.3

_SENTENCE_BREAK_PATTERN = r"(?<=[.!?])\s+|\n"
# A cue word must appear in at least two toxic texts, and its toxic-to-clean ratio must exceed this value.
_CUE_ODDS = 3
_CUES_PER_TEXT = 2
_OBFUSCATION_COST = 0.3


@dataclass(frozen=True)
class TrainingConfig:
    """SVM hyperparameters. Each pass over the sentences adds at most ``words_per_pass`` training words per class."""

    kernel: SubsequenceKernel = SubsequenceKernel()
    landmarks: int = 512
    cost: float = 3.0
    passes: int = 2
    words_per_pass: int = 1500


@dataclass(frozen=True)
class ToxicityModel:
    svm: KernelSvm
    slopes: tuple[float, ...]
    intercept: float


def sample_labelled_documents(
    docs: DataFrame,
    labels: DataFrame,
    max_labelled: int = MAX_LABELLED,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the ``text`` and ``toxic`` label of at most ``max_labelled`` documents, sampled by id hash.

    Null labels and ids are skipped, and conflicting labels resolve to toxic. The text column is never shuffled.
    """
    doc_labels = (
        labels.where("toxic IS NOT NULL")
        .groupBy(id_column)
        .agg(F.expr("max(boolean(toxic)) AS toxic"))
    )
    matched_labels = doc_labels.join(
        docs.select(id_column).distinct(), id_column, "left_semi"
    )
    sample = matched_labels.orderBy(F.xxhash64(id_column), id_column).limit(
        max_labelled
    )
    return (
        docs.select(id_column, F.col(text_column).alias("text"))
        .join(F.broadcast(sample), id_column)
        .drop(id_column)
    )


def _tokenize_column(column: str) -> Column:
    return map_texts(
        column,
        lambda: lambda texts: pa.array(
            extract_unique_words(texts), pa.list_(pa.string())
        ),
        "array<string>",
    )


def _evidence(column: str, svm: KernelSvm) -> Column:
    return map_texts(column, lambda: ToxicityFeatureExtractor(svm), FEATURE_SCHEMA)


def label_sentences(texts: DataFrame) -> DataFrame:
    """Propagate the ``toxic`` label of each distinct ``text`` to its sentences.

    All sentences of a clean text are labelled clean. Sentences of a toxic text are kept only if they contain a
    ``cue``: one of the text's words most strongly associated with the toxic class.
    """
    word = F.explode(_tokenize_column("text")).alias("word")
    words = materialize(
        texts.select(F.xxhash64("text").alias("text_no"), "toxic", word)
    )
    base_rate = words.agg(F.avg(words.toxic.cast("int"))).first()[0] or 0.0
    counts = words.groupBy("word").agg(
        F.count_if(words.toxic).alias("bad"), F.count_if(~words.toxic).alias("good")
    )
    cue_words = counts.where((counts.bad >= 2) & (counts.bad > _CUE_ODDS * counts.good))
    # Smooth towards the base rate with a pseudocount of four to avoid overconfidence in rare words.
    smoothed_rate = (counts.bad + 4 * base_rate) / (counts.bad + counts.good + 4)
    candidates = words.where("toxic").join(
        materialize(cue_words.withColumn("peculiarity", smoothed_rate)), "word"
    )
    rank = F.row_number().over(
        Window.partitionBy("text_no").orderBy(F.desc("peculiarity"), "word")
    )
    top_cues = candidates.withColumn("place", rank).where(
        F.col("place") <= _CUES_PER_TEXT
    )
    cues = top_cues.groupBy("text_no").agg(F.collect_list("word").alias("cues"))

    sentence = F.explode(
        F.array_distinct(F.split("text", _SENTENCE_BREAK_PATTERN))
    ).alias("sentence")
    toxic_df = (
        texts.where("toxic")
        .join(cues, F.xxhash64("text") == cues.text_no)
        .select("toxic", "cues", sentence)
    )
    toxic_df = toxic_df.select(
        "toxic",
        "sentence",
        F.explode(F.array_intersect(_tokenize_column("sentence"), "cues")).alias("cue"),
    )
    return toxic_df.unionByName(
        texts.where("NOT toxic").select("toxic", sentence), allowMissingColumns=True
    )


def _fit_word_svm(
    toxic_counts: Counter,
    clean_counts: Counter,
    landmark_order: list[str],
    config: TrainingConfig,
) -> KernelSvm:
    obfuscated = {
        variant: count
        for word, count in toxic_counts.items()
        for variant in generate_obfuscations(word)
        if variant not in clean_counts
    }
    landmark_words = list(
        dict.fromkeys([*list(toxic_counts)[: config.landmarks // 2], *landmark_order])
    )[: config.landmarks]
    words = np.array([*toxic_counts, *obfuscated, *clean_counts], object)
    group_sizes = [len(toxic_counts), len(obfuscated), len(clean_counts)]
    counts = np.array(
        [*toxic_counts.values(), *obfuscated.values(), *clean_counts.values()]
    )
    costs = (
        config.cost
        * np.sqrt(counts)
        * np.repeat([1, _OBFUSCATION_COST, 1], group_sizes)
    )
    landmarks = Landmarks(config.kernel, np.array(landmark_words, object))
    return fit_svm(landmarks, words, np.repeat([True, True, False], group_sizes), costs)


def fit_sentences(
    sentences: DataFrame, config: TrainingConfig = TrainingConfig()
) -> KernelSvm:
    """Train an SVM on the output of ``label_sentences``. With no toxic sentences, it scores every word as clean."""

    def count_top_words(df: DataFrame, word_column: str, rank_by: Column) -> Counter:
        word_stats = (
            df.where(F.isnotnull(word_column))
            .groupBy(word_column)
            .agg(F.count("*").alias("n"), rank_by.alias("merit"))
        )
        return Counter(
            {
                row[word_column]: row.n
                for row in word_stats.orderBy(F.desc("merit"), word_column).take(
                    config.words_per_pass
                )
            }
        )

    svm = KernelSvm(config.kernel, pd.Index([], "int64"), np.zeros(0), CLEAN_MARGIN)
    toxic_counts = count_top_words(sentences, "cue", F.count("*"))
    if not toxic_counts:
        return svm
    clean_sample = (
        sentences.where("NOT toxic")
        .orderBy(F.xxhash64("sentence"))
        .limit(config.words_per_pass)
    )
    clean_counts = count_top_words(
        clean_sample.select(F.explode(_tokenize_column("sentence")).alias("word")),
        "word",
        F.count("*"),
    )
    negatives_by_pass = [list(clean_counts)]
    svm = _fit_word_svm(toxic_counts, clean_counts, negatives_by_pass[0], config)
    for _ in range(config.passes):
        witnesses = materialize(
            expand_struct(sentences, _evidence("sentence", svm)).drop("sentence")
        )
        toxic_counts = count_top_words(
            witnesses.where("toxic"), "worst_word", F.count("*")
        )
        hard_negatives = count_top_words(
            witnesses.where("NOT toxic"), "worst_word", F.max(witnesses.evidence[0])
        )
        clean_counts |= hard_negatives
        negatives_by_pass.insert(0, list(hard_negatives))
        svm = _fit_word_svm(
            toxic_counts,
            clean_counts,
            list(
                filter(None, chain.from_iterable(zip_longest(*negatives_by_pass[:-1])))
            ),
            config,
        )
    return svm


def _fit_logistic_regression(
    raw_features: np.ndarray, labels: np.ndarray
) -> tuple[tuple[float, ...], float]:
    """Fit coefficients and intercept by Newton's method. A weak prior keeps them finite for separable classes."""
    feature_means = raw_features.sum(axis=0) / max(len(raw_features), 1)
    features = np.column_stack(
        [raw_features - feature_means, np.ones(len(raw_features))]
    )
    prior = np.append(np.zeros(len(feature_means)), -2.0)
    weights = np.zeros(len(prior))
    for _ in range(25):
        probabilities = (1 + np.tanh(features @ weights / 2)) / 2
        hessian = (
            features.T * (probabilities * (1 - probabilities))
        ) @ features + np.eye(len(weights)) / 2
        weights -= np.linalg.solve(
            hessian, features.T @ (probabilities - labels) + (weights - prior) / 2
        )
    return tuple(weights[:-1].tolist()), float(
        weights[-1] - weights[:-1] @ feature_means
    )


def train_toxicity_model(
    labelled_df: DataFrame,
    config: TrainingConfig = TrainingConfig(),
    max_labelled: int = MAX_LABELLED,
) -> ToxicityModel:
    """Train a model on rows of ``text`` and ``toxic``, which may be single sentences or whole documents.

    Null labels are skipped, texts are deduplicated, and conflicting labels resolve to toxic. Probabilities are
    calibrated on at most ``max_labelled`` texts. Without usable training data, every text gets the same low score.
    """
    valid_df = labelled_df.select(
        sanitize_text("text").alias("text"), F.col("toxic").cast("boolean")
    ).where("toxic IS NOT NULL")
    texts = materialize(valid_df.groupBy("text").agg(F.max("toxic").alias("toxic")))
    svm = fit_sentences(materialize(label_sentences(texts)), config)
    scored = expand_struct(texts, _evidence("text", svm)).select(
        F.xxhash64("text").alias("text_no"), "evidence", "toxic"
    )
    sample = scored.orderBy("text_no").limit(max_labelled).toArrow()
    features = np.array(sample["evidence"].to_pylist()).reshape(-1, NUM_TOP_MARGINS + 1)
    return ToxicityModel(
        svm, *_fit_logistic_regression(features, sample["toxic"].to_numpy())
    )


def score_toxicity(
    docs: DataFrame,
    model: ToxicityModel,
    threshold: float = THRESHOLD,
    text_column: str = "text",
) -> DataFrame:
    """Add the probability ``score``, ``predicted`` (1 if ``score >= threshold``) and ``worst_word`` without a shuffle.

    Every word is scored, regardless of text length. A text that is null or has no words scores 0 and has a null
    ``worst_word``. Ties between words go to the first occurrence, and duplicate rows get the same score.
    """

    def predict(features: Column) -> Column:
        logit = sum(
            (slope * features["evidence"][i] for i, slope in enumerate(model.slopes)),
            F.lit(model.intercept),
        )
        score = F.when(
            features["worst_word"].isNotNull(), 1 / (1 + F.exp(-logit))
        ).otherwise(0.0)
        predicted = (score >= threshold).cast("int")
        return F.struct(
            score.alias("score"),
            predicted.alias("predicted"),
            features["worst_word"].alias("worst_word"),
        )

    return expand_struct(docs, bind_once(_evidence(text_column, model.svm), predict))
