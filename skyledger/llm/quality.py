"""Quality rules with thresholds fitted per language and source, using only built-in Spark functions.

No single threshold for word length or symbols suits both German and English, or both prose and source code. Instead,
each signal gets a quantile sketch per group, and a document fails if it lies far outside its group's interquartile
range (IQR). Unlike trimming a fixed fraction of each tail, this removes nothing from a group with no outliers.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.llm import quantile_sketch
from skyledger.llm.frames import (
    WORD_PATTERN,
    bind_once,
    join_lookup,
    sanitize_text,
    get_unique_column_name,
    expand_struct,
)
from skyledger.sources.scratch import materialize

SYMBOL_PATTERN = r"[#*$%&|<>]"
WINDOW_WORDS = 3


@dataclass(frozen=True)
class Rule:
    """An outlier check on the ratio of two counts. Flags high values, and also low values if ``two_sided``.

    ``min_spread`` is a floor on the IQR for groups where most documents have the same value, so that a single
    ampersand is not an outlier in a group that usually has none.
    """

    name: str
    count: str
    per: str
    min_spread: float
    two_sided: bool = False

    def value(self) -> Column:
        return F.try_divide(self.count, self.per)


RULES = (
    Rule("word_length", "word_chars", "n_words", min_spread=0.5, two_sided=True),
    Rule("symbols", "n_symbols", "n_words", min_spread=0.03),
    Rule("capitals", "n_capitals", "word_chars", min_spread=0.05),
    Rule("repeated_lines", "n_dup_lines", "n_lines", min_spread=0.12),
    Rule("repeated_words", "n_repeat_words", "n_words", min_spread=0.1),
)


@dataclass(frozen=True)
class QualityPolicy:
    """Quality filter settings. Thresholds lie ``reach`` IQRs outside the quartiles, grouped by the ``groups`` columns.

    A group with fewer than ``min_documents`` falls back to its parent's merged sketch: its language, then the corpus.
    Documents below ``min_words`` or above ``max_repeat_percent`` always fail and are excluded from threshold fitting.
    """

    groups: Sequence[str] = ("lang", "source")
    rules: Sequence[Rule] = RULES
    reach: float = 3.0
    min_documents: int = 50
    min_words: int = 50
    max_repeat_percent: int = 50

    def group(self) -> Column:
        return F.array(*(F.col(name).cast("string") for name in self.groups))

    def base_failed(self) -> Column:
        n_words = F.col("n_words")
        return (n_words < self.min_words) | (
            100 * F.col("n_repeat_words") > self.max_repeat_percent * n_words
        )


def _filter_duplicated_items(items: Column, key_fn) -> Column:
    """Return the items whose key occurs more than once. Items with equal keys must be adjacent after sorting."""

    def keep_duplicates(sorted_items: Column) -> Column:
        return F.filter(
            sorted_items,
            lambda item, i: key_fn(item).isin(
                *(key_fn(F.get(sorted_items, i + step)) for step in (-1, 1))
            ),
        )

    return bind_once(F.sort_array(items), keep_duplicates)


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by duplicate n-grams. Candidates are found by sorting hashes, then verified by text."""

    def pack_hash_and_start(_: Column, start: Column) -> Column:
        ngram_hash = F.hash(*(words[start + offset] for offset in range(WINDOW_WORDS)))
        return F.shiftleft(ngram_hash.cast("long"), 32).bitwiseOR(start)

    def resolve_ngram(packed: Column) -> Column:
        start = packed.bitwiseAND(0xFFFFFFFF).cast("int")
        return F.struct(
            F.concat_ws(" ", F.slice(words, start + 1, WINDOW_WORDS)).alias("text"),
            start.alias("start"),
        )

    first_words = F.slice(
        words, 1, F.greatest(F.size(words) - WINDOW_WORDS + 1, F.lit(0))
    )
    candidates = _filter_duplicated_items(
        F.transform(first_words, pack_hash_and_start), lambda x: F.shiftright(x, 32)
    )
    duplicates = _filter_duplicated_items(
        F.transform(candidates, resolve_ngram), lambda ngram: ngram["text"]
    )
    covered_positions = F.transform(
        duplicates["start"], lambda start: F.sequence(start, start + WINDOW_WORDS - 1)
    )
    return F.size(F.array_distinct(F.flatten(covered_positions)))


def add_quality_signals(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """Add the counts used by the quality rules, computed on the untruncated text. All are 0 for null or blank text."""

    def build_signals_struct(text: Column, words: Column, lines: Column) -> Column:
        signals = {
            "n_words": F.size(words),
            "word_chars": F.length(F.concat_ws("", words)),
            "n_symbols": F.regexp_count(text, F.lit(SYMBOL_PATTERN)),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
            "n_lines": F.size(lines),
            "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")),
        }
        return F.struct(
            *(value.cast("long").alias(name) for name, value in signals.items())
        )

    def compute_signals(text: Column) -> Column:
        words = F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)
        lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
        tokenized = F.struct(words.alias("words"), lines.alias("lines"))
        return bind_once(
            tokenized,
            lambda parts: build_signals_struct(text, parts["words"], parts["lines"]),
        )

    return expand_struct(docs, bind_once(sanitize_text(text_column), compute_signals))


def sketch_signals(
    signals: DataFrame, policy: QualityPolicy = QualityPolicy()
) -> DataFrame:
    """Build a quantile sketch per group (``key``) and ``rule``. Results can be unioned to cover a combined corpus."""
    rule_values = F.create_map(
        *(part for rule in policy.rules for part in (F.lit(rule.name), rule.value()))
    )
    valid_signals = signals.filter(~policy.base_failed())
    per_rule = valid_signals.select(
        policy.group().alias("key"), F.explode(rule_values).alias("rule", "value")
    )
    return quantile_sketch.build_sketches(per_rule, ["key", "rule"], "value")


def fit_thresholds(
    sketches: DataFrame, policy: QualityPolicy = QualityPolicy()
) -> DataFrame:
    """Return a ``limits`` map from rule name to ``low`` and ``high`` thresholds for each group (``key``)."""
    scopes = F.array(
        *(F.slice("key", 1, depth) for depth in range(len(policy.groups) + 1))
    )
    scoped_sketches = materialize(sketches).withColumn("scope", F.explode(scopes))
    quartiles = quantile_sketch.quantiles(
        scoped_sketches, ["scope", "rule"], {"lower": 0.25, "upper": 0.75}
    )
    eligible_scopes = materialize(
        quartiles.filter(
            (F.col("size") >= policy.min_documents) | (F.size("scope") == 0)
        )
    )

    min_spreads = F.create_map(
        *(F.lit(part) for rule in policy.rules for part in (rule.name, rule.min_spread))
    )
    margin = policy.reach * F.greatest(
        F.col("upper") - F.col("lower"), min_spreads[F.col("rule")]
    )
    bounds = F.struct(
        (F.col("lower") - margin).alias("low"), (F.col("upper") + margin).alias("high")
    )
    candidates = (
        scoped_sketches.select("key", "rule", "scope")
        .distinct()
        .join(eligible_scopes, ["scope", "rule"])
    )
    thresholds = candidates.groupBy("key", "rule").agg(
        F.max_by(bounds, F.size("scope")).alias("fences")
    )
    bounds_by_rule = F.map_from_entries(F.collect_list(F.struct("rule", "fences")))
    return materialize(thresholds.groupBy("key").agg(bounds_by_rule.alias("limits")))


def apply_thresholds(
    signals: DataFrame, thresholds: DataFrame, policy: QualityPolicy = QualityPolicy()
) -> DataFrame:
    """Add ``base_failed``, ``kept`` and ``broken_rules`` (rule names). Groups without thresholds violate no rules."""
    temp_col = get_unique_column_name(signals, "limits")

    def flag_violation(rule: Rule) -> Column:
        bounds = F.col(temp_col)["limits"][rule.name]
        too_low = F.lit(rule.two_sided) & (rule.value() < bounds["low"])
        return F.when(too_low | (rule.value() > bounds["high"]), rule.name)

    violations = F.array_compact(F.array(*map(flag_violation, policy.rules)))
    result_columns = {
        "base_failed": policy.base_failed(),
        "kept": ~policy.base_failed() & (F.size(violations) == 0),
        "broken_rules": violations,
    }
    return (
        join_lookup(signals, policy.group(), thresholds, temp_col)
        .withColumns(result_columns)
        .drop(temp_col)
    )


def evaluate_quality(
    docs: DataFrame,
    policy: QualityPolicy = QualityPolicy(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's id, group columns, signals and quality result. Texts are scanned once and never shuffled.

    A null or blank text has no words and fails. A null language or source forms its own group. Ids may be null or
    duplicated; every row is counted and evaluated separately, and a value equal to a threshold passes.
    """
    projected = docs.select(id_column, *policy.groups, text_column)
    signals = materialize(add_quality_signals(projected, text_column).drop(text_column))
    return apply_thresholds(
        signals, fit_thresholds(sketch_signals(signals, policy), policy), policy
    )


def filter_by_quality(
    docs: DataFrame,
    thresholds: DataFrame,
    policy: QualityPolicy = QualityPolicy(),
    text_column: str = "text",
) -> DataFrame:
    """Return the rows that pass previously fitted thresholds, unchanged. Uses a single scan and supports streaming."""
    row_col = get_unique_column_name(docs, "row")
    packed = docs.select(F.struct("*").alias(row_col), *policy.groups, text_column)
    return (
        apply_thresholds(add_quality_signals(packed, text_column), thresholds, policy)
        .filter("kept")
        .select(f"{row_col}.*")
    )
