"""Filter documents by weighted rule votes instead of requiring every rule to pass.

With a chain of hard filters, one false positive drops a good document. Here each rule votes for a
document, votes against it or abstains. A :class:`LabelModel` estimates each rule's accuracy from the whole
corpus, and a document is kept if it is likely to be good given all its votes. There are only two hard
filters: a minimum word count and a maximum percentage of repeated words.

Metrics and votes are computed per row with built-in functions. No text is shuffled.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lanewise.llm.expressions import WHITESPACE_CHARS, let, null_to_empty, safe_ratio
from lanewise.llm.label_model import LabelModel, vote
from lanewise.sources.folders import materialize

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
WINDOW_WORDS = 3
PRIOR_GOOD_RATE = 0.5

SYMBOLS = "[#*$%&|<>]"

# The most common function words in English, French, German and Spanish.
STOP_WORDS = """
    the of and to in is that it for was with
    le la les de des du et un une est dans
    der die das und den von zu mit ist nicht ein
    el los las que y en del se por con para
""".split()


def compute_text_metrics(text: Column) -> Column:
    """Return a struct of the text metrics used by the quality rules. Null is treated as empty text.

    ``word_chars`` counts code points in words. ``n_dup_lines`` counts non-blank lines that duplicate an
    earlier line. ``n_repeat_words`` counts words inside a three-word window that occurs more than once.
    """

    def build_metrics(text: Column, words: Column, lines: Column) -> Column:
        def count_chars(pattern: str) -> Column:
            return F.length(
                F.array_join(F.regexp_extract_all(text, F.lit(f"{pattern}++"), 0), "")
            )

        def count_lines(condition: Callable[[Column], Column]) -> Column:
            return F.size(
                F.filter(lines, lambda line: condition(F.btrim(line, F.lit(" \t\r"))))
            )

        metrics = {
            "n_words": F.size(words),
            "word_chars": F.length(F.array_join(words, "")),
            "n_symbols": count_chars(SYMBOLS),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
            "n_distinct_words": F.size(F.array_distinct(words)),
            "n_stop_words": F.size(F.filter(words, lambda word: word.isin(STOP_WORDS))),
            "n_capitals": count_chars(r"\p{Lu}"),
            "n_non_letters": count_chars(rf"[^\p{{L}}{WHITESPACE_CHARS}\p{{M}}]"),
            "n_lines": F.size(lines),
            "n_sentence_lines": count_lines(
                lambda line: F.right(line, F.lit(1)).isin(*'.!?"”。')
            ),
            "n_bullet_lines": count_lines(
                lambda line: F.left(line, F.lit(1)).isin(*"-*•")
            ),
            "n_teaser_lines": count_lines(
                lambda line: line.endswith("...") | line.endswith("…")
            ),
        }
        return F.struct(
            *(value.cast("long").alias(name) for name, value in metrics.items())
        )

    def tokenize_and_measure(text: Column) -> Column:
        words = F.regexp_extract_all(text, F.lit(f"[^{WHITESPACE_CHARS}]++"), 0)
        lines = F.filter(
            F.split(text, "\n"), lambda line: F.btrim(line, F.lit(" \t\v\f\r")) != ""
        )
        return let(
            words,
            lambda words: let(lines, lambda lines: build_metrics(text, words, lines)),
        )

    return let(null_to_empty(text), tokenize_and_measure)


def rule_votes(metrics: Column) -> dict[str, Column]:
    """Return each rule's vote on a :func:`compute_text_metrics` struct. Rules for rare defects never vote in favor."""
    n_words = metrics.n_words
    n_chars = metrics.word_chars
    n_lines = metrics.n_lines
    stop_word_ratio = safe_ratio(metrics.n_stop_words, n_words)
    non_letter_ratio = safe_ratio(metrics.n_non_letters, n_words)
    mean_word_length = safe_ratio(n_chars, n_words)
    repeat_ratio = safe_ratio(metrics.n_repeat_words, n_words)
    # Vocabulary size grows roughly with the square root of the word count.
    lexical_diversity = safe_ratio(metrics.n_distinct_words, F.sqrt(n_words))
    return {
        "function_words": vote(yes=stop_word_ratio >= 0.06, no=stop_word_ratio < 0.02),
        "letters": vote(yes=non_letter_ratio <= 0.35, no=non_letter_ratio > 0.45),
        "symbols": vote(no=safe_ratio(metrics.n_symbols, n_words) > 0.1),
        "capitals": vote(no=safe_ratio(metrics.n_capitals, n_chars) > 0.3),
        "word_length": vote(no=~mean_word_length.between(3, 10)),
        "repeated_phrases": vote(no=repeat_ratio > 0.3),
        "repeated_lines": vote(no=safe_ratio(metrics.n_dup_lines, n_lines) > 0.3),
        "vocabulary": vote(no=lexical_diversity < 3),
        "sentences": vote(no=safe_ratio(metrics.n_sentence_lines, n_lines) < 0.2),
        "bullets": vote(no=safe_ratio(metrics.n_bullet_lines, n_lines) > 0.9),
        "teasers": vote(no=safe_ratio(metrics.n_teaser_lines, n_lines) > 0.3),
    }


@dataclass(frozen=True)
class QualityRules:
    """Quality rules with accuracies estimated from a corpus."""

    model: LabelModel
    min_probability: float = 0.5

    @classmethod
    def fit(cls, metrics_df: DataFrame, min_probability: float = 0.5) -> QualityRules:
        """Fit on all rows of a DataFrame whose ``counts`` column holds a :func:`compute_text_metrics` struct.

        Mostly repetitive texts are known negatives. Short texts are not: they are unusable, but not necessarily bad.
        """
        votes = rule_votes(F.col("counts"))
        known_label = vote(no=_is_too_repetitive(F.col("counts")))
        patterns = (
            metrics_df.groupBy(
                F.array(*votes.values()).alias("votes"), known_label.alias("known")
            )
            .count()
            .collect()
        )
        return cls(
            LabelModel.fit(list(votes), patterns, PRIOR_GOOD_RATE), min_probability
        )

    def verdict(self, metrics: Column) -> Column:
        """Return a struct of ``base_failed``, ``kept``, ``probability`` and ``objections`` (names of rules voting no)."""
        votes = rule_votes(metrics)
        base_failed = (metrics.n_words < MIN_WORDS) | _is_too_repetitive(metrics)
        probability = self.model.probability(F.array(*votes.values()))
        return F.struct(
            base_failed.alias("base_failed"),
            (~base_failed & (probability >= self.min_probability)).alias("kept"),
            probability.alias("probability"),
            F.concat_ws(
                ",", *(F.when(rule_vote < 0, name) for name, rule_vote in votes.items())
            ).alias("objections"),
        )

    def filter(self, docs: DataFrame) -> DataFrame:
        """Return the documents that pass, with all their columns. The input can differ from the training corpus."""
        return docs.where(
            let(
                compute_text_metrics(F.col("text")),
                lambda metrics: self.verdict(metrics).kept,
            )
        )


def assess_quality(
    docs: DataFrame, min_probability: float = 0.5
) -> tuple[DataFrame, QualityRules]:
    """Return each row's ``doc_id``, text metrics and :meth:`QualityRules.verdict`, along with the fitted rules.

    Null or empty text has no words and therefore fails. Texts are never truncated. Each row is
    evaluated on its own text, even if its id is null or duplicated. Other columns are ignored, and empty
    input produces an empty result.
    """
    metrics_df = materialize(
        docs.select("doc_id", compute_text_metrics(F.col("text")).alias("counts"))
    )
    rules = QualityRules.fit(metrics_df, min_probability)
    scored_df = metrics_df.withColumn("verdict", rules.verdict(F.col("counts")))
    return scored_df.select("doc_id", "counts.*", "verdict.*"), rules


def _is_too_repetitive(metrics: Column) -> Column:
    return 100 * metrics.n_repeat_words > MAX_REPEATED_PERCENT * metrics.n_words


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by at least one repeated window.

    Sorting makes equal windows adjacent. Integers sort much faster than strings, so windows are first sorted
    by hash, with their position packed into the low 32 bits. Only windows that share a hash are compared in full.
    """

    def get_window(position: Column) -> list[Column]:
        return [words[position + offset] for offset in range(WINDOW_WORDS)]

    def resolve_phrase(entry: Column) -> Column:
        position = entry.bitwiseAND(2**32 - 1).cast("int")
        return F.struct(
            F.concat_ws(" ", *get_window(position)).alias("phrase"),
            position.alias("at"),
        )

    positions = F.sequence(F.lit(0), F.size(words) - WINDOW_WORDS)
    hashed = F.transform(
        positions,
        lambda pos: F.shiftleft(F.hash(*get_window(pos)).cast("long"), 32).bitwiseOR(
            pos
        ),
    )
    candidates = _filter_duplicate_entries(
        hashed, lambda entry: F.shiftright(entry, 32)
    )
    repeated = _filter_duplicate_entries(
        F.transform(candidates, resolve_phrase), lambda entry: entry.phrase
    )
    covered = F.flatten(
        F.transform(
            repeated,
            lambda entry: F.array(*(entry.at + n for n in range(WINDOW_WORDS))),
        )
    )
    return F.when(
        F.size(words) > WINDOW_WORDS, F.size(F.array_distinct(covered))
    ).otherwise(0)


def _filter_duplicate_entries(
    entries: Column, key: Callable[[Column], Column]
) -> Column:
    """Return the entries whose key occurs more than once. The key must be the entries' primary sort key."""

    def filter_adjacent_duplicates(ordered: Column) -> Column:
        return F.filter(
            ordered,
            lambda entry, i: key(entry).isin(
                *(key(F.get(ordered, i + n)) for n in (-1, 1))
            ),
        )

    return let(F.sort_array(entries), filter_adjacent_duplicates)
