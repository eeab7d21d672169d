"""Detect and redact personal data (PII) without labelled examples.

High-recall patterns generate candidate spans. Labelers then vote on each span using regular expressions,
checksums, gazetteers and the preceding context words. For each kind of PII, expectation-maximisation over
all spans in the corpus estimates each labeler's accuracy and trains a classifier on the votes and the
span's shape features. Well-formed email addresses, IPv4 addresses, card numbers and international phone
numbers are always reported, and also serve as known positives.

Both passes use built-in functions on one row at a time, and neither shuffles any text.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lanewise.llm.expressions import let, null_to_empty, prefix_sums
from lanewise.llm.label_model import LabelModel, binary_vote, vote
from lanewise.llm.personal_kinds import (
    FINDERS,
    NON_PII_CUES,
    KINDS,
    PatternRecognizer,
    regex_alternation,
)

LABELERS = ["check", "layout", "known_opening", "known_closing", "cue", "harmless_cue"]
FEATURES = ["is_long", "has_separators", "is_quoted", "is_assigned", "is_inside_word"]

# The patterns produce many false positives, so a span is assumed not to be PII unless the votes say otherwise.
PRIOR_PII_RATE = 0.3

# A context cue must end within this many characters before the span, with at most two words in between.
CONTEXT_CHARACTERS = 40


@dataclass(frozen=True)
class SpanClassifier:
    """Classifies candidate spans using one label model per kind of PII."""

    models: dict[str, LabelModel]
    min_probability: float = 0.5

    @classmethod
    def fit(cls, docs: DataFrame, min_probability: float = 0.5) -> SpanClassifier:
        """Fit on all candidate spans in the ``text`` column. With no spans, labelers are weighted equally."""
        spans = docs.select(F.inline_outer(find_candidate_spans(F.col("text"))))
        patterns = (
            spans.groupBy("kind", "votes", "features", F.expr("int(is_base) AS known"))
            .count()
            .collect()
        )
        models = {
            kind: LabelModel.fit(
                LABELERS,
                [row for row in patterns if row.kind == kind_index],
                PRIOR_PII_RATE,
                len(FEATURES),
            )
            for kind_index, kind in enumerate(KINDS)
        }
        return cls(models, min_probability)

    def spans(self, text: Column) -> Column:
        """Return an array of detected PII spans, sorted by kind and then by start.

        Each span has ``kind``, ``start``, ``stop``, ``is_base`` and ``probability``. Offsets are zero-based
        code points, and ``stop`` is exclusive. Spans from different recognizers may overlap. A span with no
        positive vote is never reported.
        """

        def score_span(span: Column) -> Column:
            kind_probabilities = [
                F.when(
                    span.kind == kind_index,
                    self.models[kind].probability(span.votes, span.features),
                )
                for kind_index, kind in enumerate(KINDS)
            ]
            probability = F.when(span.is_base, 1.0).otherwise(
                F.coalesce(*kind_probabilities)
            )
            fields = [span[name].alias(name) for name in ("start", "stop", "is_base")]
            return F.struct(
                F.lit(KINDS)[span.kind].alias("kind"),
                *fields,
                probability.alias("probability"),
            )

        candidates = F.filter(
            find_candidate_spans(text), lambda span: F.array_contains(span.votes, 1)
        )
        scored_spans = F.transform(F.sort_array(candidates), score_span)
        return F.filter(
            scored_spans, lambda span: span.probability >= self.min_probability
        )

    def find(self, docs: DataFrame) -> DataFrame:
        """Add a ``spans`` column containing the :meth:`spans` detected in each row's full ``text``.

        Null or empty text has no spans. Rows are processed independently, regardless of id, so duplicates
        get the same spans. Empty input gives empty output.
        """
        return docs.withColumn("spans", self.spans(F.col("text")))

    def redact(self, docs: DataFrame) -> DataFrame:
        """Replace each span that :meth:`find` detects in ``text`` with a placeholder such as ``[EMAIL]``.

        Overlapping spans are merged and use the first span's placeholder. Text without spans, including
        null, is left unchanged.
        """
        text = F.col("text")
        return docs.withColumn(
            "text",
            let(
                self.spans(text),
                lambda spans: F.when(
                    F.size(spans) > 0, _redact_spans(text, spans)
                ).otherwise(text),
            ),
        )


def find_candidate_spans(text: Column) -> Column:
    """Return the matches of all recognizers, each with its kind index, offsets, votes and features."""

    def run_recognizers(text: Column) -> Column:
        span_arrays = []
        for prefilter in dict.fromkeys(recognizer.needs for recognizer in FINDERS):
            spans = F.concat(
                *(
                    _find_matches(text, recognizer)
                    for recognizer in FINDERS
                    if recognizer.needs == prefilter
                )
            )
            span_arrays.append(
                F.when(text.rlike(prefilter), spans) if prefilter else spans
            )
        return F.flatten(F.array_compact(F.array(*span_arrays)))

    return let(null_to_empty(text), run_recognizers)


def _find_matches(text: Column, recognizer: PatternRecognizer) -> Column:
    """Return a candidate span for each match of the recognizer's pattern.

    No built-in function returns all match offsets, so they are derived from the lengths of matches and gaps.
    """

    def locate_matches(matches: Column, gaps: Column) -> Column:
        def build_span(stops: Column, value: Column, i: Column) -> Column:
            before = F.right(gaps[i], F.lit(CONTEXT_CHARACTERS))
            after = F.left(gaps[i + 1], F.lit(1))
            return _build_candidate_span(recognizer, value, before, after, stops[i])

        stops = prefix_sums(
            F.transform(matches, lambda value, i: F.length(gaps[i]) + F.length(value))
        )
        return let(
            stops,
            lambda stops: F.transform(
                matches, lambda value, i: build_span(stops, value, i)
            ),
        )

    def build_spans_if_matched(matches: Column) -> Column:
        spans = let(
            F.split(text, recognizer.pattern),
            lambda gaps: locate_matches(matches, gaps),
        )
        return F.when(F.size(matches) > 0, spans).otherwise(F.array())

    return let(
        F.regexp_extract_all(text, F.lit(recognizer.pattern), 0), build_spans_if_matched
    )


def _build_candidate_span(
    recognizer: PatternRecognizer,
    value: Column,
    before: Column,
    after: Column,
    stop: Column,
) -> Column:
    def is_preceded_by(cues: str) -> Column:
        return before.rlike(
            rf"(?iu)(?<!\p{{L}}){regex_alternation(cues)}(?:\P{{L}}++\p{{L}}++){{0,2}}\P{{L}}*+\z"
        )

    votes = {
        "check": binary_vote(recognizer.check(value)) if recognizer.check else vote(),
        "layout": (
            vote(yes=value.rlike(recognizer.layout)) if recognizer.layout else vote()
        ),
        "known_opening": (
            binary_vote(value.rlike(f"^{recognizer.opens}"))
            if recognizer.opens
            else vote()
        ),
        "known_closing": (
            binary_vote(value.rlike(f"{recognizer.closes}$"))
            if recognizer.closes
            else vote()
        ),
        "cue": binary_vote(is_preceded_by(recognizer.cues)),
        "harmless_cue": vote(no=is_preceded_by(NON_PII_CUES)),
    }
    features = {
        "is_long": F.length(value) > 20,
        "has_separators": value.rlike("[ ./-]"),
        "is_quoted": after.isin('"', "'", ">"),
        "is_assigned": before.rlike(r"""[:=] ?["']?\z"""),
        "is_inside_word": before.rlike(r"[\p{L}/]\z") | after.rlike(r"[\p{L}/]"),
    }
    return F.struct(
        F.lit(KINDS.index(recognizer.kind)).alias("kind"),
        (stop - F.length(value)).alias("start"),
        stop.alias("stop"),
        (recognizer.check(value) if recognizer.base else F.lit(False)).alias("is_base"),
        F.array(*(votes[name] for name in LABELERS)).alias("votes"),
        F.array(*(features[name] for name in FEATURES))
        .cast("array<int>")
        .alias("features"),
    )


def _redact_spans(text: Column, spans: Column) -> Column:
    """Replace spans with placeholders, merging any that overlap.

    Starts and stops are sorted independently. The text between a stop and the next span's start is
    preserved only if that start is at or after the stop.
    """

    def build_redacted_text(
        characters: Column, replacements: Column, stops: Column
    ) -> Column:
        def slice_text(start: Column, stop: Column) -> Column:
            return F.array_join(F.slice(characters, start + 1, stop - start), "")

        def build_segment(replacement: Column, i: Column) -> Column:
            return F.when(
                replacement.start >= stops[i],
                F.concat(slice_text(stops[i], replacement.start), replacement.mark),
            )

        return F.concat(
            F.array_join(F.transform(replacements, build_segment), ""),
            slice_text(F.array_max(stops), F.size(characters)),
        )

    def build_replacement(span: Column) -> Column:
        return F.struct(
            span.start.alias("start"),
            F.format_string("[%s]", F.upper(span.kind)).alias("mark"),
        )

    # Use a character array because it supports constant-time indexing, unlike a UTF-8 string.
    parts = F.struct(
        F.split(text, "").alias("characters"),
        F.sort_array(F.transform(spans, build_replacement)).alias("openings"),
        F.sort_array(F.array_append(spans.stop, 0)).alias("stops"),
    )
    return let(
        parts,
        lambda parts: build_redacted_text(
            parts.characters, parts.openings, parts.stops
        ),
    )
