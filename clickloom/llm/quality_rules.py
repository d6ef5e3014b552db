"""Document quality assessment by weak supervision: rules vote or abstain, and a label model weights their votes.

A single failed rule does not reject a document that the more reliable rules accept. Everything runs as Spark SQL
functions, in one pass over the texts and without shuffling them.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickloom.llm.documents import select_with_key
from clickloom.llm.expressions import BLANKS, indices, let, or_empty, split_words
from clickloom.llm.label_model import ABSTAIN, BAD, GOOD, LabelModel, fit_label_model
from clickloom.scratch import materialize

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50

_WINDOW_WORDS = 3
_POSITION_BITS = 32


@dataclass(frozen=True)
class Rule:
    """A labeling function with two SQL predicates on the :func:`text_metrics` columns. Abstains if neither is true."""

    name: str
    bad: str = "false"
    good: str = "false"

    def vote(self) -> Column:
        """Return 1 for good quality, -1 for bad, or 0 to abstain. Always abstains on a text with no words."""
        abstain_if_empty = F.when(F.col("n_words") == 0, ABSTAIN)
        return (
            abstain_if_empty.when(F.expr(self.bad), BAD)
            .when(F.expr(self.good), GOOD)
            .otherwise(ABSTAIN)
        )


# Rules that detect a specific defect never vote GOOD, because the absence of that defect does not imply quality.
PROSE_RULES = (
    Rule(
        "punctuation",
        bad="n_non_letters > 0.5 * n_words",
        good="n_non_letters <= 0.35 * n_words",
    ),
    Rule(
        "sentences",
        bad="n_sentences <= 0.5 * n_stops",
        good="n_sentences >= 0.75 * n_stops",
    ),
    Rule(
        "repeated_phrases",
        bad="n_repeat_words > 0.3 * n_words",
        good="n_repeat_words <= 0.1 * n_words",
    ),
    Rule("repeated_lines", bad="n_dup_lines > 0.3 * n_lines"),
    Rule("symbols", bad="n_symbols > 0.1 * n_words"),
    Rule("capitals", bad="n_capitals > 0.3 * word_chars"),
    Rule("word_length", bad="word_chars NOT BETWEEN 3 * n_words AND 10 * n_words"),
)


@dataclass(frozen=True)
class QualityResult:
    """The per-row ``verdicts`` and the label ``model`` used to weight the votes."""

    verdicts: DataFrame
    model: LabelModel


def assess_quality(
    documents: DataFrame,
    rules: Sequence[Rule] = PROSE_RULES,
    min_probability: float = 0.5,
) -> QualityResult:
    """Return each row's key, :func:`text_metrics`, ``votes``, ``p_good``, ``base_failed`` and ``kept``.

    ``p_good`` is the posterior probability of good quality, with rule accuracies estimated from all rows. A text fails
    the base filter if it has fewer than 50 words or more than half of them are in repeated phrases. It is kept if it
    passes the base filter and ``p_good`` is at least ``min_probability``. A null text is treated as empty: all metrics
    are 0 and it fails the base filter. Duplicate rows and rows with a null id are scored like any other, and extra
    columns are ignored. Texts are never truncated. Empty input returns no verdicts and the initial model.
    """
    metrics = select_with_key(documents, F.inline(F.array(text_metrics("text"))))
    with_votes = materialize(metrics, "measures").withColumn(
        "votes", F.array(*(rule.vote() for rule in rules))
    )
    model = fit_label_model(with_votes, len(rules))
    word_count = F.col("n_words")
    base_failed = (word_count < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * word_count
    )
    scored = with_votes.withColumns(
        {"p_good": model.posterior(F.col("votes")), "base_failed": base_failed}
    )
    return QualityResult(
        scored.withColumn("kept", ~base_failed & (F.col("p_good") >= min_probability)),
        model,
    )


def text_metrics(text: Column | str) -> Column:
    """Return a struct of counts over the full text, with words split on ASCII whitespace.

    ``n_words``, ``word_chars``        words, and the code points in them
    ``n_symbols``, ``n_stops``         characters in ``#*$%&|<>``, and in ``.!?``
    ``n_sentences``                    periods and question marks with no other mark before the next uppercase letter
    ``n_capitals``, ``n_non_letters``  uppercase letters, and non-letter characters in words
    ``n_lines``, ``n_dup_lines``       non-blank lines, and those that duplicate an earlier line
    ``n_repeat_words``                 words covered by repeated word trigrams, including the first occurrence
    """

    def compute_metrics(parts: Column) -> Column:
        words = parts["words"]
        lines = parts["lines"]
        marks = parts["marks"]
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.array_join(words, "")),
            "n_symbols": _count_characters(marks, "#*$%&|<>"),
            "n_stops": _count_characters(marks, ".!?"),
            "n_sentences": F.regexp_count(marks, F.lit(r"[.?](?!\P{L})")),
            "n_capitals": _count_characters(marks, r"\p{L}"),
            "n_non_letters": _count_characters(marks, r"\P{L}"),
            "n_lines": F.size(lines),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": let(_repeated_windows(words), _count_covered_words),
        }
        return F.struct(
            *(count.cast("long").alias(name) for name, count in counts.items())
        )

    text = or_empty(text)
    parts = F.struct(
        split_words(text).alias("words"),
        F.filter(F.split(text, "\n"), lambda line: line.rlike(f"[^{BLANKS}]")).alias(
            "lines"
        ),
        # Removing whitespace and lowercase or caseless letters leaves a short string, so character counts are cheap.
        F.regexp_replace(
            text, rf"[a-z{BLANKS}\p{{Ll}}\p{{Lo}}\p{{Lm}}\p{{M}}]+", ""
        ).alias("marks"),
    )
    return let(parts, compute_metrics)


def _count_characters(text: Column, character_class: str) -> Column:
    return F.length(F.regexp_replace(text, f"[^{character_class}]+", ""))


def _repeated_windows(words: Column) -> Column:
    """Return the start positions of the word windows that occur more than once, in ascending order.

    Sorting integers is much cheaper than sorting strings, so candidates are first found by their truncated hashes.
    """

    def pack_hash_and_start(start: Column) -> Column:
        window_hash = F.xxhash64(
            *(words[start + offset] for offset in range(_WINDOW_WORDS))
        )
        return F.shiftleft(window_hash, _POSITION_BITS).bitwiseOR(start)

    def resolve_window(packed: Column) -> Column:
        start = packed.bitwiseAND(2**_POSITION_BITS - 1).cast("int")
        window = F.concat_ws(
            " ", *(words[start + offset] for offset in range(_WINDOW_WORDS))
        )
        return F.struct(window.alias("window"), start.alias("start"))

    starts = indices(F.size(words) - _WINDOW_WORDS + 1)
    candidates = _filter_duplicate_keys(
        F.transform(starts, pack_hash_and_start),
        lambda x: F.shiftright(x, _POSITION_BITS),
    )
    return F.sort_array(
        _filter_duplicate_keys(
            F.transform(candidates, resolve_window), lambda x: x["window"]
        )["start"]
    )


def _filter_duplicate_keys(values: Column, key: Callable[[Column], Column]) -> Column:
    """Return the values whose key occurs more than once. The key must be a prefix of the values' sort order."""

    def keep_duplicates(sorted_values: Column) -> Column:
        def is_duplicate(value: Column, i: Column) -> Column:
            return (key(value) == key(F.get(sorted_values, i - 1))) | (
                key(value) == key(F.get(sorted_values, i + 1))
            )

        return F.filter(sorted_values, is_duplicate)

    return let(F.sort_array(values), keep_duplicates)


def _count_covered_words(starts: Column) -> Column:
    """Count the words covered by the windows at ``starts``, which must be in ascending order."""
    gaps = F.transform(starts, lambda start, i: F.get(starts, i + 1) - start)
    return F.aggregate(
        gaps, F.lit(0), lambda acc, gap: acc + F.least(gap, F.lit(_WINDOW_WORDS))
    )
