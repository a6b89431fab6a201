"""Quality filtering by weak supervision, in built-in functions only.

Each rule votes that a document is good or bad, or abstains. No rule is a veto. Instead,
expectation-maximisation estimates how often each rule is right from how the rules agree, and a
document is judged by its posterior probability of being good (Ratner et al., "Data programming",
2016). The estimate needs only the number of documents with each pattern of votes.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bitwise_not,
    ceil,
    col,
    concat_ws,
    exp,
    expr,
    flatten,
    length,
    lit,
    log2,
    regexp_count,
    regexp_replace,
    replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from starmart.llm.documents import evaluate_once, text_or_empty, split_words
from starmart.operators.frames import unique_column_name
from starmart.storage.scratch import materialize


@dataclass(frozen=True)
class Rule:
    """SQL conditions on the signals. The rule abstains where neither is true; `bad` goes first."""

    bad: str = "false"
    good: str = "false"

    def vote(self) -> Column:
        """-1 for bad, 1 for good and 0 for no opinion."""
        return when(expr(self.bad), -1).when(expr(self.good), 1).otherwise(0)


RULES = {
    "symbols": Rule(bad="n_symbols > 0.1 * n_words"),
    "capitals": Rule(bad="n_capitals > 0.3 * n_letters"),
    "exclamations": Rule(bad="n_exclamations > 0.2 * n_words"),
    "repeated_phrases": Rule(bad="n_repeat_words > 0.35 * n_words"),
    "repeated_lines": Rule(bad="n_dup_lines > 0.3 * n_lines"),
    "letters": Rule(
        bad="n_letters < 0.8 * word_chars", good="n_letters > 0.92 * word_chars"
    ),
    "plain_words": Rule(
        bad="n_odd_words > 0.3 * n_words", good="n_odd_words < 0.1 * n_words"
    ),
    "sentences": Rule(
        bad="n_words > 150 * (n_sentences + 1)",
        good="n_words BETWEEN 3 * n_sentences + 1 AND 40 * n_sentences",
    ),
}

# At most 3 to this power patterns of votes exist, whatever the size of the corpus.
_MAX_RULES = 12
_WINDOW_WORDS = 3
# Before any votes are seen, a rule is taken to be right this often and a document to be good,
# with the weight of so many documents.
_BELIEF, _BELIEF_WEIGHT = 0.8, 10
# Rules are not quite independent, so their agreement must not make any of them infallible.
_ACCURACY_RANGE = 0.5, 0.99
_TOLERANCE = 1e-7


@dataclass(frozen=True)
class LabelModel:
    """The share of good documents, and how often each rule is right when it votes."""

    good_share: float
    accuracies: tuple[float, ...]

    def log_odds(self, votes: Sequence[int] | Sequence[Column]) -> float | Column:
        """The posterior log-odds that a document with these votes is good."""
        evidence = (
            vote * _logit(accuracy) for vote, accuracy in zip(votes, self.accuracies)
        )
        return _logit(self.good_share) + sum(evidence)


def with_quality_signals(docs: DataFrame) -> DataFrame:
    """Add the counts that the rules vote on. All are 0 for a null or empty text.

    `n_words`, `n_lines`   words, and lines that hold a word
    `word_chars`           code points in words, of which `n_letters` and `n_capitals` are parts
    `n_symbols`            any of the characters `#*$%&|<>`
    `n_exclamations`       exclamation marks
    `n_sentences`          full stops and question marks before a capital or the end of the text
    `n_odd_words`          words that end in punctuation, but for one mark after a letter or digit
    `n_dup_lines`          lines with a word that equal an earlier line
    `n_repeat_words`       words in a three-word window that occurs twice or more in the text
    """
    text = text_or_empty()
    words, ranked, lines, rest = (
        unique_column_name(docs, name) for name in ("words", "ranked", "lines", "rest")
    )
    prepared = docs.withColumns(
        {
            words: split_words(text),
            lines: F.filter(split(text, "\n"), lambda line: line.rlike(r"\S")),
            # Most of a text is lower-case letters and spaces; other characters are counted here.
            rest: regexp_replace(text, r"[\p{Ll} ]+", ""),
        }
    ).withColumn(ranked, _sorted_window_hashes(col(words)))

    def characters(of_class: str) -> Column:
        return length(regexp_replace(rest, f"[^{of_class}]+", ""))

    non_spaces = length(replace(text, lit(" ")))
    signals = {
        "n_words": size(words),
        "word_chars": non_spaces - characters(r"\x09-\x0D"),
        "n_symbols": characters("#*$%&|<>"),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
        "n_repeat_words": _repeated_words(col(words), col(ranked)),
        "n_lines": size(lines),
        "n_letters": non_spaces - length(rest) + characters(r"\p{L}\p{M}"),
        "n_capitals": characters(r"\p{Lu}"),
        "n_exclamations": characters("!"),
        "n_sentences": regexp_count(text, lit(r"[.?]\s*+(?:\p{Lu}|\z)")),
        "n_odd_words": regexp_count(
            text, lit(r"\p{Punct}(?!\S)(?<![\p{L}\p{M}\p{N}]\p{Punct})")
        ),
    }
    counts = {name: signal.cast("long") for name, signal in signals.items()}
    return prepared.withColumns(counts).drop(words, ranked, lines, rest)


def apply_quality_rules(
    signals: DataFrame,
    rules: Mapping[str, Rule] = RULES,
    min_probability: float = 0.5,
    min_words: int = 50,
    max_repeat_percent: int = 50,
) -> DataFrame:
    """Add `quality_probability`, `base_failed` and `kept` to the rows of `with_quality_signals`.

    A document that is too short or too repetitive, as every null or empty one is, has
    `base_failed` and is not kept whatever the votes say. Any other is kept from `min_probability`
    upwards. Where all rules abstain, the probability is the share of good documents. Repeated rows
    all count and are judged alike. The rows are stored once, so drop unwanted columns beforehand.
    """
    stored = materialize(signals, "quality-signals")
    model = fit_label_model(stored, rules)
    probability = 1 / (
        1 + exp(-model.log_odds([rule.vote() for rule in rules.values()]))
    )
    words = col("n_words")
    failed = (words < min_words) | (
        100 * col("n_repeat_words") > max_repeat_percent * words
    )
    return stored.withColumns(
        {
            "quality_probability": probability,
            "base_failed": failed,
            "kept": ~failed & (probability >= min_probability),
        }
    )


def fit_label_model(
    signals: DataFrame, rules: Mapping[str, Rule] = RULES
) -> LabelModel:
    """Estimate the rules' accuracies from their votes on all rows, without any labels."""
    if not 0 < len(rules) <= _MAX_RULES:
        raise ValueError(f"between 1 and {_MAX_RULES} rules are needed")
    counted = signals.groupBy(*(rule.vote() for rule in rules.values())).count()
    patterns = sorted((votes, count) for *votes, count in counted.collect())
    model = LabelModel(_BELIEF, (_BELIEF,) * len(rules))
    while True:
        before = model
        model = _run_em_step(model, patterns)
        pairs = zip(
            (before.good_share, *before.accuracies),
            (model.good_share, *model.accuracies),
        )
        if all(abs(old - new) < _TOLERANCE for old, new in pairs):
            return model


def _run_em_step(
    model: LabelModel, patterns: list[tuple[list[int], int]]
) -> LabelModel:
    """One step of expectation-maximisation."""
    expected = [
        (votes, count, count / (1 + math.exp(-model.log_odds(votes))))
        for votes, count in patterns
    ]

    def share(parts_and_wholes: list[tuple[float, int]]) -> float:
        parts, wholes = zip(
            (_BELIEF * _BELIEF_WEIGHT, _BELIEF_WEIGHT), *parts_and_wholes
        )
        return sum(parts) / sum(wholes)

    def accuracy(rule: int) -> float:
        lowest, highest = _ACCURACY_RANGE
        right = [
            (good if votes[rule] > 0 else count - good, count)
            for votes, count, good in expected
            if votes[rule]
        ]
        return min(max(share(right), lowest), highest)

    good_share = share([(good, count) for _, count, good in expected])
    return LabelModel(good_share, tuple(map(accuracy, range(len(model.accuracies)))))


def _logit(probability: float) -> float:
    return math.log(probability / (1 - probability))


def _position_mask(words: Column) -> Column:
    """Enough low bits to hold the position of any word."""
    return F.pow(2, ceil(log2(size(words) + 1))).cast("long") - 1


def _index_sequence(count: Column) -> Column:
    return when(count > 0, sequence(lit(0), count - 1)).otherwise(array())


def _window_at(words: Column, position: Column) -> list[Column]:
    return [
        words[position],
        *(words[position + shift] for shift in range(1, _WINDOW_WORDS)),
    ]


def _sorted_window_hashes(words: Column) -> Column:
    """Each window's hash with its position in the low bits, sorted. Numbers sort very fast."""

    def tagged(hash_mask: Column) -> Column:
        return transform(
            _index_sequence(size(words) - _WINDOW_WORDS + 1),
            lambda at: xxhash64(*_window_at(words, at)).bitwiseAND(hash_mask) + at,
        )

    return sort_array(evaluate_once(bitwise_not(_position_mask(words)), tagged))


def _adjacent_duplicate_indexes(
    ranked: Column, same: Callable[[Column, Column], Column]
) -> Column:
    """The indexes of those items of a sorted array that are the `same` as a neighbour."""
    pairs = F.filter(
        _index_sequence(size(ranked) - 1), lambda at: same(ranked[at], ranked[at + 1])
    )
    return array_distinct(flatten(transform(pairs, lambda at: array(at, at + 1))))


def _repeated_words(words: Column, by_hash: Column) -> Column:
    """Windows with equal hashes are only suspects; their words decide."""

    def suspects(mask: Column) -> Column:
        twins = _adjacent_duplicate_indexes(
            by_hash, lambda one, other: one.bitwiseOR(mask) >= other
        )
        return transform(twins, lambda at: by_hash[at].bitwiseAND(mask).cast("int"))

    def spelled(at: Column) -> Column:
        return struct(
            concat_ws(" ", *_window_at(words, at)).alias("words"), at.alias("at")
        )

    def covered(by_words: Column) -> Column:
        twins = _adjacent_duplicate_indexes(
            by_words, lambda one, other: one["words"] == other["words"]
        )
        starts = transform(twins, lambda at: by_words[at]["at"])
        spans = transform(starts, lambda at: sequence(at, at + _WINDOW_WORDS - 1))
        return size(array_distinct(flatten(spans)))

    return evaluate_once(
        sort_array(transform(evaluate_once(_position_mask(words), suspects), spelled)),
        covered,
    )
