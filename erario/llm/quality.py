"""Score text quality with weak supervision, using only built-in Spark functions.

Each rule votes good or bad, or abstains. No labels are needed: expectation-maximisation learns
from the rules' agreement how each one behaves on good and on bad texts (Dawid and Skene, 1979).
A text's score is its posterior probability of being good, so a single unreliable rule cannot
reject it outright, as it would if every rule had to pass.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    col,
    concat_ws,
    exp,
    expr,
    flatten,
    get,
    greatest,
    length,
    lit,
    regexp_count,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from erario.llm.documents import WORD_PATTERN, text_or_empty, split_words
from erario.llm.staging import materialize

BAD, ABSTAIN, GOOD = VOTES = (-1, 0, 1)

# The model is fitted to the counts of distinct vote patterns, of which there are up to 3 ** rules.
MAX_RULES = 12
_INITIAL_ODDS = 3.0
_TOLERANCE = 1e-9

# The most common function words of English, French, German and Spanish.
_STOP_WORDS = (
    "the of and to in is that with for it "
    "le la les de des et un une est du "
    "der die das und ist zu den von mit nicht "
    "el los las y en que del con por se"
).split()


class Rule(NamedTuple):
    """A labelling rule defined by SQL predicates on the ``compute_text_signals`` columns.

    It votes bad if ``bad`` holds, otherwise good if ``good`` holds, and otherwise abstains.
    """

    name: str
    bad: str
    good: str = "false"


RULES = (
    Rule("length", bad="n_words < 50"),
    Rule("word_length", bad="word_chars NOT BETWEEN 3 * n_words AND 10 * n_words"),
    Rule("symbols", bad="n_symbols > 0.1 * n_words"),
    Rule("capitals", bad="n_capitals > 0.3 * word_chars"),
    Rule("exclamations", bad="n_exclamations > 0.1 * n_words"),
    Rule("repeated_lines", bad="n_dup_lines > 0.3 * n_lines"),
    Rule("repeated_phrases", bad="n_repeat_words > 0.3 * n_words"),
    Rule("vocabulary", bad="n_distinct_words < 4 * sqrt(n_words)"),
    Rule(
        "letters", bad="n_signs > 0.1 * word_chars", good="n_signs < 0.08 * word_chars"
    ),
    Rule(
        "stop_words",
        bad="n_stop_words < 0.05 * n_words",
        good="n_stop_words > 0.1 * n_words",
    ),
    Rule(
        "sentences",
        bad="n_sentences = 0",
        good="n_words / n_sentences BETWEEN 4 AND 50",
    ),
)


@dataclass(frozen=True)
class LabelModel:
    """The prior probability of a good text, and each rule's vote probabilities for each class."""

    prior: float
    on_good: Sequence[Mapping[int, float]]
    on_bad: Sequence[Mapping[int, float]]

    def accuracies(self) -> list[float]:
        """Return each rule's estimated accuracy, excluding abstentions."""
        result = []
        for good_probs, bad_probs in zip(self.on_good, self.on_bad):
            p_correct = (
                self.prior * good_probs[GOOD] + (1 - self.prior) * bad_probs[BAD]
            )
            p_incorrect = (
                self.prior * good_probs[BAD] + (1 - self.prior) * bad_probs[GOOD]
            )
            result.append(p_correct / (p_correct + p_incorrect))
        return result

    def posterior(self, votes: Sequence[int]) -> float:
        """Return the probability that a text is good, given its votes."""
        joint_good = self.prior * math.prod(
            probs[vote] for probs, vote in zip(self.on_good, votes)
        )
        joint_bad = (1 - self.prior) * math.prod(
            probs[vote] for probs, vote in zip(self.on_bad, votes)
        )
        return joint_good / (joint_good + joint_bad)

    def posterior_column(self, votes: Column) -> Column:
        """Compute ``posterior`` for an array column of votes."""
        log_odds = lit(math.log(self.prior / (1 - self.prior)))
        for rule_index, (good_probs, bad_probs) in enumerate(
            zip(self.on_good, self.on_bad)
        ):
            weights = lit(
                [math.log(good_probs[vote] / bad_probs[vote]) for vote in VOTES]
            )
            log_odds += weights[votes[rule_index] - BAD]
        return 1 / (1 + exp(-log_odds))


def score_quality(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> tuple[DataFrame, LabelModel]:
    """Fit a label model, and return the scored documents and the model.

    Each row has the ``compute_text_signals`` columns, ``votes`` and a ``quality`` from 0 to 1.

    Texts are read once and never shuffled or truncated. A null text is treated as empty, which the
    default rules vote against. IDs are only passed through, so they may be null or duplicated;
    duplicate rows each count towards the fit and get the same result. Other columns are ignored.
    Empty input returns an empty DataFrame and an uninformative model.
    """
    if not 0 < len(rules) <= MAX_RULES:
        raise ValueError(f"Give from 1 to {MAX_RULES} rules")
    vote_cols = [
        when(expr(rule.bad), BAD).when(expr(rule.good), GOOD).otherwise(ABSTAIN)
        for rule in rules
    ]
    votes_df = materialize(compute_text_signals(docs, id_col, text_col)).withColumn(
        "votes", array(*vote_cols)
    )
    pattern_counts = votes_df.groupBy("votes").count().collect()
    model = fit_label_model(
        {tuple(pattern): n for pattern, n in sorted(pattern_counts)}, len(rules)
    )
    return votes_df.withColumn("quality", model.posterior_column(col("votes"))), model


def compute_text_signals(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Return ``doc_id`` and the counts used by the rules. Words are split on ASCII whitespace.

    ``n_dup_lines`` counts non-blank lines that duplicate an earlier line. ``n_repeat_words`` counts
    words in trigrams that occur more than once in the text. ``n_signs`` counts the non-letter
    characters in words.
    """
    text = text_or_empty(docs[text_col])
    tokenized_df = docs.select(
        docs[id_col].alias("doc_id"),
        text.alias("text"),
        split_words(text).alias("words"),
        F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)).alias(
            "lines"
        ),
    )

    def count_matches(pattern: str) -> Column:
        return regexp_count("text", lit(pattern))

    counts = {
        "n_words": size("words"),
        "word_chars": length(array_join("words", "")),
        "n_symbols": count_matches("[#*$%&|<>]"),
        "n_dup_lines": size("lines") - size(array_distinct("lines")),
        "n_repeat_words": _count_repeated_words(col("trigrams")),
        "n_lines": size("lines"),
        "n_distinct_words": size(array_distinct("words")),
        "n_stop_words": size(F.filter("words", lambda word: word.isin(_STOP_WORDS))),
        "n_capitals": count_matches(r"\p{Lu}"),
        "n_signs": count_matches(r"[^\p{L}\s\p{M}]"),
        "n_exclamations": count_matches("!"),
        "n_sentences": count_matches(r"[.?!](?<=\p{L}.)(?!\S)"),
    }
    return tokenized_df.withColumn("trigrams", _sorted_trigrams(col("words"))).select(
        "doc_id", *(count.cast("long").alias(name) for name, count in counts.items())
    )


def fit_label_model(
    pattern_counts: Mapping[tuple[int, ...], int], n_rules: int
) -> LabelModel:
    """Fit a label model by expectation-maximisation, iterating until the posteriors converge.

    The initial posteriors treat each bad vote as evidence against a text, which determines which
    of the two latent classes is the good one.
    """
    posteriors = {
        votes: 1 / (1 + _INITIAL_ODDS ** (2 * votes.count(BAD) - 2))
        for votes in pattern_counts
    }
    while True:
        good_weights = {
            votes: count * posteriors[votes] for votes, count in pattern_counts.items()
        }
        bad_weights = {
            votes: count - good_weights[votes]
            for votes, count in pattern_counts.items()
        }
        prior = (sum(good_weights.values()) + 1) / (sum(pattern_counts.values()) + 2)
        model = LabelModel(
            prior,
            _estimate_vote_probabilities(good_weights, n_rules),
            _estimate_vote_probabilities(bad_weights, n_rules),
        )
        previous, posteriors = posteriors, {
            votes: model.posterior(votes) for votes in pattern_counts
        }
        if all(
            abs(posteriors[votes] - previous[votes]) <= _TOLERANCE
            for votes in pattern_counts
        ):
            return model


def _estimate_vote_probabilities(
    weights: Mapping[tuple[int, ...], float], n_rules: int
) -> list[dict[int, float]]:
    """Estimate each rule's vote probabilities with add-one (Laplace) smoothing."""
    counts = [dict.fromkeys(VOTES, 1.0) for _ in range(n_rules)]
    for votes, weight in weights.items():
        for rule_counts, vote in zip(counts, votes):
            rule_counts[vote] += weight
    return [
        {vote: rule_counts[vote] / sum(rule_counts.values()) for vote in VOTES}
        for rule_counts in counts
    ]


def _sorted_trigrams(words: Column) -> Column:
    """Return the word trigrams with their start offsets, sorted so that duplicates are adjacent."""

    def build_trigram(first_word: Column, start: Column) -> Column:
        trigram = concat_ws(" ", first_word, words[start + 1], words[start + 2])
        return struct(trigram.alias("words"), start.alias("start"))

    first_words = F.slice(words, 1, greatest(size(words) - 2, lit(0)))
    return sort_array(transform(first_words, build_trigram))


def _count_repeated_words(trigrams: Column) -> Column:
    def is_repeated(trigram: Column, index: Column) -> Column:
        prev_trigram = get(trigrams, index - 1)
        next_trigram = get(trigrams, index + 1)
        return (trigram["words"] == prev_trigram["words"]) | (
            trigram["words"] == next_trigram["words"]
        )

    starts = F.filter(trigrams, is_repeated)["start"]
    word_positions = flatten(
        transform(starts, lambda start: array(start, start + 1, start + 2))
    )
    return size(array_distinct(word_positions))
