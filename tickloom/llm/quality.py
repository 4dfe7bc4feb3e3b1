"""Weakly supervised quality filtering using built-in Spark functions.

Each rule labels a document as good or bad, or abstains. No ground-truth labels are needed:
expectation-maximisation (EM) estimates each rule's accuracy from agreement between the rules across
the corpus (Dawid and Skene, 1979; Ratner et al., 2016). A document's score is its posterior
probability of being good, so a single failed rule does not automatically reject it.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.llm.columns import WHITESPACE_CHARS, WORD_PATTERN, let, null_to_empty
from tickloom.operators.once import with_columns_once
from tickloom.sources.scratch import materialize

BASE_FAILURE_CONDITION = "n_words < 50 OR 100 * n_repeat_words > 50 * n_words"

# The model is fitted on the corpus's distinct vote patterns, of which there are at most 3 ** rules.
MAX_RULES = 12

# Prior accuracy of each rule, and the weight of that prior as a pseudo-count of votes.
PRIOR_ACCURACY = 0.8
PRIOR_VOTES = 10


@dataclass(frozen=True)
class LabellingRule:
    """A rule defined by SQL predicates on `text_signals` columns. It abstains if neither matches."""

    name: str
    bad: str = "false"
    good: str = "false"

    def vote(self) -> Column:
        return F.expr(
            f"CASE WHEN {self.bad} THEN -1 WHEN {self.good} THEN 1 ELSE 0 END"
        )


RULES = (
    LabellingRule("symbols", bad="n_symbols > 0.1 * n_words"),
    LabellingRule("capitals", bad="n_capital_runs > 0.3 * n_words"),
    LabellingRule(
        "word_length", bad="word_chars < 3 * n_words OR word_chars > 10 * n_words"
    ),
    LabellingRule("repeated_lines", bad="n_dup_lines > 0.3 * n_lines"),
    LabellingRule("repeated_phrases", bad="n_repeat_words > 0.3 * n_words"),
    LabellingRule("vocabulary", bad="n_distinct_words < 0.6 * pow(n_words, 0.8)"),
    LabellingRule(
        "plain_words",
        bad="n_odd_words > 0.25 * n_words",
        good="n_odd_words < 0.1 * n_words",
    ),
    LabellingRule(
        "short_words",
        bad="n_short_words < 0.08 * n_words",
        good="n_short_words > 0.2 * n_words",
    ),
    LabellingRule(
        "sentences",
        bad="n_words > 100 * (n_sentences + 1)",
        good="n_sentences > n_symbols AND n_words BETWEEN 4 * n_sentences AND 40 * n_sentences",
    ),
)

# Signals computed by counting regex matches.
_SIGNAL_PATTERNS = {
    "n_symbols": r"[#*$%&|<>]",
    "n_capital_runs": r"\p{Lu}{2,}",
    "n_odd_words": rf"[^\p{{L}}\p{{N}}{WHITESPACE_CHARS}](?<![\p{{L}}\p{{M}}\p{{N}}].)(?![^{WHITESPACE_CHARS}])",
    "n_short_words": rf"[{WHITESPACE_CHARS}]\p{{L}}{{1,3}}+(?=[{WHITESPACE_CHARS}])",
    "n_sentences": rf"[.!?](?<![.!?].)(?![^{WHITESPACE_CHARS}])",
}


@dataclass(frozen=True)
class LabelModel:
    """The estimated fraction of good documents and each rule's accuracy, excluding abstentions."""

    good_share: float
    accuracies: tuple[float, ...]

    def probability(self, votes: Column) -> Column:
        """Return the posterior probability that a document is good, given its array of votes."""
        return _posterior(
            votes, F.lit(self.good_share), list(map(F.lit, self.accuracies))
        )


def score_quality(
    docs: DataFrame,
    rules: Sequence[LabellingRule] = RULES,
    min_probability: float = 0.5,
) -> DataFrame:
    """Return `text_signals` with `base_failed`, `kept`, `quality_probability` and rule `votes`.

    A document is kept if its probability is at least `min_probability`, unless it fails the base
    check: fewer than 50 words, or more than half of its words in repeated trigrams. Null and empty
    texts are therefore never kept. Every input row produces one output row and contributes to the
    fit, including duplicates and rows with a null `doc_id`. Other input columns are ignored.
    """
    if not 0 < len(rules) <= MAX_RULES:
        raise ValueError(f"pass from 1 to {MAX_RULES} rules")
    signals_df = materialize(text_signals(docs), "text-signals")
    votes_df = signals_df.withColumn("votes", F.array(*(rule.vote() for rule in rules)))
    probability = fit_label_model(votes_df, len(rules)).probability(F.col("votes"))
    return votes_df.select(
        *signals_df.columns,
        F.expr(BASE_FAILURE_CONDITION).alias("base_failed"),
        (~F.expr(BASE_FAILURE_CONDITION) & (probability >= min_probability)).alias(
            "kept"
        ),
        probability.alias("quality_probability"),
        "votes",
    )


def text_signals(docs: DataFrame) -> DataFrame:
    """Return `doc_id` and signal counts over each full `text` (all 0 for null), without a shuffle.

    `word_chars` counts code points in words. `n_dup_lines` counts non-blank lines that duplicate an
    earlier line. `n_repeat_words` counts words in any word trigram that occurs more than once.
    `n_odd_words` counts words that do not end in a letter or digit, optionally followed by one
    punctuation mark.
    """
    text = F.col("text")
    words = F.col("words")
    lines = F.col("lines")
    tokenized_df = with_columns_once(
        docs.select("doc_id", null_to_empty("text").alias("text")),
        words=F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0),
        lines=F.filter(
            F.split(text, "\n"), lambda line: F.btrim(line, F.lit(" \t\v\f\r")) != ""
        ),
    )
    match_counts = {
        name: F.regexp_count(text, F.lit(pattern))
        for name, pattern in _SIGNAL_PATTERNS.items()
    }
    counts = {
        "n_words": F.size(words),
        "word_chars": F.length(F.concat_ws("", words)),
        "n_symbols": match_counts.pop("n_symbols"),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_repeat_words": _count_repeated_trigram_words(words),
        "n_lines": F.size(lines),
        "n_distinct_words": F.size(F.array_distinct(words)),
        **match_counts,
    }
    return tokenized_df.select(
        "doc_id", *(count.cast("long").alias(name) for name, count in counts.items())
    )


def fit_label_model(
    votes_df: DataFrame,
    n_rules: int,
    tolerance: float = 1e-7,
    max_iterations: int = 200,
) -> LabelModel:
    """Fit the label model to the `votes` arrays of all rows.

    One aggregation reduces the corpus to a count per vote pattern, a sufficient statistic for the
    likelihood. The same query then runs the EM iterations on those counts, so only the fitted model
    is collected to the driver.
    """
    patterns = F.sort_array(F.collect_list(F.struct("votes", "count"))).alias(
        "patterns"
    )
    prior = _make_model_struct(
        F.lit(0.5), F.array_repeat(F.lit(PRIOR_ACCURACY), n_rules), F.lit(float("inf"))
    )

    def update_model(model: Column, _: Column) -> Column:
        updated_model = _em_step(F.col("patterns"), model, n_rules)
        return F.when(model.moved < tolerance, model).otherwise(updated_model)

    fitted_model = F.aggregate(
        F.array_repeat(F.lit(0), max_iterations), prior, update_model
    )
    (model,) = (
        votes_df.groupBy("votes")
        .count()
        .agg(patterns)
        .select(fitted_model.alias("model"))
        .first()
    )
    return LabelModel(model.good_share, tuple(model.accuracies))


def _em_step(patterns: Column, model: Column, n_rules: int) -> Column:
    """Compute each vote pattern's posterior (E-step), then re-estimate the model (M-step).

    Rules are assumed to be no worse than chance, which prevents label switching between classes.
    """
    accuracies = [model.accuracies[rule_idx] for rule_idx in range(n_rules)]

    def e_step(pattern: Column) -> Column:
        return pattern.withField(
            "good", _posterior(pattern.votes, model.good_share, accuracies)
        )

    def m_step(weighted_patterns: Column) -> Column:
        def weighted_sum(term: Callable[[Column], Column], prior: float) -> Column:
            return F.aggregate(
                weighted_patterns,
                F.lit(float(prior)),
                lambda acc, p: acc + p["count"] * term(p),
            )

        def estimate_accuracy(_: Column, rule_idx: Column) -> Column:
            def prob_correct(p: Column) -> Column:
                vote = p.votes[rule_idx]
                return F.when(vote > 0, p.good).when(vote < 0, 1 - p.good).otherwise(0)

            n_votes = weighted_sum(lambda p: F.abs(p.votes[rule_idx]), PRIOR_VOTES)
            return F.greatest(
                F.lit(0.5),
                weighted_sum(prob_correct, PRIOR_ACCURACY * PRIOR_VOTES) / n_votes,
            )

        def build_model(new_accuracies: Column) -> Column:
            deltas = F.zip_with(
                new_accuracies, model.accuracies, lambda new, old: F.abs(new - old)
            )
            good_share = weighted_sum(lambda p: p.good, 1) / weighted_sum(
                lambda _: F.lit(1), 2
            )
            return _make_model_struct(good_share, new_accuracies, F.array_max(deltas))

        return let(F.transform(model.accuracies, estimate_accuracy), build_model)

    return let(F.transform(patterns, e_step), m_step)


def _make_model_struct(
    good_share: Column, accuracies: Column, max_delta: Column
) -> Column:
    return F.struct(
        good_share.alias("good_share"),
        accuracies.alias("accuracies"),
        max_delta.alias("moved"),
    )


def _posterior(
    votes: Column, good_share: Column, accuracies: Sequence[Column]
) -> Column:
    log_likelihood_ratios = (
        votes[rule_idx] * _logit(accuracy)
        for rule_idx, accuracy in enumerate(accuracies)
    )
    return 1 / (1 + F.exp(-sum(log_likelihood_ratios, _logit(good_share))))


def _count_repeated_trigram_words(words: Column) -> Column:
    """Count words in repeated trigrams by sorting the trigrams and comparing adjacent ones."""
    n_trigrams = F.size(words) - 2

    def make_trigram(word: Column, start: Column) -> Column:
        trigram = F.concat_ws(" ", word, words[start + 1], words[start + 2])
        return F.struct(trigram.alias("phrase"), start.alias("start"))

    def count_covered_words(trigrams: Column) -> Column:
        duplicate_indices = F.filter(
            F.sequence(F.lit(1), n_trigrams - 1),
            lambda i: trigrams[i].phrase == trigrams[i - 1].phrase,
        )
        word_positions = F.transform(
            duplicate_indices,
            lambda i: F.array(
                *(trigrams[i - lag].start + k for lag in (0, 1) for k in range(3))
            ),
        )
        return F.size(F.array_distinct(F.flatten(word_positions)))

    trigrams = F.sort_array(F.transform(F.slice(words, 1, n_trigrams), make_trigram))
    return F.when(n_trigrams < 2, 0).otherwise(let(trigrams, count_covered_words))


def _logit(probability: Column) -> Column:
    return F.log(probability / (1 - probability))
