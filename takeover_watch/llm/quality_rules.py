"""Quality rules whose reliability is learned from how they agree, without labels.

Every rule looks at one figure of a text and votes that the text is good or poor, or
abstains where the figure says little. Expectation-maximisation over all documents
estimates how often each rule votes "poor" on good and on poor texts. A text is kept
when its votes together make it more likely good than poor, so that one doubtful
figure does not reject it, as a list of limits that must all hold would.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from math import log

from pyspark.sql import Column, DataFrame, functions as F

from takeover_watch.llm.documents import let, whole_text
from takeover_watch.workspace import stored

#: Words of a window; a window found twice or more in a text counts as repeated.
WINDOW = 5
#: White space other than the plain space.
SPACES = "\t\n\x0b\x0c\r"
#: Letters, perhaps joined by an apostrophe or hyphen, with at most one mark before and after.
PLAIN_WORD = r"^[(\"'«¿¡]?[\p{L}\p{M}]++(?:['’-][\p{L}\p{M}]++)*+[.,;:?!)\"'»]?$"


@dataclass(frozen=True)
class Rule:
    """Votes "good" up to one value of ``figure``, "poor" above another, and abstains between them."""

    name: str
    figure: str
    good_to: float
    poor_above: float


#: Figures are expressions over the columns of ``text_figures``.
RULES = (
    Rule("symbols", "n_symbols / n_words", 0.02, 0.10),
    Rule("plain words", "1 - n_plain_words / n_words", 0.15, 0.40),
    Rule("capitals", "n_capitals / word_chars", 0.15, 0.40),
    Rule("calls", "n_calls / n_words", 0.05, 0.20),
    Rule("digits", "n_digits / word_chars", 0.05, 0.30),
    Rule("repeated words", "n_repeat_words / n_words", 0.02, 0.10),
    Rule("repeated lines", "n_dup_lines / n_lines", 0.05, 0.30),
    Rule("word length", "abs(word_chars / n_words - 6)", 3.0, 6.0),
    Rule("few words", "-n_words", -50, -20),
)


def _count(text: Column, characters: str) -> Column:
    """How many characters of a class (as in a regular expression) the text has."""
    return F.length(F.regexp_replace(text, f"[^{characters}]++", "")).cast("long")


def repeated_words(words: Column, window: int = WINDOW) -> Column:
    """Words lying in windows of ``window`` words that occur twice or more in the array.

    Windows are compared by a 64-bit hash. Only texts that repeat one are sorted, so
    time grows with the length of the text.
    """
    def covered(hashes: Column) -> Column:
        def count(ordered: Column) -> Column:
            again = F.filter(ordered, lambda w, i: (w["hash"] == F.get(ordered, i - 1)["hash"])
                             | (w["hash"] == F.get(ordered, i + 1)["hash"]))
            return let(F.sort_array(F.transform(again, lambda w: w["place"])), lambda places: F.aggregate(
                F.transform(places, lambda p, i: F.least(F.lit(window), F.get(places, i + 1) - p)),
                F.lit(0), lambda total, step: total + step))

        ordered = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("hash"), i.alias("place"))))
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), 0).otherwise(let(ordered, count))

    def windows(single: Column) -> Column:
        starts = F.sequence(F.lit(0), F.size(single) - window)
        return F.transform(starts, lambda i: F.xxhash64(*[F.get(single, i + k) for k in range(window)]))

    hashed = F.transform(words, lambda w: F.xxhash64(w))
    found = let(hashed, lambda single: let(windows(single), covered))
    return F.when(F.size(words) >= window, found).otherwise(0).cast("long")


def text_figures(docs: DataFrame) -> DataFrame:
    """doc_id and what the rules look at, counted over the whole text in the pass that reads it."""
    text = whole_text(docs)
    spaced = reduce(lambda t, space: F.replace(t, F.lit(space), F.lit(" ")), SPACES, text)
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(f"[^ {SPACES}]"))
    return (docs.select(
        docs["doc_id"].alias("doc_id"),
        F.struct(text.alias("text"), F.length(F.replace(spaced, F.lit(" "), F.lit(""))).cast("long").alias("word_chars"),
                 F.array_remove(F.split(spaced, " "), "").alias("words"), lines.alias("lines")).alias("t"))
        .select("doc_id", let(F.col("t"), lambda t: F.struct(
            F.size(t["words"]).cast("long").alias("n_words"),
            t["word_chars"].alias("word_chars"), _count(t["text"], "#*$%&|<>").alias("n_symbols"),
            (F.size(t["lines"]) - F.size(F.array_distinct(t["lines"]))).cast("long").alias("n_dup_lines"),
            repeated_words(t["words"]).alias("n_repeat_words"),
            F.size(t["lines"]).cast("long").alias("n_lines"),
            F.size(F.filter(t["words"], lambda w: w.rlike(PLAIN_WORD))).cast("long").alias("n_plain_words"),
            _count(t["text"], "A-ZÀ-ÖØ-Þ").alias("n_capitals"), _count(t["text"], "!").alias("n_calls"),
            _count(t["text"], "0-9").alias("n_digits"))).alias("f"))
        .select("doc_id", "f.*"))


def votes(rules: tuple[Rule, ...] = RULES) -> Column:
    """1 (good), -1 (poor) or 0 (abstains) of every rule, as an array; all abstain on a text without words."""
    def vote(rule: Rule) -> Column:
        figure = F.when(F.col("n_words") > 0, F.expr(rule.figure))
        return F.when(figure <= rule.good_to, 1).when(figure > rule.poor_above, -1).otherwise(0)

    return F.array(*[vote(r) for r in rules])


@dataclass
class Reliability:
    """Share of good texts, and how often each rule that votes says "poor" on good and on poor texts."""

    good: float
    poor_on_good: list[float]
    poor_on_poor: list[float]

    def probability(self, vote: Column) -> Column:
        """Probability that a text with these votes is good."""
        evidence = F.lit(log(self.good / (1 - self.good)))
        for k, (g, p) in enumerate(zip(self.poor_on_good, self.poor_on_poor)):
            v = F.get(vote, F.lit(k))
            evidence += F.when(v == 1, log((1 - g) / (1 - p))).when(v == -1, log(g / p)).otherwise(0.0)
        return 1 / (1 + F.exp(-evidence))


def learn_reliability(voted: DataFrame, rules: int, steps: int = 50, rest: float = 1e-4) -> Reliability:
    """Expectation-maximisation over every row's ``votes``.

    Rows with equal votes are counted together first: at most three votes to the power
    of the rules, whatever the size of the corpus. Each rule starts as mostly right and
    keeps ten made-up votes of that kind, so that a rule that hardly votes stays weak
    evidence. No rule may end up voting against its own meaning.
    """
    patterns = stored(voted.groupBy("votes").agg(F.count(F.lit(1)).alias("n")).coalesce(1), "rule-votes")
    model = Reliability(0.8, [0.1] * rules, [0.5] * rules)
    for _ in range(steps):
        good = F.col("n") * model.probability(F.col("votes"))
        poor = F.col("n") - good
        sums = [F.sum(good), F.sum(poor)]
        for k in range(rules):
            v = F.get("votes", F.lit(k))
            sums += [F.sum(F.when(v != 0, good).otherwise(0)), F.sum(F.when(v == -1, good).otherwise(0)),
                     F.sum(F.when(v != 0, poor).otherwise(0)), F.sum(F.when(v == -1, poor).otherwise(0))]
        found = patterns.agg(*[s.alias(f"s{i}") for i, s in enumerate(sums)]).first()
        if found[0] is None:  # no documents
            return model
        share = (found[0] + 8) / (found[0] + found[1] + 10)
        on_good = [(found[4 * k + 3] + 1) / (found[4 * k + 2] + 10) for k in range(rules)]
        on_poor = [max((found[4 * k + 5] + 5) / (found[4 * k + 4] + 10), g) for k, g in enumerate(on_good)]
        moved = max(abs(a - b) for a, b in zip([share, *on_good, *on_poor],
                                               [model.good, *model.poor_on_good, *model.poor_on_poor]))
        model = Reliability(share, on_good, on_poor)
        if moved < rest:
            break
    return model


def judge_quality(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """One row per document: doc_id, its counts, base_failed, kept, good_probability, votes.

    ``base_failed`` marks texts under 10 words and those with over a fifth of their words
    in repeated windows; they are never kept and teach nothing. The others are kept if they
    are more likely good than poor. Null and blank texts have no words and fail; a null doc_id and repeated
    rows give rows like any other; an empty table gives an empty result.
    """
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    figures = stored(text_figures(docs).withColumn("votes", votes(rules)), "text-figures")
    model = learn_reliability(figures.where(~failed), len(rules))
    good = model.probability(F.col("votes"))
    return figures.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                          failed.alias("base_failed"), (~failed & (good >= 0.5)).alias("kept"),
                          good.alias("good_probability"), "votes")
