"""Document quality by weak supervision.

Rules look at simple measures of a text and vote good or bad, or abstain.  No rule
decides alone: expectation-maximisation over the votes of all documents estimates how
often each rule is right, and a document stays if its posterior probability of being
good reaches a threshold.  Only the number of documents with each vote pattern leaves
the cluster, at most ``2 ** len(RULES)`` rows whatever the number of documents.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docweave.llm.words import Words, mix, slices

MEASURES = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words", "n_distinct_words",
            "n_sentence_ends", "n_letters", "n_capitals")
WINDOW = 5  # words in a row that count as repeated text


def _marks(characters: str) -> np.ndarray:
    table = np.zeros(256, np.int32)
    table[list(characters.encode())] = 1
    return table


_SYMBOLS, _ENDS = _marks("#*$%&|<>"), _marks(".!?")
_CAPITALS = _marks("ABCDEFGHIJKLMNOPQRSTUVWXYZ")
_LETTERS = _CAPITALS + _marks("abcdefghijklmnopqrstuvwxyz")
_LETTERS[0xC3:] = 1  # first bytes of characters from U+00C0 on: counted as letters
_WORD_CHARS = np.array([b != 0x20 and not 0x09 <= b <= 0x0D and b & 0xC0 != 0x80 for b in range(256)], np.int32)


def _distinct(keys: np.ndarray, owner: np.ndarray, n: int) -> np.ndarray:
    """Number of different keys of each of ``n`` owners."""
    _, first = np.unique(mix(keys + mix(owner.astype(np.uint64) + np.uint64(1))), return_index=True)
    return np.bincount(owner[first], minlength=n)


def _measure_slice(words: Words, n: int) -> list[np.ndarray]:
    data, bounds = words.data, words.bounds

    def total(flags: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate(([0], np.cumsum(flags)))[bounds])

    text_of_word = np.repeat(np.arange(n), words.counts)
    hashes = words.hashes()

    breaks = np.flatnonzero(data == 0x0A)
    line_starts = np.unique(np.concatenate((bounds[:-1], breaks + 1)))
    line_ends = np.append(line_starts[1:], len(data))
    # A line's end leaves out its line feed, but not the last byte of a text without one.
    closed = np.zeros(len(data) + 1, bool)
    closed[breaks + 1] = True
    line_ends = line_ends - closed[line_ends]
    line_ends = np.maximum(line_ends, line_starts)
    filled = np.searchsorted(words.starts, line_ends) > np.searchsorted(words.starts, line_starts)
    line_starts, line_ends = line_starts[filled], line_ends[filled]
    text_of_line = np.searchsorted(bounds, line_starts, side="right") - 1
    n_lines = np.bincount(text_of_line, minlength=n)
    different = _distinct(words.spans_hash(line_starts, line_ends), text_of_line, n)

    runs, first = words.windows(hashes, WINDOW)
    text_of_run = np.repeat(np.arange(n), np.diff(first))
    _, which, times = np.unique(mix(runs + mix(text_of_run.astype(np.uint64) + np.uint64(1))),
                                return_inverse=True, return_counts=True)
    repeated = np.flatnonzero(times[which] > 1) if len(runs) else np.zeros(0, np.int64)
    at = repeated + (words.first[:-1] - first[:-1])[text_of_run[repeated]]
    cover = np.zeros(len(hashes) + 1, np.int64)
    np.add.at(cover, at, 1)
    np.add.at(cover, at + WINDOW, -1)
    inside = np.cumsum(cover)[:-1] > 0

    return [words.counts, total(_WORD_CHARS[data]), total(_SYMBOLS[data]), n_lines, n_lines - different,
            np.bincount(text_of_word[inside], minlength=n), _distinct(hashes, text_of_word, n),
            np.bincount(text_of_word, _ENDS[data[words.ends - 1]], minlength=n),
            total(_LETTERS[data]), total(_CAPITALS[data])]


def _measure(texts: pa.Array) -> pa.Array:
    parts = [_measure_slice(words, end - start) for start, end, words in slices(texts)]
    columns = [np.concatenate([p[i] for p in parts]) if parts else [] for i in range(len(MEASURES))]
    return pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in columns], list(MEASURES))


def text_measures(text: str = "text") -> Column:
    """A struct of the counts named in ``MEASURES`` for each whole text; null counts as empty."""
    measure = F.arrow_udf(_measure, ", ".join(f"{m} long" for m in MEASURES))
    return measure(F.col(text))


@dataclass(frozen=True)
class Rule:
    """A SQL condition on the measures under which a rule votes ``good`` or bad; else it abstains."""

    name: str
    good: bool
    condition: str


# Each flaw has rules of its own that only vote bad, as lacking one flaw says little about the others.
# Texts with any of the common flaws should miss at least one of the rules that vote good.
RULES = (
    Rule("many_symbols", False, "100 * n_symbols > 10 * n_words"),
    Rule("few_letters", False, "100 * n_letters < 88 * word_chars"),
    Rule("many_capitals", False, "100 * n_capitals > 40 * n_letters"),
    Rule("odd_word_length", False, "word_chars < 3 * n_words or word_chars > 10 * n_words"),
    Rule("odd_sentences", False, "100 * n_sentence_ends > 45 * n_words or (n_words >= 100 and n_sentence_ends = 0)"),
    Rule("repeated_words", False, "100 * n_repeat_words > 15 * n_words"),
    Rule("repeated_lines", False, "n_lines >= 4 and 100 * n_dup_lines > 30 * n_lines"),
    Rule("small_vocabulary", False, "n_words >= 20 and 100 * n_distinct_words < 20 * n_words"),
    Rule("sentences", True, "100 * n_sentence_ends between 2 * n_words and 30 * n_words and 50 * n_symbols <= n_words"),
    Rule("plain_words", True, "100 * n_letters >= 90 * word_chars and 10 * n_repeat_words <= n_words"),
)


def _votes(rules: tuple[Rule, ...]) -> Column:
    """Which rules vote, a bit each; none does on a text without words."""
    votes = [F.when(F.expr(rule.condition), 2 ** i).otherwise(0) for i, rule in enumerate(rules)]
    return F.when(F.col("n_words") > 0, sum(votes, F.lit(0))).otherwise(0).cast("long")


def estimate_posteriors(patterns: np.ndarray, counts: np.ndarray,
                        rules: tuple[Rule, ...] = RULES, prior: float = 0.5) -> tuple[np.ndarray, np.ndarray]:
    """Posterior probability of good for each vote pattern, and how often each rule's votes are right.

    Votes are taken as independent given the quality; abstaining says nothing.  It
    starts from the majority vote, and ends when no probability moves.  Rules are
    taken to be better than chance, and ``prior``, the probability of good before any
    vote, stays fixed: free, both would drift to calling every document good.
    """
    voted = (patterns[:, None] >> np.arange(len(rules)) & 1).astype(bool)
    good = np.array([rule.good for rule in rules])
    weight = counts / max(counts.sum(), 1)
    posterior = ((voted & good).sum(1) + 1) / (voted.sum(1) + 2)
    while True:
        right = np.where(good, posterior[:, None], 1 - posterior[:, None])
        accuracy = np.clip((weight @ (voted * right) + 1e-9) / (weight @ voted + 1e-9), 0.55, 0.99)
        strength = np.log(accuracy / (1 - accuracy)) * np.where(good, 1, -1)
        before, posterior = posterior, 1 / (1 + np.exp(-np.log(prior / (1 - prior)) - voted @ strength))
        if not len(patterns) or np.abs(posterior - before).max() < 1e-6:
            return posterior, accuracy


def judge_quality(documents: DataFrame, text_column: str = "text", threshold: float = 0.25,
                  rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``documents`` with a struct column ``quality``: the measures, ``good_probability``, ``base_failed``, ``kept``.

    ``base_failed`` marks texts with fewer than 10 words or with more than a fifth of
    their words in repeated five-word runs; these are never kept.  Others are kept when
    the probability that they are good reaches ``threshold``.  Null texts count as
    empty, so they fail.  A column of the input that is named ``quality`` is replaced.
    The texts are read twice: to count vote patterns, then to judge.
    """
    spark = documents.sparkSession
    measured = documents.select(text_measures(text_column).alias("m")).select("m.*")
    found = measured.groupBy(_votes(rules).alias("pattern")).count().toPandas()
    patterns = found["pattern"].to_numpy(np.int64)
    posterior, _ = estimate_posteriors(patterns, found["count"].to_numpy(np.float64), rules)
    by_pattern = F.broadcast(spark.createDataFrame(  # at most 2 ** len(rules) rows
        [(int(p), float(q)) for p, q in zip(patterns, posterior)], "pattern long, good_probability double"))
    others = [c for c in documents.columns if c != "quality"]
    row = documents.select(F.struct(*[F.col(f"`{c}`") for c in others]).alias("row"),
                           text_measures(text_column).alias("m"))
    judged = row.select("row", "m.*").withColumn("pattern", _votes(rules)).join(by_pattern, "pattern", "left")
    failed = F.expr("n_words < 10 or 100 * n_repeat_words > 20 * n_words")
    return judged.select("row.*", F.struct(
        *MEASURES, "good_probability", failed.alias("base_failed"),
        (~failed & F.coalesce(F.col("good_probability") >= threshold, F.lit(False))).alias("kept")).alias("quality"))
