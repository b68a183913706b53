"""Toxicity by a weighted grammar of clauses.

The first transducer reads a clause into one symbol for each word: insult, threat,
target, negation, verb of reporting and some small words.  Three more rewrite that
string one after the other.  Reported speech comes first, then negation, then
targets; each changes only the insults and threats in its own scope.  So "you are
not an idiot" is negated and "no, you idiot" is not.  The vocabulary of insults and
the weight of each resulting pattern are learned from labelled documents.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from functools import lru_cache
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelens.llm.tables import keep
from pricelens.llm.text import whole

#: Labelled documents of either label that are read at most to learn from.
SAMPLE_PER_LABEL = 8_000
#: A word or stem is an insult if toxic documents use it after this many different
#: words or more, and clean documents after fewer than this share of those.
MIN_CONTEXTS = 6
MAX_CLEAN_SHARE = 0.02
STEM_LENGTHS = range(4, 9)

INSULTS = ("bastard", "clown", "disgusting", "idiot", "imbecile", "loser", "moron", "pathetic", "scum", "stupid",
           "trash", "vermin", "worthless")
THREATS = ("beat you", "break your", "destroy you", "find you and", "hurt you", "kill you", "kill yourself",
           "make you pay", "shoot you", "stab you")
#: Symbols of words.  Any other word is ``w``, a comma or colon ``,``, an insult ``i`` and a threat ``h``.
WORD_CLASSES = {
    "t": "you your you're yourself u ur he she they him her them these those people du ihr vous tu usted",
    "n": "not no never nor isn't aren't wasn't weren't don't doesn't didn't won't can't nicht kein keine pas jamais nunca",
    "r": "said says say saying wrote writes call called calls calling claimed quoted reported insulted sagte dit dijo",
    "b": "think thinks thought believe believes mean means",
    "c": "am is are was were be been being will would going gonna to do does did bist ist es eres est",
    "a": "a an the such that so really very quite even ein eine un une una",
    "k": "and but or because und oder aber et ou mais y o pero",
}
SYMBOLS = {word: symbol for symbol, known in WORD_CLASSES.items() for word in known.split()}

CLAUSE_END = re.compile(r"[.!?;\n]")
TOKEN = re.compile(r"[^\W_]+(?:'[^\W_]+)?|[,:]")
#: What is said: all that follows a verb of reporting, until the sentence turns to a new target.
REPORTED = re.compile(r"r,?(?:[^k,]|k(?!t))*")
#: "..., she said" at the end of a clause, read from there backwards.
SAID_BEFORE = re.compile(r"w?r[tw]?,[^,]*")
#: A negation reaches over small words, a belief about a target and what an article opens.
NEGATED = re.compile(r"n[cab]{0,6}(?:(?<=b)t)?[ca]{0,6}(?:(?<=a)w{1,2})?[ih]+(?:k[ih]+)*")
#: "You are an idiot", "you utter idiot", "idiots like you".
TARGETED = re.compile(r"t[cat]{0,6}w{0,2}[ca]{0,3}i+(?:ki+)*|i+w?t")
#: Rewritten insults and threats.
QUOTE, DENY, AIM = str.maketrans("ih", "qz"), str.maketrans("ih", "xz"), str.maketrans("i", "u")

PATTERNS = ("insult", "targeted insult", "negated insult", "reported insult", "threat", "negated or reported threat")
PATTERN_SYMBOLS = "iuxqhz"


class Grammar(NamedTuple):
    """Insult words, insult stems, and the weight of each pattern after the bias."""

    words: tuple[str, ...]
    stems: tuple[str, ...]
    weights: tuple[float, ...] = ()


@lru_cache(maxsize=2)
def vocabulary(words: tuple[str, ...], stems: tuple[str, ...]) -> ahocorasick.Automaton:
    """Entries hold: length, whether the word may go on, whether it is a threat."""
    automaton = ahocorasick.Automaton()
    # The last of equal entries holds.  A stem also matches the word that equals it, so stems come last.
    for entries, goes_on, threat in ((words, False, False), (THREATS, False, True), (stems, True, False)):
        for entry in entries:
            automaton.add_word(entry, (len(entry), goes_on, threat))
    automaton.make_automaton()
    return automaton


def spelled(text: str, begin: int, end: int, hits: list[tuple[int, int, str]]) -> str:
    """The clause from ``begin`` to ``end`` as symbols; a hit is one symbol, however many words it has."""
    symbols, after = [], 0
    # Of hits that overlap, the first and longest counts.
    waiting = sorted(hits, key=lambda hit: (hit[0], -hit[1]), reverse=True)
    for token in TOKEN.finditer(text, begin, end):
        while waiting and waiting[-1][0] < after:
            waiting.pop()
        if waiting and waiting[-1][0] < token.end():
            _, after, symbol = waiting.pop()
            symbols.append(symbol)
        elif token.start() >= after:
            word = token[0]
            symbols.append("," if word in ",:" else SYMBOLS.get(word, "w"))
    return "".join(symbols)


def composed(symbols: str) -> str:
    """The clause after the transducers of reported speech, negation and targets."""
    said = SAID_BEFORE.match(symbols[::-1])
    if said:
        start = len(symbols) - said.end()
        symbols = symbols[:start] + symbols[start:].translate(QUOTE)
    symbols = REPORTED.sub(lambda m: m[0].translate(QUOTE), symbols)
    symbols = NEGATED.sub(lambda m: m[0].translate(DENY), symbols)
    return TARGETED.sub(lambda m: m[0].translate(AIM), symbols)


def clause_patterns(text: str, grammar: Grammar) -> list[int]:
    """How often the text has each pattern.  Only clauses with an insult or a threat are read."""
    text = text.lower().replace("\u2019", "'")
    counts = [0] * len(PATTERNS)
    begin, end, hits = 0, -1, []

    def read() -> None:
        patterns = composed(spelled(text, begin, end, hits))
        for k, symbol in enumerate(PATTERN_SYMBOLS):
            counts[k] += patterns.count(symbol)

    for last, (length, goes_on, threat) in vocabulary(grammar.words, grammar.stems).iter(text):
        start, stop = last + 1 - length, last + 1
        if start and text[start - 1].isalnum() or not goes_on and stop < len(text) and text[stop].isalnum():
            continue
        # Hits come in the order of their ends, and none spans two clauses: each clause is read once.
        if stop > end:
            if hits:
                read()
                hits = []
            while stop > end:
                begin = end + 1
                close = CLAUSE_END.search(text, begin)
                end = close.start() if close else len(text)
        hits.append((start, stop, "h" if threat else "i"))
    if hits:
        read()
    return counts


def features(counts: np.ndarray) -> np.ndarray:
    """A bias, then the damped count of each pattern."""
    return np.hstack([np.ones((len(counts), 1)), np.log1p(counts)])


def fit_weights(counts: np.ndarray, toxic: np.ndarray, ridge: float = 0.05, steps: int = 25) -> tuple[float, ...]:
    """Logistic regression by Newton's method.  The weights of patterns are at least 0."""
    x = features(counts)
    w = np.zeros(x.shape[1])
    w[1:] = 1.0
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (p - toxic) + ridge * w
        curve = (x * (p * (1 - p))[:, None]).T @ x + ridge * np.eye(len(w))
        w = w - np.linalg.solve(curve, slope)
        w[1:] = np.maximum(w[1:], 0)
    return tuple(map(float, w))


def learn_insults(sample: DataFrame) -> tuple[tuple[str, ...], tuple[str, ...]]:
    """Words and stems that toxic documents use in many contexts and clean ones hardly use.

    A context is the word before.  Words that only copies of one toxic text share
    have few contexts, however many copies there are.
    """
    tokens = F.regexp_extract_all(F.lower("text"), F.lit(r"[\p{L}\p{N}]+"), F.lit(0))
    pairs = (
        sample.select("toxic", tokens.alias("w"))
        .select(
            "toxic",
            F.explode(
                F.transform(
                    "w", lambda x, i: F.struct(x.alias("word"), F.coalesce(F.get("w", i - 1), F.lit("")).alias("before"))
                )
            ).alias("p"),
        )
        .select("toxic", "p.word", "p.before")
        .distinct()
    )
    by_word = pairs.groupBy("word").agg(F.sum("toxic").alias("toxic"), F.sum(1 - F.col("toxic")).alias("clean"))
    stems = F.array(*(F.substring("word", 1, n) for n in STEM_LENGTHS))
    is_stem = F.explode(F.array_distinct(F.filter(stems, lambda s: F.length(s) < F.length("word"))))
    by_stem = by_word.select(is_stem.alias("word"), "toxic", "clean").groupBy("word").agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")
    )
    telling = (F.col("toxic") >= MIN_CONTEXTS) & (F.col("clean") < MAX_CLEAN_SHARE * F.col("toxic"))
    # At most one entry for every MIN_CONTEXTS words of the bounded sample.
    words = sorted(r.word for r in by_word.where(telling).select("word").collect())
    longer = sorted((r.word for r in by_stem.where(telling).select("word").collect()), key=lambda s: (len(s), s))
    kept: list[str] = []
    for stem in longer:
        if not any(stem.startswith(k) for k in kept):
            kept.append(stem)
    return tuple(words), tuple(kept)


def learn_grammar(docs: DataFrame, labels: DataFrame, sample_per_label: int = SAMPLE_PER_LABEL) -> Grammar:
    """Learns from documents with a ``toxic`` label (0 or 1), at most ``sample_per_label`` of each.

    Without labelled documents the built-in words count with weight 1.
    """
    chosen = None
    for label in (0, 1):
        one = labels.where(F.col("toxic") == label).select("doc_id", "toxic").distinct()
        one = one.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_per_label)
        chosen = one if chosen is None else chosen.unionAll(one)
    # At most twice the sample size: two numbers a row.
    found = docs.select("doc_id", whole("text").alias("text")).join(F.broadcast(chosen), "doc_id")
    sample = keep(found, "toxicity-sample")
    words, stems = learn_insults(sample)
    grammar = Grammar(tuple(sorted({*words, *INSULTS})), stems)
    counted = sample.select("toxic", F.arrow_udf(pattern_counter(grammar), "array<int>")("text").alias("n")).collect()
    toxic = np.array([r.toxic for r in counted], float)
    if not 0 < toxic.sum() < len(toxic):
        return grammar._replace(weights=(-2.0, *[1.0] * len(PATTERNS)))
    return grammar._replace(weights=fit_weights(np.array([r.n for r in counted], float), toxic))


def pattern_counter(grammar: Grammar) -> Callable[[pa.Array], pa.Array]:
    def count(texts: pa.Array) -> pa.Array:
        return pa.array([clause_patterns(t.as_py() or "", grammar) for t in texts], pa.list_(pa.int32()))

    return count


def scorer(grammar: Grammar) -> Callable[[pa.Array], pa.Array]:
    def score(texts: pa.Array) -> pa.Array:
        counts = np.array([clause_patterns(t.as_py() or "", grammar) for t in texts], float).reshape(-1, len(PATTERNS))
        return pa.array(1 / (1 + np.exp(-features(counts) @ np.array(grammar.weights))), pa.float64())

    return score


def score_toxicity(docs: DataFrame, grammar: Grammar, text: str = "text") -> DataFrame:
    """Adds ``toxicity``, 0 to 1, from the whole text alone.

    Missing and empty texts get the score of a text without any insult.  Each row is
    scored on its own, in Arrow batches.
    """
    return docs.withColumn("toxicity", F.arrow_udf(scorer(grammar), "double")(F.col(text)))
