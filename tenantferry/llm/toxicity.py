"""Toxic documents by a weighted finite-state grammar over clauses.

Five small machines read a clause word by word and mark what they recognise: insults, threats, the
person addressed, negation, and reported speech.  They run as one composed machine, whose state is
the tuple of theirs, and which turns every insult or threat into a *reading*: plain, aimed at
someone, negated or reported.  A clause scores the weights of its matches under their readings, and
a document the sum and the best of its clauses; how much a reading counts is learned.

Insults differ by language and community, so their weighted word list is learned from labelled
documents.  A word's evidence is the number of toxic documents with it, or of different words
seen before it if that is less, so a text copied a thousand times is no more evidence than one.  Word beginnings are learned in the
same way and catch forms that no labelled document has.  The closed classes are listed here.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenantferry.llm.texts import TextFunction, add_text_columns
from tenantferry.llm.training import fit_logistic, labelled, matrix, sigmoid
from tenantferry.session import materialize

TARGET = "you your you're he she they him her them du dich dir dein ihr euch er sie tu te toi ton vous votre il elle ils usted tú tus él ella ellos".split()
NEGATION = "not no never isn't aren't don't without nicht kein keine nie niemals ne pas jamais aucun nunca jamás ni tampoco".split()
REPORT = "said says wrote called quoted sagte schrieb nannte zitierte dit écrit appelé cité dijo escribió llamó citó".split()
THREAT = "kill hurt destroy shoot stab beat burn töten umbringen verletzen erschießen tuer frapper blesser détruire matar golpear herir quemar".split()

READINGS = [f"{kind}_{how}" for kind in ("insult", "threat") for how in ("plain", "aimed", "negated", "reported")]
_TOKEN = re.compile(r"[^\W\d_]+(?:'[^\W\d_]+)?|[.!?;:\n]+")
#: How many words a negation reaches, and the lengths of learned word beginnings.
REACH, STEMS = 3, (4, 5, 6)
REMEMBERED_WORDS = 500_000

Machine = tuple[int, Callable[[int, str], int]]
_MACHINES: dict[str, Machine] = {
    "target": (0, lambda s, c: 1 if c == "target" else s),
    "negation": (0, lambda s, c: REACH if c == "negation" else max(0, s - 1)),
    "report": (0, lambda s, c: 1 if c == "report" else s),
}


class Grammar:
    """The composed machine with its learned word list; transitions are kept once computed."""

    def __init__(self, insults: dict[str, float]):
        self.classes = {
            w: (kind, 1.0)
            for kind, words in (("report", REPORT), ("negation", NEGATION), ("target", TARGET), ("threat", THREAT))
            for w in words
        }
        self.insults = insults
        self.start = tuple(s for s, _ in _MACHINES.values())
        self.steps: dict[tuple, tuple] = {}
        self.known: dict[str, tuple[str, float] | None] = {}

    def classify(self, word: str) -> tuple[str, float] | None:
        """The class and weight of a word: learned whole, listed, or learned by its beginning."""
        if not word[0].isalpha():
            found = ("end", 0.0)
        elif word in self.insults:
            found = ("insult", self.insults[word])
        else:
            stems = [self.insults.get(word[:n] + "*", 0.0) for n in STEMS if len(word) > n]
            found = self.classes.get(word) or (("insult", max(stems)) if any(stems) else None)
        if len(self.known) >= REMEMBERED_WORDS:
            self.known.clear()
        self.known[word] = found
        return found

    def step(self, state: tuple, kind: str) -> tuple[tuple, str | None]:
        """The next state of all machines, and the reading if the word is an insult or a threat."""
        found = self.steps.get((state, kind))
        if found is None:
            after = tuple(m(s, kind) for s, (_, m) in zip(state, _MACHINES.values(), strict=True))
            target, negation, report = after
            how = "reported" if report else "negated" if negation else "aimed" if target else "plain"
            found = self.steps[state, kind] = (after, f"{kind}_{how}" if kind in ("insult", "threat") else None)
        return found

    def read(self, text: str) -> list[float]:
        """Per reading its weight over all clauses, then the best clause and the matched clauses."""
        known, classify = self.known, self.classify
        words = _TOKEN.findall(text.lower())
        kinds = [known[w] if w in known else classify(w) for w in words]
        totals = dict.fromkeys(READINGS, 0.0)
        if not any(k and k[0] in ("insult", "threat") for k in set(kinds)):
            return [*totals.values(), 0.0, 0.0]
        best, matched, clause, state = 0.0, 0, 0.0, self.start
        for kind in [*kinds, ("end", 0.0)]:
            if kind and kind[0] == "end":
                best, matched = max(best, clause), matched + (clause > 0)
                clause, state = 0.0, self.start
                continue
            state, reading = self.step(state, kind[0] if kind else "")
            if reading:
                totals[reading] += kind[1]
                clause += kind[1]
        return [*totals.values(), best, float(matched)]


@dataclass(frozen=True)
class ToxicityModel:
    """The learned insults and what the readings count for."""

    insults: dict[str, float]
    weights: np.ndarray = field(default_factory=lambda: np.zeros(len(READINGS) + 3))

    def scores(self, grammar: Grammar, texts: list[str]) -> np.ndarray:
        return sigmoid(_inputs([grammar.read(t) for t in texts]) @ self.weights)


def _inputs(readings: list[list[float]] | np.ndarray) -> np.ndarray:
    x = np.log1p(np.array(readings, float).reshape(len(readings), len(READINGS) + 2))
    return np.hstack([x, np.ones((len(x), 1))])


def learn_insults(texts: DataFrame, least_contexts: int = 3) -> dict[str, float]:
    """Words and beginnings (``abcd*``) typical of toxic texts, by log odds.

    Documents are counted for all terms first.  Evidence never exceeds the toxic documents with a
    term, so only terms that would pass with that number are looked up in their contexts.
    """
    words = F.expr(r"regexp_extract_all(lower(text), '\\p{L}+(''\\p{L}+)?', 0)")

    def stem(n: int) -> Callable[[Column], Column]:
        return lambda w: F.when(F.length(w) > n, F.concat(F.substring(w, 1, n), F.lit("*")))

    forms = texts.select("doc_id", "label", F.array_distinct(words).alias("w"))
    terms = F.concat("w", *[F.transform("w", stem(n)) for n in STEMS])
    terms = forms.select("doc_id", "label", F.explode(F.array_distinct(terms)).alias("term")).where("term is not null")
    if not texts.groupBy("doc_id").count().where("count > 1").isEmpty():
        terms = terms.distinct()  # rows that share an id are one document
    size = {r["label"]: r["count"] for r in texts.groupBy("label").count().collect()}

    def odds(toxic: Column) -> Column:
        sure = toxic - F.sqrt(toxic)  # less one standard error, so that few sightings count less
        return F.log((sure + 0.5) / (size.get(1, 0) + 1)) - F.log((F.col("clean") + 0.5) / (size.get(0, 0) + 1))

    counts = terms.groupBy("term").agg(
        F.sum("label").alias("toxic"), F.sum(1 - F.col("label")).alias("clean")
    )
    likely = materialize(counts.where((F.col("toxic") >= least_contexts) & (odds(F.col("toxic")) >= 3)))

    seen = texts.where("label = 1").select(words.alias("w"))
    seen = seen.select(F.explode(F.arrays_zip("w", F.expr("concat(array(''), w)").alias("before"))).alias("p"))
    seen = seen.where("p.w is not null").select("p.w", "p.before")
    seen = seen.select("w", "before", F.explode(F.array("w", *[stem(n)(F.col("w")) for n in STEMS])).alias("term"))
    # The likely terms hold the word list, which every task that reads texts has in memory anyway.
    contexts = seen.join(F.broadcast(likely.select("term")), "term").groupBy("term").agg(
        F.countDistinct("before").alias("contexts"), F.countDistinct("w").alias("forms")
    )
    contexts = contexts.where("forms >= 3 or not endswith(term, '*')")  # a beginning stands for several words
    evidence = F.least("contexts", "toxic")
    found = likely.join(contexts, "term").where(evidence >= least_contexts)
    return {r.term: r.weight for r in found.select("term", odds(evidence).alias("weight")).where("weight >= 3").collect()}


def fit(docs: DataFrame, labels: DataFrame, label: str = "toxic") -> ToxicityModel:
    """Learn word list and weights from all labelled documents.

    Without documents of both labels nothing is learned: the listed threats count, insults do not.
    """
    texts = materialize(labelled(docs.select("doc_id", "text"), labels, label))
    insults = learn_insults(texts)

    def make() -> TextFunction:
        grammar = Grammar(insults)
        return lambda texts: [[grammar.read(t) for t in texts]]

    data = add_text_columns(texts, "text", "x array<double>", make, keep_text=False).select("x", "label")
    data = materialize(data)
    if data.select("label").distinct().count() < 2:
        return ToxicityModel(insults, np.array([0.0] * 4 + [1.0, 1.0, 0.0, 0.0] + [0.0, 0.0, -3.0]))

    def read(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        return _inputs(matrix(batch, "x", len(READINGS) + 2)), np.asarray(batch.column("label"), float)

    return ToxicityModel(insults, fit_logistic(data, read, len(READINGS) + 3, ridge=0.3))


def score(docs: DataFrame, model: ToxicityModel, text_column: str = "text") -> DataFrame:
    """``docs`` with ``toxicity_score`` (0 to 1) of every whole text; a null text is empty."""

    def make() -> TextFunction:
        grammar = Grammar(model.insults)
        return lambda texts: [model.scores(grammar, texts).tolist()]

    return add_text_columns(docs, text_column, "toxicity_score double", make)
