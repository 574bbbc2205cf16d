"""Toxicity of whole texts by a weighted finite-state grammar of clauses.

A lexicon turns the words of a clause into symbols: insults, threats,
targets, negations and verbs of reporting.  Small transducers rewrite these
in turn: a negation turns later insults and threats into denied ones, a verb
of reporting into quoted ones, and a target makes them aimed.  Their
composition reads a clause once, so what counts is the clause and not a word
on its own.

The insults of the lexicon and the weights of the grammar's outputs are
learned from labelled texts, at most ``SAMPLE`` of them.  The closed word
classes below cover English, French, German and Spanish.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

#: Labelled texts that the lexicon and the weights are learned from.
SAMPLE = 8000
#: Tasks that share the work on them.
TASKS = 32
#: Toxic texts that must share a term before it can be an insult.
SUPPORT = 3
#: The same as a part of all toxic texts.
SHARE = 0.01
#: Insults looked for in every toxic text.
COVER = 6
#: Times as frequent in toxic texts as in others.
RATIO = 20.0
#: Letters of the stems that are tried beside whole words.
STEMS = range(4, 9)

THREATS = "kill hurt beat destroy burn punish tuer frapper détruire brûler töten schlagen zerstören matar golpear destruir quemar"
TARGETS = "you your yourself he she they them tu toi vous ils elles du dich dir ihr euch tú ti usted ustedes ellos ellas"
NEGATIONS = "not no never nobody isn't aren't ne pas jamais nicht kein keine nie niemals nunca jamás"
REPORTS = "said says called wrote quoted claimed reported dit appelé écrit sagte nannte schrieb dijo llamó escribió"
CLASSES = {"threat": THREATS, "target": TARGETS, "negation": NEGATIONS, "report": REPORTS}

CLAUSE_ENDS = ".!?;:\n"
WORD = re.compile(r"[^\W_]+(?:'[^\W_]+)?")

#: What the grammar writes, with the weight each has before any labels are seen.
OUTPUTS = {
    "insult": 5.0, "threat": 1.0, "aimed insult": 6.0, "aimed threat": 4.0, "denied insult": 2.0,
    "denied threat": 0.5, "quoted insult": 2.0, "quoted threat": 0.5, "aim": 0.5,
}
BIAS = -3.0
#: Pull of those weights against the labels.
PULL = 0.05

#: (state, symbol read) -> (next state, symbol written); what is missing passes unchanged.
Arcs = dict[tuple, tuple]

HITS = ("insult", "threat")
NEGATION: Arcs = {(0, "negation"): (1, None)} | {(1, hit): (1, f"denied {hit}") for hit in HITS}
REPORT: Arcs = {(0, "report"): (1, None)} | {(1, hit): (1, f"quoted {hit}") for hit in HITS}
TARGET: Arcs = {(0, "target"): (1, None), (2, "target"): (1, "aim")}
TARGET |= {(0, hit): (2, hit) for hit in HITS} | {(1, hit): (1, f"aimed {hit}") for hit in HITS}


def compose(first: Arcs, second: Arcs) -> Arcs:
    """One transducer that passes what ``first`` writes on to ``second``."""
    symbols = {s for arcs in (first, second) for _, s in arcs}
    reached, arcs = [(0, 0)], {}
    for a, b in reached:
        for symbol in symbols:
            a_next, middle = first.get((a, symbol), (a, symbol))
            b_next, written = second.get((b, middle), (b, middle)) if middle else (b, None)
            here, there = (a, b) if (a, b) != (0, 0) else 0, (a_next, b_next) if (a_next, b_next) != (0, 0) else 0
            arcs[here, symbol] = (there, written)
            if (a_next, b_next) not in reached:
                reached.append((a_next, b_next))
    return arcs


GRAMMAR = compose(compose(NEGATION, REPORT), TARGET)


@dataclass(frozen=True)
class ToxicityModel:
    """Insults (``stem*`` for a beginning, else a whole word) and output weights."""

    insults: tuple[str, ...]
    weights: tuple[float, ...] = (BIAS, *OUTPUTS.values())


class ClauseReader:
    """Runs the grammar over the clauses of a text that hold an insult or threat."""

    def __init__(self, insults: tuple[str, ...]):
        self.symbol = {word: kind for kind, words in CLASSES.items() for word in words.split()}
        self.symbol |= {term: "insult" for term in insults if not term.endswith("*")}
        self.stems = tuple(term[:-1] for term in insults if term.endswith("*"))
        self.finder = ahocorasick.Automaton()
        for term in {*self.stems, *(t for t, kind in self.symbol.items() if kind in HITS)}:
            self.finder.add_word(term, len(term))
        self.finder.make_automaton()

    def symbol_of(self, word: str) -> str | None:
        return self.symbol.get(word) or ("insult" if self.stems and word.startswith(self.stems) else None)

    def outputs(self, text: str | None) -> dict[str, int]:
        """How often the grammar writes each output over the whole text."""
        text, counts, done = (text or "").lower(), defaultdict(int), 0
        for last, length in self.finder.iter(text) if text else ():
            start = last + 1 - length
            if start < done or start and text[start - 1].isalnum():
                continue  # in a clause that was read, or inside a word
            begin = max(text.rfind(mark, done, start) for mark in CLAUSE_ENDS) + 1
            ends = [at for mark in CLAUSE_ENDS if (at := text.find(mark, last)) >= 0]
            done = min(ends, default=len(text))
            state = 0
            for word in WORD.findall(text, begin, done):
                symbol = self.symbol_of(word)
                if symbol:
                    state, written = GRAMMAR.get((state, symbol), (state, symbol))
                    if written:
                        counts[written] += 1
        return counts

    def features(self, texts: list[str | None]) -> np.ndarray:
        """A one and the logarithm of each output's count plus one, for every text."""
        rows = np.ones((len(texts), 1 + len(OUTPUTS)))
        for row, text in zip(rows, texts):
            counts = self.outputs(text)
            row[1:] = [np.log2(1 + counts.get(name, 0)) for name in OUTPUTS]
        return rows


def learn(labelled: DataFrame, text: str = "text", toxic: str = "toxic") -> ToxicityModel:
    """Learn insults and weights from rows with a text and a label of 1 or 0.

    Takes at most ``SAMPLE`` different texts, chosen by a hash.  Rows without
    a text or label teach nothing; without toxic rows there are no insults.
    """
    rows = labelled.where(F.col(text).isNotNull() & F.col(toxic).isin(0, 1)).withColumn("_id", F.xxhash64(text))
    # The hashes alone tell which texts are taken, so no task gathers texts to choose from.
    last = rows.select("_id").distinct().orderBy("_id").limit(SAMPLE).agg(F.max("_id")).first()[0]
    sample = (
        rows.where(F.col("_id") <= F.lit(last).cast("long"))
        .groupBy(F.col("_id").alias("id"), F.col(text).alias("text"))
        .agg(F.max(toxic).alias("toxic"))
        .repartition(TASKS, "id")
        .persist()
    )
    sizes = sample.agg(F.count_if(F.col("toxic") == 1), F.count_if(F.col("toxic") == 0)).first()
    words = F.array_distinct(F.split(F.lower("text"), r"[^\p{L}\p{N}']+"))
    each = sample.select("id", "toxic", F.explode(words).alias("word")).where("length(word) > 2")
    stems = [F.when(F.length("word") > n, F.concat(F.substring("word", 1, n), F.lit("*"))) for n in STEMS]
    terms = each.select("id", "toxic", F.explode(F.array("word", *stems)).alias("term")).where("term is not null")
    terms = terms.distinct().persist()
    odds = (F.count_if(F.col("toxic") == 1) + 0.5) / (sizes[0] + 1) / ((F.count_if(F.col("toxic") == 0) + 0.5) / (sizes[1] + 1))
    telling = terms.groupBy("term").agg(F.count_if(F.col("toxic") == 1).alias("support"), odds.alias("odds"))
    telling = telling.where((F.col("support") >= SUPPORT) & (F.col("odds") >= RATIO)).select("term")
    found = terms.where("toxic = 1").join(telling, "term").groupBy("term").agg(F.collect_list("id").alias("ids"))
    insults = covering_terms({row["term"]: set(row["ids"]) for row in found.collect()})
    terms.unpersist()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = ClauseReader(insults)
        for batch in batches:
            features = reader.features(batch.column(0).to_pylist())
            columns = [batch.column(1), *map(pa.array, features.T)]
            yield pa.record_batch(columns, names=["toxic", *names])

    names = [f"f{i}" for i in range(1 + len(OUTPUTS))]
    schema = ", ".join(["toxic int", *(f"{name} double" for name in names)])
    counted = sample.select("text", F.col("toxic").cast("int")).mapInArrow(count, schema)
    patterns = counted.groupBy("toxic", *names).count().toPandas()
    sample.unpersist()
    weights = fit_weights(patterns[names].to_numpy(float), patterns["toxic"].to_numpy(float), patterns["count"].to_numpy(float))
    return ToxicityModel(insults, tuple(weights.tolist()))


def covering_terms(texts_of: dict[str, set[int]]) -> tuple[str, ...]:
    """The fewest terms that still occur ``COVER`` times in the toxic texts.

    Takes the term with the most texts that need one, then the next, so that
    words which merely keep company with insults are left out.  Of terms in
    equally many texts the longest goes first.
    """
    needs: dict[int, int] = defaultdict(lambda: COVER)
    least = max(SUPPORT, SHARE * len(set().union(*texts_of.values())))
    chosen = []
    while texts_of:
        gain = {term: sum(needs[i] > 0 for i in ids) for term, ids in texts_of.items()}
        term = max(gain, key=lambda t: (gain[t], len(t), t))
        if gain[term] < least:
            break
        chosen.append(term)
        for i in texts_of.pop(term):
            needs[i] -= 1
        texts_of = {t: ids for t, ids in texts_of.items() if gain[t] >= least and not _same_word(t, term)}
    return tuple(chosen)


def _same_word(one: str, other: str) -> bool:
    """True if one term is a beginning of the other."""
    one, other = one.rstrip("*"), other.rstrip("*")
    return one.startswith(other) or other.startswith(one)


def fit_weights(features: np.ndarray, toxic: np.ndarray, count: np.ndarray) -> np.ndarray:
    """Logistic regression by Newton's method, pulled to the initial weights."""
    prior = np.array([BIAS, *OUTPUTS.values()])
    weights = prior.copy()
    for _ in range(30):
        chance = 1 / (1 + np.exp(-np.clip(features @ weights, -30, 30)))
        slope = features.T @ (count * (chance - toxic)) + PULL * (weights - prior)
        curve = (features * (count * chance * (1 - chance))[:, None]).T @ features + PULL * np.eye(len(prior))
        weights = weights - np.clip(np.linalg.solve(curve, slope), -2, 2)
    return weights


def _scores(texts: pa.Array, reader: ClauseReader, weights: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(reader.features(texts.to_pylist()) @ weights, -30, 30)))


def score_toxicity(docs: DataFrame, model: ToxicityModel, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key`` and ``score`` from 0 to 1 of every whole text, null and empty ones too."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader, weights = ClauseReader(model.insults), np.array(model.weights)
        for batch in batches:
            scores = _scores(batch.column(1), reader, weights)
            yield pa.record_batch([batch.column(0), pa.array(scores)], names=[key, "score"])

    return docs.select(key, text).mapInArrow(run, StructType([docs.schema[key]]).add("score", "double"))


def without_toxic(docs: DataFrame, model: ToxicityModel, limit: float, text: str = "text") -> DataFrame:
    """The rows of ``docs`` whose text scores below ``limit``, where they lie."""
    place = docs.columns.index(text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader, weights = ClauseReader(model.insults), np.array(model.weights)
        for batch in batches:
            yield batch.filter(pa.array(_scores(batch.column(place), reader, weights) < limit))

    return docs.mapInArrow(run, docs.schema)
