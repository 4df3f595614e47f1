"""Toxicity of texts by a weighted finite-state grammar over clauses.

Words are read as symbols: insults, threats, targets, negations and reporting
verbs.  Small transducers pass the symbols of a clause on to each other.
Negation and reported speech weaken what follows them, a target strengthens
it, and the last one adds up the weights of the insults that arrive.  A clause
counts as a whole, so a quoted or denied insult weighs less than one thrown at
somebody.  Another transducer accepts threats: a speaker's intent, a harmful
act and its target, made of words that may each be harmless alone.

Which words insult, and how much, is learned from labelled texts: a word
counts by its own evidence or by that of its beginning, which covers inflected
forms in any language.  A logistic model turns the strongest clauses and the
strongest threat of a text into a score between 0 and 1.  Only the text is
looked at.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from shoplake.llm.sampling import hash_sample

# Labelled texts that the model is fitted to at most, and entries of its lexicon.
TRAINING_ROWS, LEXICON_SIZE = 8000, 20_000
# Word beginnings of these lengths are entries of their own.
STEMS = range(3, 9)
LEAST_TEXTS = 2

NEGATIONS = frozenset("not no never nobody isn aren wasn don doesn didn nicht kein keine nie pas jamais aucun nunca ningún".split())
REPORTS = frozenset("said says wrote called quoted reported according sagte schrieb dit écrit dijo escribió".split())
TARGETS = frozenset("you your he she they him her them du dich ihr sie tu toi vous il elle tú usted él ella ellos".split())
NEGATED, REPORTED, TARGETED, REACH = 0.7, 0.7, 1.1, 3

# Symbols of a threat in English, German, French and Spanish.  Some verb forms name the speaker or the intent too.
_PROMISED = frozenset("tuerai tuerons brûlerai brûlerons frapperai frapperons mataré mataremos quemaré quemaremos golpearé golpearemos".split())
_FIRST_PERSON = frozenset("gonna werde vais allons voy vamos".split())
SPEAKERS = _PROMISED | _FIRST_PERSON | frozenset("i we my our someone somebody ich wir mein meine unsere jemand je j nous mes nos yo nosotros mis alguien".split())
INTENTS = _PROMISED | _FIRST_PERSON | frozenset("will ll going shall want wanna werden wird wollen va vont veux voulons van quiero queremos".split())
HARMS = _PROMISED | frozenset(
    "kill murder shoot stab strangle choke burn beat hurt harm destroy smash break crush bomb poison drown punch torture rape slaughter behead"
    " töten umbringen ermorden erschießen erstechen erwürgen verbrennen anzünden schlagen verprügeln verletzen zerstören vergiften foltern"
    " tuer assassiner poignarder étrangler brûler frapper blesser détruire casser empoisonner torturer égorger"
    " matar asesinar disparar apuñalar estrangular quemar golpear herir destruir romper envenenar torturar degollar".split()
)
# Persons as objects; some languages put them before the verb, English doesn't.  Of what belongs to them, only some things are threatened.
_EARLY_PERSONS = frozenset("dich dir euch ihn ihm ihr sie te vous le lui leur os lo".split())
PERSONS = _EARLY_PERSONS | frozenset("you him her them toi ti".split())
OWNERS = frozenset("your his her their dein deine deinen deiner euer eure ton ta tes votre vos tu tus su sus vuestra vuestro".split())
THINGS = frozenset(
    "house home family wife husband kids children son daughter mother dog car face head neck throat bones legs skull"
    " haus familie frau mann kinder sohn tochter mutter hund auto gesicht kopf hals knochen beine"
    " maison famille femme mari enfants fils fille mère chien voiture visage tête cou gorge os jambes"
    " casa familia mujer marido hijos hijo hija madre perro coche cara cabeza cuello garganta huesos piernas".split()
)
# Words between a harmful act and its target, before and after it.
BEFORE, AFTER = 2, 1
# Threats without an act of the speaker: symbols that follow each other, and how many words each may be away.
_YOU = frozenset("you du ihr tu vous tú".split())
FORETOLD = (
    ((_YOU, 99), (frozenset("will ll shall gonna going wirst werdet vas allez".split()), 1), (frozenset("die bleed burn suffer sterben bluten brennen leiden mourir saigner brûler souffrir morir sangrar arder sufrir".split()), 3)),
    ((frozenset("know knows weiß wissen sais savons sé sabemos".split()), 99), (frozenset("where wo où dónde".split()), 1), (_YOU | {"your"}, 1), (frozenset("live lives sleep sleeps wohnst schläfst habites dors vives duermes".split()), 2)),
    ((frozenset(["sé", "sabemos"]), 99), (frozenset(["dónde"]), 1), (frozenset(["vives", "duermes"]), 1)),
)
CONDITIONS = frozenset("if unless when wenn falls si sinon cuando".split())
_FATES = frozenset().union(*(steps[-1][0] for steps in FORETOLD))
_ACTS = HARMS | _FATES
# Threats that the model is shown beside the labelled texts, so that they count where no label covers one.
KNOWN_THREATS = 5

_SYMBOLS = re.compile(r"[^\W_]+|[.!?;:\n]")
_CLAUSE_ENDS = frozenset(".!?;:\n")
_COUNTS = pa.schema([("entry", pa.string()), ("bad", pa.int64()), ("good", pa.int64())])


def _entries(word: str) -> list[str]:
    """Entries by which the lexicon may know a word: the word itself and its beginnings."""
    return [f"{word}$", *(word[:n] for n in STEMS if n <= len(word))]


def clause_score(weighted: list[tuple[str, float]]) -> float:
    """The weight of one clause, given as words with their learned weights."""
    negated = reported = targeted = 0
    total = 0.0
    for word, weight in weighted:
        if word in NEGATIONS:
            negated = REACH
        elif word in REPORTS:
            reported = len(weighted)
        elif word in TARGETS:
            targeted = REACH
        if weight > 0:
            total += weight * (NEGATED if negated else 1) * (REPORTED if reported else 1) * (TARGETED if targeted else 1)
        negated, reported, targeted = max(0, negated - 1), max(0, reported - 1), max(0, targeted - 1)
    return total


def _targeted(words: list[str], act: int) -> bool:
    """Whether the act at this position is aimed at a person, or at what is theirs."""
    for at in range(max(0, act - BEFORE - 1), min(len(words), act + AFTER + 2)):
        person = words[at] in (_EARLY_PERSONS if at < act else PERSONS) and at != act
        if person:
            return True
        if words[at] in OWNERS and words[at + 1 : at + 2] and words[at + 1] in THINGS:
            return True
    return False


def _foretold(words: list[str], steps: tuple[tuple[frozenset[str], int], ...]) -> bool:
    """Whether symbols of all steps follow each other, each within its reach of the one before."""
    ends = {-1}
    for symbols, reach in steps:
        ends = {at for end in ends for at in range(end + 1, min(len(words), end + 1 + reach)) if words[at] in symbols}
    return bool(ends)


def threat_score(words: list[str]) -> float:
    """1 if a clause threatens somebody, less if it reports a threat, else 0.

    Accepted are a speaker, an intent and a harmful act in this order, with a
    target next to the act, and the sequences in ``FORETOLD`` unless something is
    denied or a condition.  A denied act is no threat.
    """
    speaker = intent = False
    negated, weight = 0, 1.0
    for at, word in enumerate(words):
        if word in NEGATIONS:
            negated = REACH + 1
        elif word in REPORTS:
            weight = REPORTED
        speaker = speaker or word in SPEAKERS
        intent = intent or speaker and word in INTENTS
        if intent and not negated and word in HARMS and _targeted(words, at):
            return weight
        negated = max(0, negated - 1)
    plain = _FATES.isdisjoint(words) or not CONDITIONS.isdisjoint(words) or not NEGATIONS.isdisjoint(words)
    return 0.0 if plain or not any(_foretold(words, steps) for steps in FORETOLD) else weight


def _clauses(words: list[str], hits: list[int]) -> Iterator[tuple[int, int]]:
    """Start and end of every clause that holds one of the given positions, which ascend."""
    end = 0
    for at in hits:
        if at >= end:
            start = at
            while start and words[start - 1] not in _CLAUSE_ENDS:
                start -= 1
            end = at
            while end < len(words) and words[end] not in _CLAUSE_ENDS:
                end += 1
            yield start, end


@dataclass
class Grammar:
    """The lexicon as counts of toxic and clean texts by entry, and the logistic model on clause and threat scores."""

    counts: dict[str, tuple[int, int]]
    toxic: int
    clean: int
    coefficients: tuple[float, ...] = ()
    intercept: float = 0.0
    known: dict[str, float] = field(default_factory=dict)

    def weight(self, word: str, label: int | None = None) -> float:
        """Evidence that a word is toxic: the log odds of its best entry, less where few texts hold it.

        With the label of a text that was counted, what that text added is taken off.
        """
        best = 0.0
        for entry in _entries(word):
            if entry in self.counts:
                bad, good = self.counts[entry]
                if label is not None:
                    bad, good = bad - label, good - 1 + label
                if bad >= LEAST_TEXTS:
                    odds = math.log((bad + 0.1) / (self.toxic + 1)) - math.log((good + 0.1) / (self.clean + 1))
                    best = max(best, odds * bad / (bad + 3))
        return best

    def features(self, text: str, label: int | None = None) -> list[float]:
        """The strongest clause of a text, the next two together, and the strongest threat."""
        words = _SYMBOLS.findall(text.lower())
        known = self.known if label is None else {}
        for word in set(words).difference(known):
            known[word] = self.weight(word, label)
        weights = [known[w] for w in words]
        if len(known) > 20 * LEXICON_SIZE:
            known.clear()
        scores = [clause_score(list(zip(words[a:b], weights[a:b]))) for a, b in _clauses(words, np.flatnonzero(weights).tolist())]
        harmful = [] if _ACTS.isdisjoint(words) else [at for at, word in enumerate(words) if word in _ACTS]
        threat = max((threat_score(words[a:b]) for a, b in _clauses(words, harmful)), default=0.0)
        top = sorted(scores, reverse=True)[:3] + [0.0] * 3
        return [top[0], top[1] + top[2], threat]

    def score(self, text: str) -> float:
        value = self.intercept + float(np.dot(self.coefficients, self.features(text)))
        return 1 / (1 + math.exp(-max(-30.0, min(30.0, value))))


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many toxic and clean texts of a batch hold each entry."""
    for batch in batches:
        bad, good = Counter(), Counter()
        for text, label in zip(*(column.to_pylist() for column in batch.columns)):
            (bad if label else good).update({e for w in set(_SYMBOLS.findall(text.lower())) for e in _entries(w)})
        entries = list({*bad, *good})
        yield pa.RecordBatch.from_pydict({"entry": entries, "bad": [bad[e] for e in entries], "good": [good[e] for e in entries]}, _COUNTS)


def fit_grammar(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS, lexicon: int = LEXICON_SIZE) -> Grammar:
    """Learn a grammar from ``docs`` (doc_id, text) and ``labels`` (doc_id, toxic), where 1 means toxic.

    About ``rows`` labels are used at most, and the ``lexicon`` entries with
    most evidence.  Labels that are null or belong to no text are left out.
    Without toxic or without clean texts, every text scores 0.
    """
    chosen = hash_sample(labels.select("doc_id", F.col("toxic").cast("int").alias("label")).dropna(), "doc_id", rows)
    sample = docs.select("doc_id", "text").dropna().join(F.broadcast(chosen), "doc_id").select("text", "label").checkpoint()
    sizes = {r["label"]: r["count"] for r in sample.groupBy("label").count().collect()}
    toxic, clean = sizes.get(1, 0), sizes.get(0, 0)
    if not toxic or not clean:
        return Grammar({}, toxic, clean, (0.0, 0.0, 0.0), -30.0)
    counted = sample.mapInArrow(_counted, "entry string, bad long, good long").groupBy("entry").agg(F.sum("bad").alias("bad"), F.sum("good").alias("good"))
    # Of many rare words, some occur in toxic texts only by chance.  An entry has to be rarer by chance than one of all.
    rate, both = toxic / (toxic + clean), F.col("bad") + F.col("good")
    surprise = F.col("bad") * F.log(F.col("bad") / (both * rate)) + F.when(F.col("good") > 0, F.col("good") * F.log(F.col("good") / (both * (1 - rate)))).otherwise(0)
    tested = counted.where((F.col("bad") >= LEAST_TEXTS) & (F.col("bad") > both * rate)).withColumn("surprise", surprise).checkpoint()
    enough = math.log(max(1, tested.count()))
    top = tested.where(F.col("surprise") >= enough).orderBy(F.desc("surprise"), "entry").limit(lexicon).collect()
    grammar = Grammar({r["entry"]: (r["bad"], r["good"]) for r in top}, toxic, clean)

    def described(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [grammar.features(t, y) for t, y in zip(batch["text"], batch["label"])]
            yield pd.DataFrame({"label": batch["label"].astype(float), "x": found})

    points = sample.mapInPandas(described, "label double, x array<double>").toPandas()
    shown = [*zip(points["label"], points["x"]), *[(1.0, [0.0, 0.0, 1.0])] * KNOWN_THREATS]
    table = sample.sparkSession.createDataFrame(
        [(y, math.sqrt(clean / toxic) if y else 1.0, Vectors.dense(x)) for y, x in shown], ["label", "weight", "features"]
    ).coalesce(1)  # toxic texts are rare; unweighted, those with a single mild clause would all pass
    model = LogisticRegression(regParam=0.001, maxIter=50, weightCol="weight").fit(table)
    return Grammar(grammar.counts, toxic, clean, tuple(model.coefficients.toArray().tolist()), float(model.intercept))


def score_texts(docs: DataFrame, grammar: Grammar, text_col: str = "text", score_col: str = "toxicity") -> DataFrame:
    """``docs`` with a column for the score of each whole text; null counts as empty.

    A column of that name is replaced.
    """
    docs = docs.drop(score_col)
    at = docs.columns.index(text_col)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [grammar.score(t or "") for t in batch.column(at).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores, pa.float64())], [*batch.schema.names, score_col])

    return docs.mapInArrow(score, StructType([*docs.schema.fields, StructField(score_col, DoubleType())]))
