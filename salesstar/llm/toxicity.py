"""Score texts for toxicity with a learned lexicon, misspellings included.

The lexicon comes from labelled texts: words, and word beginnings with many
endings, that stand in toxic texts and hardly ever in clean ones, more often than chance allows among so many words.  Copies of one text
count about once, because what counts is between how many different neighbours a
word stands.
Stems match exactly; the words of the lexicon that begin with one stay beside it,
for their misspellings.  The lexicon forms a trie, which is intersected with Levenshtein automata for one
edit.  The result is a single table of states that reads all words of a text at
once and drops most of them after a few letters.

Every hit has a weight: how far the share of toxic texts among labelled texts
with such a hit exceeds their share overall.  Misspelled forms are weighed apart;
a form that stands in a clean text is an ordinary word and no hit, while all other
misspellings of the same entry keep their weight.  A window around the hit tells
abuse from quotation: a hit inside quotation marks counts less, unless the window
holds other hits outside them.  A text's score combines the weights of its hits.

Null and empty texts have no hits and score as low as any text without them.
Labels that are null, or of documents without id, teach nothing.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesstar.llm.sampling import hash_sample
from salesstar.session import stage

TRAINING_DOCUMENTS = 20_000  # most labelled texts that the lexicon is learned from
CHANCE = 0.05  # words expected in the lexicon by chance alone
ENDINGS = 3  # words that must share a stem
UNSEEN_MISSPELLING = 0.6
PURITY = 0.95
STEM_LETTERS = (4, 5, 6)
FUZZY_LETTERS = 5  # shorter words must match exactly
WINDOW_CHARS = 80
QUOTED = 0.25
THRESHOLD = 0.3
_LETTERS = 0x30000
_OPENING, _CLOSING = "\"“„«‘", "\"”“»’"


def learn_lexicon(labelled: DataFrame, base: float) -> list[tuple[str, bool]]:
    """Words, and stems that begin several words, typical of toxic texts; ``labelled`` has ``key``, ``text`` and ``toxic``.

    ``base`` is the share of toxic texts.
    """
    if not 0 < base < 1:
        return []
    words = F.filter(F.split(F.lower("text"), r"[^\p{L}\p{N}]+"), lambda w: w != "")
    listed = labelled.select("key", "toxic", words.alias("words"))
    placed = listed.select("key", "toxic", "words", F.posexplode("words").alias("at", "word")).select(
        "key", "toxic", "word", F.get("words", F.col("at") - 1).alias("before"), F.get("words", F.col("at") + 1).alias("after"))
    forms = F.array(F.struct(F.col("word").alias("form"), F.lit(False).alias("stem")), *[
        F.struct(F.substring("word", 1, n).alias("form"), F.lit(True).alias("stem")) for n in STEM_LETTERS])
    spread = placed.withColumn("f", F.explode(forms)).where("NOT f.stem OR length(word) > length(f.form)").select("*", "f.*")
    # one place per text, so neither copies nor long texts lend a word many neighbours
    place = F.min(F.struct(F.coalesce("before", F.lit("")).alias("before"), F.coalesce("after", F.lit("")).alias("after")))
    once = spread.where("toxic = 1").groupBy("key", "form", "stem").agg(place.alias("at"), F.min("word").alias("word"))
    toxic = stage(once.groupBy("form", "stem").agg(
        F.count(F.lit(1)).alias("texts"), F.count_distinct("word").alias("endings"),
        F.count_distinct("at").alias("contexts")))
    support = math.log(max(1, toxic.count()) / CHANCE) / -math.log(base)
    toxic = toxic.where((F.col("contexts") >= F.greatest(F.lit(support), F.col("texts") / 2)) & (~F.col("stem") | (F.col("endings") >= ENDINGS)))
    clean = spread.where("toxic = 0").join(toxic.select("form", "stem"), ["form", "stem"], "left_semi").groupBy("form", "stem").agg(
        F.count_distinct("key").alias("clean"))
    pure = toxic.join(clean, ["form", "stem"], "left").where(F.col("texts") / (F.col("texts") + F.coalesce("clean", F.lit(0)) + 0.5) >= PURITY)
    found = sorted((r.form, r.stem) for r in pure.select("form", "stem").collect())
    stems = sorted((f for f, stem in found if stem), key=len)
    stems = [s for i, s in enumerate(stems) if not any(s.startswith(t) for t in stems[:i])]
    return [(s, True) for s in stems] + [(w, False) for w, stem in found if not stem]


@dataclass
class Matcher:
    """The lexicon's trie intersected with Levenshtein automata, as one table of states.

    State 0 has failed.  ``accepts`` gives what a word that ends in a state
    matches: twice the number of the entry, plus one if misspelled; -1 if nothing.
    """

    lexicon: list[tuple[str, bool]]
    classes: dict[str, int] = field(default_factory=dict)
    table: np.ndarray = None
    accepts: np.ndarray = None

    def __post_init__(self):
        children, stems, words = [{}], {}, {}
        for number, (form, stem) in enumerate(self.lexicon):
            node = 0
            for letter in form:
                self.classes.setdefault(letter, len(self.classes) + 2)
                if letter not in children[node]:
                    children[node][letter] = len(children)
                    children.append({})
                node = children[node][letter]
            (stems if stem else words)[node] = number
        fuzzy = {node: number for node, number in words.items() if len(self.lexicon[number][0]) >= FUZZY_LETTERS}
        letters = [None, None, *self.classes]  # class 0 ends a word, class 1 is any other letter

        def step(state: frozenset, letter: str | None) -> frozenset:
            out = set()
            for node, errors in state:
                if errors == 0 and node in stems:
                    return frozenset({(node, 0)})  # a stem matches whatever follows
                if letter in children[node]:
                    out.add((children[node][letter], errors))
                if not errors:
                    out.add((node, 1))
                    for child in children[node].values():
                        out.add((child, 1))
                        if letter in children[child]:
                            out.add((children[child][letter], 1))
            return frozenset(out - {(n, 1) for n, e in out if e == 0})

        def accept(state: frozenset) -> int:
            ends = [2 * exact[n] for exact in (words, stems) for n, e in state if e == 0 and n in exact]
            ends += [2 * fuzzy[n] + 1 for n, e in state if e == 1 and n in fuzzy]
            ends += [2 * fuzzy[c] + 1 for n, e in state if e == 0 for c in children[n].values() if c in fuzzy]
            return min(ends, key=lambda a: (a & 1, a), default=-1)

        start = frozenset({(0, 0)})
        numbers, order, rows = {frozenset(): 0, start: 1}, [frozenset(), start], []
        for state in order:
            row = [0]
            for letter in letters[1:]:
                after = step(state, letter)
                if after not in numbers:
                    numbers[after] = len(order)
                    order.append(after)
                row.append(numbers[after])
            rows.append(row)
        self.table = np.array(rows, np.int32)
        self.accepts = np.array([accept(s) for s in order], np.int32)
        self.letters = np.array([chr(c).isalnum() for c in range(_LETTERS)], np.uint16)
        for letter, number in self.classes.items():
            self.letters[min(ord(letter), _LETTERS - 1)] = number

    def hits(self, text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start, match and end of every word of a lower-case text that the lexicon accepts."""
        points = np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32)
        kinds = np.zeros(len(points) + 2, np.uint16)
        kinds[1:-1] = self.letters[np.minimum(points, _LETTERS - 1)]
        at = np.flatnonzero((kinds[1:] > 0) & (kinds[:-1] == 0)) + 1
        starts, state, found = at - 1, np.ones(len(at), np.int32), []
        while len(at):
            kind = kinds[at]
            ended = kind == 0
            if ended.any():
                accepted = self.accepts[state[ended]]
                found.append((starts[ended][accepted >= 0], accepted[accepted >= 0], at[ended][accepted >= 0] - 1))
            state = self.table[state, kind]
            alive = state > 0
            at, starts, state = at[alive] + 1, starts[alive], state[alive]
        if not found:
            return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64)
        return tuple(np.concatenate(part) for part in zip(*found))

    def misspelled(self, text: str) -> set[str]:
        """The words of a lower-case text that the lexicon accepts only with an edit."""
        return {text[start:end] for start, match, end in zip(*(part.tolist() for part in self.hits(text))) if match & 1}

    def hits_without(self, text: str, ordinary: frozenset[str]) -> tuple[np.ndarray, np.ndarray]:
        """Start and match of the hits, but for misspelled forms that are ``ordinary`` words."""
        starts, matches, ends = self.hits(text)
        kept = [not m & 1 or text[s:e] not in ordinary for s, m, e in zip(starts.tolist(), matches.tolist(), ends.tolist())]
        return starts[np.array(kept, bool)], matches[np.array(kept, bool)]


def quoted(text: str, start: int) -> bool:
    """Whether quotation marks open before ``start`` and close after it, both within the window."""
    before, after = text[max(0, start - WINDOW_CHARS):start], text[start:start + WINDOW_CHARS]
    marks = [c for c in before if c in _OPENING or c in _CLOSING]
    opened = bool(marks) and (marks.count('"') % 2 == 1 if marks[-1] == '"' else marks[-1] in "„«‘“")
    return opened and any(c in after for c in _CLOSING)


def combine(text: str, starts: np.ndarray, matches: np.ndarray, weights: np.ndarray, rest: float) -> float:
    """The score of a text from its hits; ``rest`` is the score of a text without any."""
    inside = [quoted(text, s) for s in starts.tolist()]
    clean = 1.0 - rest
    for start, match, in_quotes in zip(starts.tolist(), matches.tolist(), inside):
        alone = in_quotes and not any(not q and abs(s - start) <= WINDOW_CHARS for s, q in zip(starts.tolist(), inside))
        clean *= 1.0 - weights[match] * (QUOTED if alone else 1.0)
    return 1.0 - clean


@dataclass
class ToxicityModel:
    matcher: Matcher
    weights: np.ndarray
    rest: float
    ordinary: frozenset[str] = frozenset()

    def score(self, text: str | None) -> float:
        text = (text or "").lower()
        starts, matches = self.matcher.hits_without(text, self.ordinary)
        return combine(text, starts, matches, self.weights, self.rest)


def fit(labelled: DataFrame, documents: int = TRAINING_DOCUMENTS) -> ToxicityModel:
    """Learn lexicon and weights from about ``documents`` distinct rows (``text``, ``toxic``), chosen by a hash; from all if fewer."""
    known = labelled.where("text IS NOT NULL AND toxic IN (0, 1)").select(F.xxhash64("text").alias("key"), "text", "toxic")
    sample = stage(hash_sample(known, "key", documents).dropDuplicates(["key"]))
    base = sample.agg(F.avg("toxic")).first()[0] or 0.0
    matcher = Matcher(learn_lexicon(sample.repartition("key"), base))
    shared = sample.sparkSession.sparkContext.broadcast(matcher)

    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            forms = {form for text in batch.column(0).to_pylist() for form in shared.value.misspelled(text.lower())}
            yield pa.RecordBatch.from_arrays([pa.array(sorted(forms), pa.string())], ["form"])

    ordinary = frozenset(r.form for r in sample.where("toxic = 0").select("text").mapInArrow(spell, "form string").distinct().collect())

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(m, t) for t, text in zip(batch.column(1).to_pylist(), batch.column(0).to_pylist())
                    for m in {*shared.value.hits_without(text.lower(), ordinary)[1].tolist()} or {-1}]
            yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], pa.int64()) for i in (0, 1)], ["match", "toxic"])

    counts = sample.select("text", F.col("toxic").cast("long")).mapInArrow(find, "match long, toxic long").groupBy("match").agg(
        F.sum("toxic").alias("toxic"), F.count(F.lit(1)).alias("n")).collect()
    seen = np.zeros((2 * len(matcher.lexicon), 2))
    rest = 0.0
    for match, toxic, n in counts:
        if match < 0:
            rest = toxic / n
        else:
            seen[match] = toxic, n
    toxic, n = seen.T
    prior = np.resize([1.0, UNSEEN_MISSPELLING], len(seen))
    weights = np.maximum(0.0, ((toxic + prior) / (n + 1) - base) / (1 - base)) if base < 1 else prior
    return ToxicityModel(matcher, np.minimum(weights, 0.999), min(rest, THRESHOLD / 2), ordinary)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``docs`` with ``score``, from 0 to 1, for its whole ``text``."""
    docs = docs.drop("score")
    names, text = docs.columns, docs.columns.index("text")
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [shared.value.score(t.as_py()) for t in batch.column(text)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores, pa.float64())], [*names, "score"])

    return docs.mapInArrow(score, docs.withColumn("score", F.lit(0.0)).schema)


def is_held_out(doc_id: Column, parts: int, part: int) -> Column:
    """Whether a document is kept from training, by the checksum of its id; never without id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % parts == part, F.lit(False))


def fit_on_labels(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """A model learned from the labelled documents that are not held out."""
    labels = labels.where("doc_id IS NOT NULL").select("doc_id", "toxic")
    return fit(docs.where(~is_held_out(F.col("doc_id"), 4, 2)).select("doc_id", "text").join(labels, "doc_id"))


def document_toxicity(spark, folder: str) -> DataFrame:
    """Every document with its toxicity score and the decision at 0.3."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    model = fit_on_labels(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return score_toxicity(docs, model).select(
        "doc_id", is_held_out(F.col("doc_id"), 4, 2).alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
