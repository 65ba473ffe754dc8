"""Toxic documents by a string-kernel support vector machine.

Two words are alike by the subsequences of three letters that they share; a
subsequence counts less the wider its letters lie apart.  Characters slipped
into an insult, or a changed ending, therefore leave it close to the original.
The machine is trained on kernel values with a set of landmark words (the
Nystroem method).  As the kernel is a sum over subsequences, the landmarks then
fold into one weight per subsequence, and a word is scored without them.

A document is as toxic as its worst word.  Labels are per document, so training
first finds the letter strings that occur in significantly many toxic documents
and hardly ever in clean ones; the words that hold them are the insults.
"""

from __future__ import annotations

import functools
import itertools
import math
import random
import re
import string
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickweave.llm.common import text_of
from clickweave.sources.tables import read_table

#: Labelled documents that the classifier is fitted on at most: toxic, clean.
SAMPLE = (1_500, 4_500)
#: Longer documents are left out of the sample (never of the scoring).
SAMPLE_CHARS = 20_000
LANDMARKS = 180
#: Words of clean documents taken at first, and added in each later round.
CLEAN_WORDS, HARD_WORDS, ROUNDS = 4_000, 1_500, 3

#: Weight of one step between letters, and the widest step.
DECAY, REACH = 0.6, 3
#: Codes of letters: the commonest have their own, all others share the last ones.
#: 0 is no letter.
LETTERS, SHARED = 77, 16
#: Longer words are scored in overlapping windows.
WINDOW = 32
#: Characters of text scored at once within a task.
BLOCK_CHARS = 6_000_000
THRESHOLD = 0.7
PUNCTUATION = string.punctuation + "«»“”…¿¡"
EDGE_START, EDGE_END = "\x02", "\x03"


@functools.cache
def alphabetic() -> np.ndarray:
    """Which characters below U+3000 are letters; all from there on count as such."""
    return np.array([chr(point).isalpha() for point in range(0x3000)])


def shared_codes(points: np.ndarray) -> np.ndarray:
    """One of the shared codes for each character, spread by a hash."""
    return (LETTERS - SHARED + 1 + (points.astype(np.uint64) * np.uint64(2_654_435_761) >> np.uint64(16)) % np.uint64(SHARED)).astype(np.int32)


class Subsequences:
    """Weighted three-letter subsequences of words over an alphabet."""

    def __init__(self, letters: str):
        self.size = LETTERS + 1
        self.codes = np.where(alphabetic(), shared_codes(np.arange(0x3000)), 0)
        for code, letter in enumerate([EDGE_START, EDGE_END, *letters][:LETTERS - SHARED], 1):
            self.codes[ord(letter)] = code

    def matrix(self, words: list[str]) -> np.ndarray:
        """Codes of the words, one per row, each between two edge marks."""
        points = np.frombuffer("".join(f"{EDGE_START}{w}{EDGE_END}" for w in words).encode("utf-32-le", "surrogatepass"), "<u4")
        codes = np.where(points < len(self.codes), self.codes[np.minimum(points, len(self.codes) - 1)], shared_codes(points))
        size = np.fromiter(map(len, words), np.int64, len(words)) + 2
        rows = np.zeros((len(words), int(size.max()) + 2 * REACH), np.int32)
        rows[np.repeat(np.arange(len(words)), size), np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)] = codes
        return rows

    def walk(self, rows: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, float]]:
        """For each pair of steps: the subsequences, which of them are made of
        letters, and their weight."""
        n = rows.shape[1] - 2 * REACH
        for a, b in itertools.product(range(1, REACH + 1), repeat=2):
            x, y, z = rows[:, :n], rows[:, a:a + n], rows[:, a + b:a + b + n]
            yield (x * self.size + y) * self.size + z, (x > 0) & (y > 0) & (z > 0), DECAY ** (a + b)

    def score(self, words: list[str], weights: np.ndarray) -> np.ndarray:
        """The weighted sum over each word's subsequences, relative to the
        word's own length in them.  ``weights`` may have several columns."""
        rows = self.matrix(words)
        total = np.zeros((len(words), *weights.shape[1:]), np.float32)
        norm = np.full(len(words), 1e-9, np.float32)
        for ids, whole, weight in self.walk(rows):
            total += weight * (weights[ids] * whole.reshape(*whole.shape, *[1] * (weights.ndim - 1))).sum(axis=1)
            norm += weight * weight * whole.sum(axis=1)
        return total / np.sqrt(norm).reshape(-1, *[1] * (weights.ndim - 1))

    def spread(self, words: list[str], shares: np.ndarray) -> np.ndarray:
        """One weight per subsequence: the words' subsequences, each word
        relative to its length and times its share."""
        rows, weights = self.matrix(words), np.zeros(self.size**3)
        steps = list(self.walk(rows))
        norm = np.sqrt(1e-9 + sum(w * w * whole.sum(axis=1) for _, whole, w in steps))
        for ids, whole, weight in steps:
            each = weight * whole * (shares / norm)[:, None]
            weights += np.bincount(ids.ravel(), each.ravel(), len(weights))
        return weights.astype(np.float32)


    def likeness(self, words: list[str], marks: list[str]) -> np.ndarray:
        """Kernel values of words by rows and marks by columns."""
        columns = []
        for at in range(0, len(marks), 30):  # a weight for each subsequence and mark: few marks at a time
            own = np.stack([self.spread([m], np.ones(1)) for m in marks[at:at + 30]], axis=1)
            columns.append(np.concatenate([self.score(words[i:i + 500], own) for i in range(0, len(words), 500)]))
        return np.concatenate(columns, axis=1).astype(float)


@dataclass
class Classifier:
    letters: str
    weights: np.ndarray
    #: The margin at which the score is THRESHOLD.
    middle: float

    def words(self, words: list[str]) -> np.ndarray:
        """The margin of each word.  A word with other characters among its
        letters is also read without them, and long words count by their worst
        window."""
        if not words:
            return np.zeros(0, np.float32)
        kernel, out = Subsequences(self.letters), np.full(len(words), -np.inf, np.float32)
        parts, of = [], []
        for i, word in enumerate(words):
            word = word.strip(PUNCTUATION)
            forms = [word] if word.isalpha() else [word, "".join(filter(str.isalpha, word))]
            for form in forms:
                cut = windows(form)
                parts += cut
                of += [i] * len(cut)
        order = np.argsort(np.fromiter(map(len, parts), np.int64, len(parts)), kind="stable")
        of = np.array(of)
        for some in np.array_split(order, len(order) // 8_000 + 1):  # words of like length: little padding
            np.maximum.at(out, of[some], kernel.score([parts[i] for i in some], self.weights))
        return out

    def texts(self, texts: pa.Array) -> np.ndarray:
        """The score of each text, from 0 to 1."""
        split = pc.ascii_split_whitespace(pc.utf8_lower(texts))
        flat = split.flatten()
        words = pc.dictionary_encode(flat)
        bounds = split.offsets.to_numpy() - split.offsets[0].as_py()
        margins = np.append(self.words(words.dictionary.to_pylist())[words.indices.to_numpy()], -np.inf)
        best = np.maximum.reduceat(margins, bounds[:-1]) if len(texts) else np.zeros(0)
        best[bounds[:-1] == bounds[1:]] = -np.inf
        # Letters written one by one are read as a word, too, within one text.
        single, edge = np.concatenate(([False], pc.utf8_length(flat).to_numpy() == 1, [False])), np.zeros(len(flat) + 1, bool)
        edge[bounds] = True
        starts, stops = single[1:] & (edge | ~single[:-1]), single[:-1] & (edge | ~single[1:])
        runs = [(a, b) for a, b in zip(np.flatnonzero(starts).tolist(), np.flatnonzero(stops).tolist(), strict=True) if b - a >= 4]
        joined = self.words(["".join(flat.slice(a, b - a).to_pylist()) for a, b in runs])
        np.maximum.at(best, np.searchsorted(bounds, [a for a, _ in runs], side="right") - 1, joined)
        return 1 / (1 + np.exp(-np.clip(math.log(THRESHOLD / (1 - THRESHOLD)) + 12 * (best.astype(float) - self.middle), -50, 50)))


def windows(word: str) -> list[str]:
    """A long word, or a sentence written without blanks, in overlapping parts."""
    return [word[at:at + WINDOW] for at in range(0, max(1, len(word) - WINDOW // 2), WINDOW // 2)]


def words_in(text: str) -> set[str]:
    """Different words in lower case, without punctuation around them, long ones in parts."""
    return {part for w in re.split("[ \t-\r]+", text.lower()) for part in windows(w.strip(PUNCTUATION))} - {""}


def without_copies(documents: list[tuple[set[str], bool]]) -> list[tuple[set[str], bool]]:
    """Drop near copies, whose common words would otherwise look significant.
    Documents are copies when one of eight triples of minimum hashes agrees."""
    seen, kept = set(), []
    for words, bad in documents:
        hashes = np.fromiter((zlib.crc32(w.encode("utf-8", "surrogatepass")) for w in words), np.uint64, len(words))
        least = [int((hashes * np.uint64(2 * n + 0x9E3779B1) % np.uint64(4_294_967_291)).min()) for n in range(24)] if words else [0] * 24
        keys = {(n, *least[n:n + 3]) for n in range(0, 24, 3)}
        if not keys & seen:
            kept.append((words, bad))
        seen |= keys
    return kept


def strings_of(word: str) -> set[str]:
    """Strings of 4 to 6 characters, with marks for the edges of the word."""
    marked = f"^{word}$"
    return {marked[i:i + n] for n in (4, 5, 6) for i in range(len(marked) - n + 1)}


def telling_strings(toxic: list[set[str]], clean: list[set[str]]) -> set[str]:
    """Strings that occur in so many toxic documents, and so rarely in clean
    ones, that chance hardly explains one of them."""
    of_word = {word: strings_of(word) for word in set().union(*toxic)}
    hits = Counter(itertools.chain.from_iterable(set().union(*(of_word[w] for w in words)) for words in toxic if words))
    often, others = {s for s, n in hits.items() if n >= 3}, Counter()
    for word, n in Counter(itertools.chain.from_iterable(clean)).items():
        for s in strings_of(word) & often:
            others[s] += n
    share = len(toxic) / max(1, len(toxic) + len(clean))
    by_total = Counter(hits[s] + others[s] for s in often)
    least = next((n for n in range(3, len(toxic) + 1) if sum(by_total[m] * share**m for m in range(n, n + 50)) < 0.01), len(toxic) + 1)
    return {s for s in often if hits[s] >= least and others[s] <= 0.02 * hits[s]}


def train_words(letters: str, bad: list[str], clean: list[str]) -> np.ndarray:
    """Weights of subsequences that tell ``bad`` words from ``clean`` ones."""
    kernel, draw = Subsequences(letters), random.Random(1)
    slipped = [w[:i] + draw.choice(".-*_") + w[i:] for w in bad if len(w) > 3 for i in [draw.randrange(1, len(w))]]
    rows = bad + slipped
    some = draw.sample(clean, min(CLEAN_WORDS, len(clean)))
    weights = np.zeros(0)
    for _ in range(ROUNDS):
        marks = draw.sample(bad, min(2 * LANDMARKS // 3, len(bad))) + some[-LANDMARKS // 3:]
        words, sides = rows + some, np.array([1.0] * len(rows) + [-1.0] * len(some))
        near, among = kernel.likeness(words, marks), kernel.likeness(marks, marks)
        values, vectors = np.linalg.eigh((among + among.T) / 2)
        root = vectors / np.sqrt(np.maximum(values, 1e-4))
        found = squared_hinge(np.column_stack([near @ root, np.ones(len(words))]), sides)
        # The constant is spread over the subsequence weights' level by the threshold chosen later.
        weights = kernel.spread(marks, root @ found[:-1])
        level = np.concatenate([kernel.score(clean[i:i + 8_000], weights) for i in range(0, len(clean), 8_000)]) if clean else np.zeros(0)
        hard = [clean[i] for i in np.argsort(-level)[:HARD_WORDS]]
        some = list(dict.fromkeys(some + hard))
    return weights


def squared_hinge(x: np.ndarray, y: np.ndarray, penalty: float = 1e-3) -> np.ndarray:
    """A linear support vector machine with squared hinge loss, both classes
    weighing the same, by Newton steps."""
    weight = np.where(y > 0, 0.5 / max(1, (y > 0).sum()), 0.5 / max(1, (y < 0).sum()))
    found = np.zeros(x.shape[1])
    for _ in range(30):
        inside = y * (x @ found) < 1
        a, w = x[inside], weight[inside]
        new = np.linalg.solve(a.T @ (a * w[:, None]) + penalty * np.eye(x.shape[1]), a.T @ (w * y[inside]))
        if np.allclose(new, found, atol=1e-6):
            break
        found = new
    return found


def fit(texts: list[str], toxic: list[bool]) -> Classifier:
    """A classifier from labelled documents that fit in memory."""
    known = without_copies([(words_in(text), bad) for text, bad in zip(texts, toxic, strict=True)])
    worst, good = ([words for words, bad in known if bad is side] for side in (True, False))
    clean = set().union(*good)
    common = Counter(itertools.chain.from_iterable(set().union(*worst, clean))).most_common()
    letters = "".join(c for c, _ in common if c.isalpha() and ord(c) < 0x3000)[:LETTERS - SHARED - 2]
    telling = telling_strings(worst, good)
    bad = sorted(w for w in set().union(*worst) - clean if strings_of(w) & telling)
    if not bad:
        return Classifier(letters, np.zeros((LETTERS + 1)**3, np.float32), 1.0)
    model = Classifier(letters, train_words(letters, bad, sorted(clean)), 0.0)
    words = sorted(set().union(*(w for w, _ in known)))
    level = dict(zip(words, model.words(words).tolist(), strict=True))
    high, low = ([max((level[w] for w in words), default=-1.0) for words in side] for side in (worst, good))
    model.middle = best_cut(np.sort(low), np.sort(high))
    return model


def best_cut(low: np.ndarray, high: np.ndarray) -> float:
    """The middle of the gap that parts the two sides with the fewest errors;
    a clean document above it counts three times as much as a toxic one below."""
    levels = np.unique(np.concatenate((low, high, [low.min(initial=high.min()) - 1])))
    middle = (levels[:-1] + levels[1:]) / 2
    errors = np.searchsorted(high, middle) / len(high) + 3 * (len(low) - np.searchsorted(low, middle)) / max(1, len(low))
    best = np.flatnonzero(errors <= errors.min() + 1e-12)
    return float(middle[best[np.argmax(np.diff(levels)[best])]])


def sample_labelled(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "toxic") -> DataFrame:
    """At most ``SAMPLE`` labelled documents (text, toxic), chosen by the hash
    of their key.  The keys are picked from the labels alone."""
    picked = [labels.where(F.col(label) == side).select(F.col(key), (F.col(label) == 1).alias("toxic")).dropDuplicates([key])
              .orderBy(F.xxhash64(key), key).limit(most) for side, most in zip((1, 0), SAMPLE, strict=True)]
    return (docs.select(key, F.col(text).alias("text")).where(F.length("text") <= SAMPLE_CHARS)
            .join(F.broadcast(picked[0].union(picked[1])), key).select("text", "toxic"))


def score(docs: DataFrame, model: Classifier, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key`` and ``score`` of every row.  A null text is an empty one; texts
    without words score near 0.  Only the two named columns are read."""
    kind = docs.schema[key].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chars = np.cumsum(pc.binary_length(batch.column(1)).to_numpy()) // BLOCK_CHARS
            for rows in np.split(np.arange(len(batch)), np.flatnonzero(np.diff(chars)) + 1):
                if len(rows):
                    some = batch.slice(rows[0], len(rows))
                    yield pa.RecordBatch.from_arrays([some.column(0), pa.array(model.texts(some.column(1)))], names=[key, "score"])

    return docs.select(key, text_of(text).alias("text")).mapInArrow(run, f"`{key}` {kind}, score double")


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """The toxicity of every document, by a model that has seen no label of the
    third of the documents that is held out for judging it."""
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(3)) == 1
    docs = read_table(spark, root, "documents")
    known = sample_labelled(docs, read_table(spark, root, "labels").where(~held_out)).toArrow()
    model = fit(known["text"].to_pylist(), known["toxic"].to_pylist())
    return score(docs, model).select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
