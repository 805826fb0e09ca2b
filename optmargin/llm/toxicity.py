"""Toxicity of documents by a support vector machine over a string kernel.

The kernel compares two words by the three-letter subsequences they share; a
gap between the letters makes a match weaker, not void. So a disguised insult,
with characters put in, doubled or left out, stays close to the plain one. A
sentence is as similar to a word as its most similar word is.

A Nyström approximation makes the machine linear: landmarks, one for each group
of similar words that set toxic documents apart, stand for the whole space, and
a sentence becomes its similarities to them. The labels are those of whole documents, so each
document is represented by the sentence that looks most toxic, chosen anew
while training. A document's score is that of its worst sentence. How much of
the whole text belongs to each group of words counts too: several such words
tell more than one.

Learning reads a bounded sample of labelled documents, :data:`SAMPLE` rows.
Scoring reads every text whole.

Defined results: a null or empty text scores as one without any similar word;
rows that repeat score alike; without labels of both kinds every score is 0.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from optmargin.llm.tables import stored, texts
from optmargin.llm.word_blocks import Vocabulary

SAMPLE = 20_000
STEM = 3, 16  # letters; a stem is the start of a word or all of it
STEMS_HELD = 300_000  # that a task counts at a time
# A word that has nothing to do with toxicity reaches this log-likelihood ratio less than once in 100,000 times.
LEAST_RATIO = 20
LEAST_ODDS = 3  # how much more often a landmark's stem is in toxic texts than in clean ones
SAME_GROUP = 0.6  # similarity from which one landmark stands for two stems
LETTERS = 3  # of a subsequence
DECAY = 0.5  # for each character that a subsequence spans
LEAST_SIMILARITY = 0.45  # below it, two words have nothing in common
# Words are compared if they have so much of a landmark's pairs of neighbouring letters, up to GAP characters apart.
SHARED_PAIRS = 0.75
GAP = 3
WINDOW = 48  # characters; longer words are compared by overlapping windows
PAIRS = 5_000  # pairs of words that are compared at a time; bounds the memory of a task
LEAST_HASHES = 4
SHARE_WORDS = 50
SENTENCES = 4  # of each document that take part in learning
PENALTY = 1.0  # of a wrongly placed sentence
HELD_CHARS = 8_000_000  # of the texts whose words are compared together, and the last text's
HITS = 10_000  # words with a similarity whose features are held at a time, and the rest of their text's
FITTED_ROWS = 1024  # that the driver spreads out at a time

WORD = re.compile(r"[^\W\d_]{3,}")
START = "^"  # no letter: what begins like a stem is closer to it than what ends like it
MARKS = re.compile(r"[\W_]+")
SPACED = re.compile(r"(?<!\S)(?:\w ){2,}\w(?!\S)")


class Model(NamedTuple):
    landmarks: list[str]
    weights: np.ndarray  # of a sentence's features
    bias: float
    slope: float
    offset: float


def split_words(text: str) -> list[str]:
    """Words in lower case; letters set apart by single blanks are one word."""
    return SPACED.sub(lambda found: found[0].replace(" ", ""), text.lower()).split()


def _codes(words: list[str]) -> np.ndarray:
    """Words as rows of character codes, padded with values that match nothing."""
    width = max(map(len, words), default=0)
    codes = np.zeros((len(words), width), np.uint32)
    if width:
        codes = np.array(words, f"<U{width}").view(np.uint32).reshape(len(words), width).copy()
    return codes


def _stem_codes(stems: list[str]) -> np.ndarray:
    """Stems as rows of codes, each after the mark of a word's start."""
    return _codes([START + stem for stem in stems])


def kernel(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The subsequence kernel of each row of ``a`` with the same row of ``b``."""
    match = ((a[:, :, None] == b[:, None, :]) & (a[:, :, None] != 0)).astype(np.float32) * np.float32(DECAY**2)
    inner = match
    for _ in range(LETTERS - 1):
        # Sum over all earlier pairs of positions, each character in between halving a term.
        total = inner.copy()
        for k in range(1, total.shape[1]):
            total[:, k] += DECAY * total[:, k - 1]
        for k in range(1, total.shape[2]):
            total[:, :, k] += DECAY * total[:, :, k - 1]
        inner = np.zeros_like(match)
        inner[:, 1:, 1:] = match[:, 1:, 1:] * total[:, :-1, :-1]
    return inner.sum((1, 2))


def _kernels(a: np.ndarray, b: np.ndarray, rows: np.ndarray, others: np.ndarray) -> np.ndarray:
    """The kernel of chosen rows of ``a`` with chosen rows of ``b``, some at a time."""
    parts = (slice(k, k + PAIRS) for k in range(0, len(rows), PAIRS))
    return np.concatenate([np.zeros(0, np.float32), *(kernel(a[rows[part]], b[others[part]]) for part in parts)])


def _self_kernel(codes: np.ndarray) -> np.ndarray:
    """Square root of each row's kernel with itself."""
    every = np.arange(len(codes))
    return np.sqrt(_kernels(codes, codes, every, every))


def _letter_pairs(codes: np.ndarray, gap: int) -> np.ndarray:
    """The set of pairs of characters up to ``gap`` apart in each row, as 256 bits by a hash of the pair."""
    found = np.zeros((4, len(codes)), np.uint64)
    for apart in range(1, min(gap + 1, codes.shape[1])):
        a, b = codes[:, :-apart], codes[:, apart:]
        pair = ((a * np.uint32(2654435761) + b) * np.uint32(2246822519)) >> np.uint32(24)
        bit = np.where((a != 0) & (b != 0), np.uint64(1) << (pair & 63).astype(np.uint64), np.uint64(0))
        for part in range(4):
            found[part] |= np.bitwise_or.reduce(np.where(pair >> 6 == part, bit, np.uint64(0)), axis=1)
    return found


def similarities(words: list[str], landmarks: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Normalised kernel of words, without punctuation, with landmarks, for the words that have any.

    Returns each word's row in the table, whose first row is all zero.
    """
    step = WINDOW // 2
    pieces, owners = [], []
    for k, word in enumerate(words):
        word = START + MARKS.sub("", word)
        for start in range(0, max(1, len(word) - step), step) if len(word) > WINDOW else (0,):
            pieces.append(word[start : start + WINDOW])
            owners.append(k)
    marks = _stem_codes(landmarks)
    mark_pairs = _letter_pairs(marks, 1)
    enough = SHARED_PAIRS * np.bitwise_count(mark_pairs).sum(0)
    mark_norm = np.sqrt(kernel(marks, marks))
    lengths = np.fromiter(map(len, pieces), np.int64, len(pieces))
    order = np.argsort(lengths, kind="stable")
    table, rows = [np.zeros((1, len(landmarks)), np.float32)], np.zeros(len(pieces), np.int64)
    filled = 1
    chunk = 4 * PAIRS
    for first in range(0, len(order), chunk):
        here = order[first : first + chunk]
        here = here[lengths[here] >= LETTERS]
        if not len(here):
            continue
        codes = _codes([pieces[k] for k in here])
        pairs = _letter_pairs(codes, GAP)
        shared = sum(np.bitwise_count(pairs[part][:, None] & mark_pairs[part]) for part in range(4))
        word, mark = np.nonzero(shared >= enough)
        value = np.concatenate(
            [np.zeros(0, np.float32)]
            + [
                kernel(codes[word[k : k + PAIRS]], marks[mark[k : k + PAIRS]])
                for k in range(0, len(word), PAIRS)
            ]
        )
        some = np.flatnonzero(value > 0)
        word, mark, value = word[some], mark[some], value[some]
        own, back = np.unique(word, return_inverse=True)
        norm = np.concatenate(
            [np.zeros(0, np.float32)]
            + [np.sqrt(kernel(x, x)) for x in (codes[own[k : k + PAIRS // 4]] for k in range(0, len(own), PAIRS // 4))]
        )
        value = value / (norm[back] * mark_norm[mark])
        near = np.flatnonzero(value >= LEAST_SIMILARITY)
        found, back = np.unique(word[near], return_inverse=True)
        part = np.zeros((len(found), len(landmarks)), np.float32)
        part[back, mark[near]] = value[near]
        rows[here[found]] = filled + np.arange(len(found))
        table.append(part)
        filled += len(found)
    whole = np.concatenate(table)
    owner = np.array(owners, np.int64)
    long = np.unique(owner[1:][owner[1:] == owner[:-1]])
    if len(long):  # a long word is as similar as its most similar window
        joined = [whole[rows[np.searchsorted(owner, k) : np.searchsorted(owner, k, "right")]].max(0) for k in long]
        rows[np.searchsorted(owner, long)] = len(whole) + np.arange(len(long))
        whole = np.concatenate([whole, np.stack(joined)])
    return rows[np.searchsorted(owner, np.arange(len(words)))], whole


def sentence_features(texts: Iterable[str], landmarks: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The number of the text and the features of each sentence that has any, in order of texts, some texts at a time.

    Features are the sentence's similarities, then how much of the whole text is words of each landmark's group, per
    :data:`SHARE_WORDS` words.
    """
    held, size, number = [], 0, 0
    for text in texts:
        held.append(text)
        size += len(text)
        if size >= HELD_CHARS:
            yield from ((number + document, features) for document, features in _some_features(held, landmarks))
            held, size, number = [], 0, number + len(held)
    yield from ((number + document, features) for document, features in _some_features(held, landmarks))


def _some_features(texts: list[str], landmarks: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """:func:`sentence_features` of texts that share one table of words."""
    vocabulary = Vocabulary()
    vocabulary.add_texts(texts, split_words)
    words, places = vocabulary.finish()
    words = words.to_pylist()
    row, table = similarities(words, landmarks)
    hits = np.flatnonzero((row > 0)[places])
    if not len(hits):
        return
    ends = np.fromiter((word[-1] in ".!?" for word in words), bool, len(words))
    # Texts can hold millions of words: only words with a similarity get more than a small number each.
    text = np.searchsorted(np.cumsum(vocabulary.sizes), hits, "right")
    sentence = np.cumsum(ends[places], dtype=np.int32)[hits] - ends[places[hits]]
    own = row[places[hits]]
    lengths = np.array(vocabulary.sizes)
    # Features take much room, so they are worked out for a few whole texts at a time.
    begins = np.flatnonzero(np.r_[True, text[1:] != text[:-1]])
    cuts = np.searchsorted(begins, np.arange(0, len(hits), HITS))
    cuts = np.unique(np.r_[begins[cuts[cuts < len(begins)]], len(hits)])
    for first, after in zip(cuts[:-1], cuts[1:]):
        yield _features(text[first:after], sentence[first:after], table[own[first:after]], lengths)


def _features(text: np.ndarray, sentence: np.ndarray, found: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Features of the sentences of some texts from the similarities ``found`` of their words."""
    starts = np.flatnonzero(np.r_[True, (text[1:] != text[:-1]) | (sentence[1:] != sentence[:-1])])
    best = np.maximum.reduceat(found, starts, axis=0)
    own, back = np.unique(text[starts], return_inverse=True)
    sums = np.add.reduceat(np.where(found >= SAME_GROUP, found, 0), np.searchsorted(text, own), axis=0)
    # A short text counts as a longer one: a single hit in it is no habit.
    share = sums * (SHARE_WORDS / (lengths[own] + SHARE_WORDS))[:, None].astype(np.float32)
    return text[starts], np.concatenate([best, share[back]], axis=1)


def stem_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The number of toxic and of clean texts with each stem, in parts, given ``text, toxic``."""

    def counted() -> pa.RecordBatch:
        stems = list(set(counts[0]) | set(counts[1]))
        columns = [pa.array(stems, pa.string()), *(pa.array([counts[k][x] for x in stems], pa.int64()) for k in (1, 0))]
        return pa.RecordBatch.from_arrays(columns, ["stem", "t", "c"])

    counts = Counter(), Counter()
    for batch in batches:
        for text, toxic in zip(batch.column(0), batch.column(1).to_pylist(), strict=True):
            counts[toxic].update(
                {word[:k] for word in set(WORD.findall(text.as_py().lower())) for k in range(STEM[0], min(len(word), STEM[1]) + 1)}
            )
            if len(counts[0]) + len(counts[1]) > STEMS_HELD:
                yield counted()
                counts = Counter(), Counter()
    yield counted()


def telling_stems(sample: DataFrame) -> list[str]:
    """Stems that set toxic documents apart, surest first, given ``text, toxic``.

    A log-likelihood ratio ranks the stems. It grows with the sample for all of them alike, so their order does not
    depend on its size.
    """
    all_toxic, all_texts = sample.agg(F.coalesce(F.sum("toxic"), F.lit(0)), F.count("*")).first()
    all_clean = all_texts - all_toxic
    if not all_toxic or not all_clean:
        return []
    t, c, share = F.col("t"), F.col("c"), all_toxic / all_texts

    def term(seen: Column, expected: Column) -> Column:
        return F.when(seen > 0, seen * F.log(seen / expected)).otherwise(0.0)

    ratio = 2 * (
        term(t, (t + c) * share)
        + term(c, (t + c) * (1 - share))
        + term(all_toxic - t, (all_texts - t - c) * share)
        + term(all_clean - c, (all_texts - t - c) * (1 - share))
    )
    found = (
        sample.select("text", F.col("toxic").cast("int"))
        .mapInArrow(stem_counts, "stem string, t long, c long")
        .groupBy("stem")
        .agg(F.sum("t").alias("t"), F.sum("c").alias("c"))
        .where((t > 3) & (t * all_clean > LEAST_ODDS * c * all_toxic))
        .select("stem", ratio.alias("ratio"))
        .where(F.col("ratio") >= LEAST_RATIO)
        .orderBy(F.desc("ratio"), F.desc(F.length("stem")), "stem")
    )
    return [row.stem for row in found.collect()]


def find_landmarks(sample: DataFrame) -> list[str]:
    """One stem for each group of similar ones that set toxic documents apart, given ``text, toxic``.

    Toxic texts without any landmark are searched again on their own, where rarer words stand out, until all have one
    or share no telling word.
    """
    landmarks, left = [], sample
    while True:
        stems = [*landmarks, *telling_stems(left)]
        codes, known = _stem_codes(stems), len(landmarks)
        norm = _self_kernel(codes)
        others = np.arange(len(stems))
        while len(others):
            best = others[0]
            if best >= known:
                landmarks.append(stems[best])
            alike = _kernels(codes, codes, others, np.full(len(others), best)) / (norm[others] * norm[best])
            nested = [stems[k].startswith(stems[best]) or stems[best].startswith(stems[k]) for k in others]
            others = others[((alike < SAME_GROUP) & ~np.array(nested)) | ((others < known) & (others > best))]
        if len(landmarks) == known:
            return landmarks
        has_one = F.lower("text").rlike(rf"(?<!\p{{L}})({'|'.join(landmarks)})")
        left = sample.where((F.col("toxic") == 0) | ~has_one)


class Rows(NamedTuple):
    """Features of many sentences, without the zeros: the row, column and value of each."""

    row: np.ndarray
    column: np.ndarray
    value: np.ndarray
    size: int

    def margins(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.row, self.value * weights[self.column], self.size)

    def sums(self, chosen: np.ndarray, y: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        """``X'X`` and ``X'y`` over the chosen rows, each with a 1 at its end; few rows are spread out at a time."""
        matrix, vector = np.zeros((width + 1, width + 1)), np.zeros(width + 1)
        matrix[-1, -1], vector[-1] = chosen.sum(), y[chosen].sum()
        filled = np.unique(self.row[chosen[self.row]])
        for start in range(0, len(filled), FITTED_ROWS):
            rows = filled[start : start + FITTED_ROWS]
            first, after = np.searchsorted(self.row, rows[0]), np.searchsorted(self.row, rows[-1], "right")
            here = np.arange(first, after)[chosen[self.row[first:after]]]
            x = np.zeros((len(rows), width))
            x[np.searchsorted(rows, self.row[here]), self.column[here]] = self.value[here]
            matrix[:-1, :-1] += x.T @ x
            matrix[:-1, -1] += x.sum(0)
            vector[:-1] += x.T @ y[rows]
        matrix[-1, :-1] = matrix[:-1, -1]
        return matrix, vector


def fit_machine(features: Rows, chosen: np.ndarray, labels: np.ndarray, ridge: np.ndarray) -> tuple[np.ndarray, float]:
    """Weights and bias with the least squared hinge loss over the chosen rows, by Newton's method.

    ``ridge`` is the kernel matrix of the landmarks: it measures the weights in the kernel's space.
    """
    width = len(ridge)
    y = np.where(labels > 0, 1.0, -1.0)
    size = np.zeros((width + 1, width + 1))
    size[:-1, :-1], size[-1, -1] = ridge, 1e-6
    w = np.zeros(width + 1)
    for _ in range(30):
        matrix, vector = features.sums(chosen & (y * (features.margins(w) + w[-1]) < 1), y, width)
        new = np.linalg.solve(size + 2 * PENALTY * matrix, 2 * PENALTY * vector)
        if np.allclose(new, w, atol=1e-8):
            break
        w = new
    return w[:-1], float(w[-1])


def fit_sigmoid(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Slope and offset that turn margins into chances of label 1."""
    x = np.c_[margins, np.ones(len(margins))]
    w = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        hessian = x.T @ (x * (p * (1 - p))[:, None]) + 1e-3 * np.eye(2)
        w = w - np.linalg.solve(hessian, x.T @ (p - labels) + 1e-3 * w)
    return float(w[0]), float(w[1])


def without_near_copies(labelled: DataFrame) -> DataFrame:
    """One of each group of near copies with one label, given ``doc_id, text, toxic``.

    Otherwise their words would seem to be as telling as those that many different documents share. Near copies have
    all but one of their :data:`LEAST_HASHES` least sentence hashes in common. Texts with fewer sentences must have all.
    """
    sentences = F.filter(F.transform(F.split("text", "[.!?\\n]+"), lambda x: F.trim(x)), lambda x: x != "")
    least = F.slice(F.array_sort(F.array_distinct(F.transform(sentences, lambda x: F.xxhash64(x)))), 1, LEAST_HASHES)
    once = stored(
        labelled.withColumn("least", least)
        .groupBy(F.xxhash64("least").alias("name"), "toxic")
        .agg(F.min_by(F.struct("doc_id", "text", "least"), "doc_id").alias("row"))
        .select("row.*", "toxic", "name"),
        "different_texts",
    )
    all_but_one = F.transform("least", lambda x: F.xxhash64(F.array_remove("least", x)))
    keys = F.when(F.size("least") < LEAST_HASHES, F.array("name")).otherwise(all_but_one)
    first = (
        once.select("toxic", F.struct("doc_id", "name", F.size(keys).alias("keys")).alias("row"), F.explode(keys).alias("key"))
        .groupBy("toxic", "key")
        .agg(F.min("row").alias("row"))
        .groupBy("toxic", "row")
        .count()
        .where("count = row.keys")
        .select("toxic", "row.doc_id", "row.name")
    )
    return once.join(F.broadcast(first), ["toxic", "doc_id", "name"]).select("doc_id", "text", "toxic")  # bounded by the sample


def learn(documents: DataFrame, labels: DataFrame) -> Model | None:
    """Fit the machine to documents whose ``doc_id`` has a label ``toxic``."""
    chosen = (
        labels.where("toxic in (0, 1) and doc_id is not null")
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(SAMPLE)
    )
    labelled = texts(documents).join(F.broadcast(chosen), "doc_id")  # at most SAMPLE rows
    sample = stored(without_near_copies(labelled), "labelled_texts")
    landmarks = find_landmarks(sample)
    if not landmarks:
        return None

    def rows_of(batch: pa.RecordBatch, rows: np.ndarray, features: np.ndarray) -> pa.RecordBatch:
        sentence, column = np.nonzero(features)
        ends = pa.array(np.searchsorted(sentence, np.arange(len(rows) + 1)), pa.int32())
        lists = [
            pa.ListArray.from_arrays(ends, x)
            for x in (pa.array(column, pa.int32()), pa.array(features[sentence, column], pa.float32()))
        ]
        own = [batch.column(k).take(pa.array(rows)) for k in (0, 2)]
        return pa.RecordBatch.from_arrays([*own, *lists], ["doc_id", "toxic", "columns", "values"])

    def worst(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            none = np.ones(batch.num_rows, bool)  # without any similar word
            for document, features in sentence_features((text.as_py() for text in batch.column(1)), landmarks):
                order = np.lexsort((-features.sum(1), document))
                first = np.searchsorted(document[order], document[order])
                order = order[np.arange(len(order)) - first < SENTENCES]
                none[document] = False
                yield rows_of(batch, document[order], features[order])
            rest = np.flatnonzero(none)
            yield rows_of(batch, rest, np.zeros((len(rest), 1)))

    # At most SENTENCES for each row of the sample, and only their few features that are not 0.
    found = (
        sample.select("doc_id", "text", F.col("toxic").cast("int"))
        .mapInArrow(worst, "doc_id long, toxic int, columns array<int>, values array<float>")
        .toArrow()
        .combine_chunks()
    )
    y = found.column("toxic").to_numpy()
    if len(set(y.tolist())) < 2:
        return None
    document = np.unique(found.column("doc_id").to_numpy(), return_inverse=True)[1]
    columns, values = (found.column(name).combine_chunks() for name in ("columns", "values"))
    row = np.repeat(np.arange(len(y)), columns.value_lengths().to_numpy())
    x = Rows(row, columns.flatten().to_numpy(), values.flatten().to_numpy().astype(np.float64), len(y))
    marks = _stem_codes(landmarks)
    pairs = np.indices((len(landmarks), len(landmarks))).reshape(2, -1)
    matrix = _kernels(marks, marks, *pairs).reshape(len(landmarks), -1).astype(np.float64)
    norm = np.sqrt(np.diag(matrix))
    values, vectors = np.linalg.eigh(matrix / norm[:, None] / norm[None, :])
    # For a sentence and for its whole text; the least directions are held up, as they are mostly noise.
    ridge = np.kron(np.eye(2), (vectors * np.maximum(values, 1e-2)) @ vectors.T)

    def one_each() -> np.ndarray:
        """The sentence that looks most toxic of each document."""
        order = np.lexsort((-margins, document))
        chosen = np.zeros(len(y), bool)
        chosen[order[np.r_[True, np.diff(document[order]) > 0]]] = True
        return chosen

    margins = x.margins(np.ones(len(ridge)))
    for _ in range(4):  # the sentence that stands for a document depends on the machine, and the other way round
        weights, bias = fit_machine(x, one_each(), y, ridge)
        margins = x.margins(weights) + bias
    chosen = one_each()
    slope, offset = fit_sigmoid(np.maximum(margins[chosen], bias), y[chosen])
    return Model(landmarks, weights, bias, slope, offset)


def score(documents: DataFrame, model: Model | None) -> DataFrame:
    """Add the column ``score``, from 0 to 1: the chance that a document is toxic."""
    if model is None:
        return documents.withColumn("score", F.lit(0.0))

    @F.arrow_udf(DoubleType())
    def worst_sentence(text: pa.Array) -> pa.Array:
        margins = np.full(len(text), model.bias)
        for document, features in sentence_features((one.as_py() for one in text), model.landmarks):
            np.maximum.at(margins, document, features @ model.weights + model.bias)
        return pa.array(1 / (1 + np.exp(-np.clip(model.slope * margins + model.offset, -30, 30))))

    return documents.withColumn("score", worst_sentence(F.coalesce("text", F.lit(""))))
