"""Toxic text by compression distance: which of two zstandard dictionaries fits a text's words better?

One dictionary holds what ordinary text is made of. The other has, before the
same content, the words and word beginnings that toxic documents use far more
often than ordinary ones. Each word of a text is compressed with both, and the
bytes that the toxic dictionary saves tell how toxic it is. How many words save
how much becomes a score through thresholds calibrated on the labelled documents.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain, compress
from zlib import crc32

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.llm.staging import staged

ORDINARY_BYTES = 8192
TOXIC_BYTES = 4096
# Known bytes before each word: without them a short word would be stored as it is, whatever the dictionary.
LEAD_BYTES = 32
# Zstandard starts no match in the last 8 bytes of its input, so these follow each word.
TAIL = b" " * 8
# Binary logarithm of the places in a dictionary that are tried for each match.
SEARCH_LOG = 8
# Words whose savings are remembered, and the longest of them.
KNOWN_WORDS = 100_000
KNOWN_BYTES = 64
# Log-likelihood ratio from which a word beginning is taken as a mark of toxic text.
LEAST_EVIDENCE = 20.0
# How many times as common a mark is in toxic documents as in ordinary ones: with enough documents, the least difference is evidence.
LEAST_RATIO = 4.0
# Log-likelihood ratio that each further mark must add where several longer ones replace a shorter one.
SPLIT_EVIDENCE = 5.0
# Marks of fewer bytes save little alone, so the dictionary also holds the toxic words that begin with them.
SHORT_MARK = 5
SAVINGS = (2, 3, 4, 5, 6, 8)
#: The score from which a document counts as toxic.
TOXIC_SCORE = 0.7


def words_of(text: str | None) -> list[bytes]:
    return (text or "").lower().encode().split()


def evidence(toxic: np.ndarray, ordinary: np.ndarray, n_toxic: int, n_ordinary: int) -> np.ndarray:
    """Log-likelihood ratio of document counts; 0 where ordinary documents have the larger share."""

    def fit(count, total, share):
        share = np.clip(share, 1e-9, 1 - 1e-9)
        return count * np.log(share) + (total - count) * np.log(1 - share)

    both = (toxic + ordinary) / (n_toxic + n_ordinary)
    apart = fit(toxic, n_toxic, toxic / n_toxic) + fit(ordinary, n_ordinary, ordinary / n_ordinary)
    ratio = 2 * (apart - fit(toxic, n_toxic, both) - fit(ordinary, n_ordinary, both))
    return np.where(toxic * n_ordinary > ordinary * n_toxic, ratio, 0.0)


def telling_openings(words: list[list[bytes]], toxic: np.ndarray) -> dict[bytes, float]:
    """Word beginnings of any length, up to whole words, that toxic documents use far more often, with their evidence."""
    n_toxic, n_ordinary = int(toxic.sum()), int((~toxic).sum())
    kinds = {kind: [list(set(document)) for document in compress(words, (toxic == kind).tolist())] for kind in (True, False)}
    weight: dict[bytes, float] = {}
    length = 1
    while kinds[True]:
        counts = Counter(chain.from_iterable({word[:length] for word in document} for document in kinds[True]))
        found, uses = list(counts), np.array(list(counts.values()), float)
        # A longer beginning is in no more documents, so one that is too rare even without ordinary uses ends here.
        enough = evidence(uses, np.zeros(len(uses)), n_toxic, n_ordinary) >= LEAST_EVIDENCE
        found, uses = list(compress(found, enough.tolist())), uses[enough]
        others = dict.fromkeys(found, 0)
        for document in kinds[False]:
            for opening in {word[:length] for word in document} & others.keys():
                others[opening] += 1
        ordinary_uses = np.array(list(others.values()), float)
        values = evidence(uses, ordinary_uses, n_toxic, n_ordinary)
        telling = (values >= LEAST_EVIDENCE) & (uses * n_ordinary >= LEAST_RATIO * ordinary_uses * n_toxic)
        weight.update(compress(zip(found, values.tolist(), strict=True), telling.tolist()))
        for kind, documents in kinds.items():
            longer = ([word for word in document if len(word) > length and word[:length] in others] for document in documents)
            kinds[kind] = [document for document in longer if document]
        length += 1
    return weight


def toxic_marks(words: list[list[bytes]], toxic: np.ndarray) -> list[bytes]:
    """The word beginnings that mark toxic documents, none of which continues another; the strongest first.

    A beginning gives way to longer ones that together tell the documents apart better: toxic words that are
    not related may begin alike, and languages differ in how much of a word its relatives share.
    """
    weight = telling_openings(words, toxic)
    lengths = sorted({len(opening) for opening in weight})
    openings = {word: [word[:n] for n in lengths if n <= len(word) and word[:n] in weight] for word in set(chain.from_iterable(words))}
    users: dict[bytes, set[int]] = {opening: set() for opening in weight}
    for number, document in enumerate(words):
        for opening in set(chain.from_iterable(map(openings.__getitem__, set(document)))):
            users[opening].add(number)
    toxic_numbers = set(np.flatnonzero(toxic).tolist())

    def value(numbers: set[int]) -> float:
        hits = len(numbers & toxic_numbers)
        return float(evidence(np.array([hits]), np.array([len(numbers) - hits]), len(toxic_numbers), len(toxic) - len(toxic_numbers))[0])

    # Under each beginning, the best marks among its continuations and the documents that use them.
    longer: dict[bytes, list[tuple[list[bytes], set[int]]]] = defaultdict(list)
    for opening in sorted(weight, key=lambda o: (-len(o), o)):
        marks = [mark for found, _ in longer[opening] for mark in found]
        numbers = set().union(*(numbers for _, numbers in longer[opening]))
        if not marks or value(users[opening]) + SPLIT_EVIDENCE * (len(marks) - 1) > value(numbers):
            marks, numbers = [opening], users[opening]
        shorter = next((opening[:n] for n in reversed(lengths) if n < len(opening) and opening[:n] in weight), b"")
        longer[shorter].append((marks, numbers))
    return sorted((mark for found, _ in longer[b""] for mark in found), key=lambda o: (-weight[o], -len(o), o))


def words_with(marks: list[bytes], toxic_uses: Counter[bytes], ordinary_uses: Counter[bytes], n_toxic: int, n_ordinary: int) -> list[bytes]:
    """Whole words that continue one of ``marks`` and are marks of toxic text themselves; the strongest first."""
    found = sorted(word for word in toxic_uses if word.startswith(tuple(marks)) and word not in marks)
    toxic, ordinary = (np.array([uses[word] for word in found], float) for uses in (toxic_uses, ordinary_uses))
    values = evidence(toxic, ordinary, n_toxic, n_ordinary)
    return [found[i] for i in np.argsort(-values, kind="stable") if values[i] >= LEAST_EVIDENCE]


def train_dictionaries(words: list[list[bytes]], toxic: np.ndarray) -> tuple[bytes, bytes]:
    """Contents of the ordinary and the toxic dictionary, from the words of labelled documents."""
    if toxic.all() or not toxic.any():
        return b" ", b" "
    marks = toxic_marks(words, toxic)
    uses, frequent = (Counter(chain.from_iterable(set(document) for document in compress(words, kind.tolist()))) for kind in (toxic, ~toxic))
    whole = words_with([mark for mark in marks if len(mark) < SHORT_MARK], uses, frequent, int(toxic.sum()), int((~toxic).sum()))
    # What lies nearest to the end is cheapest to refer to.
    ordinary = b"".join(b" " + word for word, _ in reversed(frequent.most_common(ORDINARY_BYTES)))[-ORDINARY_BYTES:]
    # Both dictionaries know how marks end, so that an ordinary word with such an ending saves nothing.
    endings = b"".join(mark[len(mark) // 2 :] for mark in marks if len(mark) > 5)[:TOXIC_BYTES]
    characteristic = b"".join(b" " + mark for mark in reversed(marks + whole))[-TOXIC_BYTES:]
    return endings + ordinary, characteristic + endings + ordinary


@lru_cache(maxsize=8)
def compressor(content: bytes) -> zstandard.ZstdCompressor:
    # A mark lies behind all ordinary words that begin like it, so the search must reach past them.
    settings = zstandard.ZstdCompressionParameters.from_level(
        5, min_match=3, search_log=SEARCH_LOG, write_content_size=False, write_dict_id=False
    )
    content = content.rjust(8)
    return zstandard.ZstdCompressor(
        dict_data=zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT), compression_params=settings
    )


def saved_bytes(words: list[bytes], dictionaries: tuple[bytes, bytes], known: dict[bytes, int]) -> np.ndarray:
    """For each word, how many bytes the toxic dictionary saves over the ordinary one.

    ``known`` keeps the savings of words from one call with these dictionaries to the next.
    """
    if len(known) > KNOWN_WORDS:
        known.clear()
    new = [word for word in dict.fromkeys(words) if word not in known]
    if new:
        lead = dictionaries[0][-LEAD_BYTES:] + b" "
        led = [lead + word + TAIL for word in new]
        ordinary, toxic = (np.fromiter(map(len, compressor(content).multi_compress_to_buffer(led)), int, len(led)) for content in dictionaries)
        known.update(zip(new, (ordinary - toxic).tolist(), strict=True))
    saved = np.fromiter(map(known.__getitem__, words), int, len(words))
    for word in new:
        if len(word) > KNOWN_BYTES:
            del known[word]
    return saved


def summary(saved: np.ndarray) -> list[float]:
    """What the score is made from: the share of words that save at least so much, on a logarithmic scale, and their number."""
    return [*[np.log(((saved >= least).sum() + 0.3) / (len(saved) + 30)) for least in SAVINGS], np.log1p(len(saved))]


@dataclass(frozen=True)
class ToxicityModel:
    dictionaries: tuple[bytes, bytes]
    weights: np.ndarray
    offset: float

    def score(self, text: str | None, known: dict[bytes, int] | None = None) -> float:
        """0 to 1, ``TOXIC_SCORE`` at the calibrated border between the classes; ``known`` as in ``saved_bytes``."""
        saved = saved_bytes(words_of(text), self.dictionaries, {} if known is None else known)
        return float(1 / (1 + np.exp(-np.clip(np.dot(self.weights, summary(saved)) + self.offset, -50, 50))))


def first_copies(documents: list[list[bytes]]) -> np.ndarray:
    """Which documents share less than half of their five-word runs with earlier ones: copies prove nothing twice.

    A sixteenth of the runs, the same ones in every document, stands for all.
    """
    seen: set[int] = set()
    new = []
    for words in documents:
        runs = {crc for i in range(len(words) - 4) if (crc := crc32(b" ".join(words[i : i + 5]))) % 16 == 0}
        new.append(2 * len(runs - seen) >= len(runs))
        seen |= runs
    return np.array(new, bool)


def fit_model(texts: list[str | None], toxic: np.ndarray) -> ToxicityModel:
    """Train both dictionaries on labelled texts and calibrate the score on the same texts, each group of copies once."""
    same: dict[bytes, bytes] = {}  # one object for each different word
    documents = [[same.setdefault(word, word) for word in words_of(text)] for text in texts]
    new = first_copies(documents)
    documents, toxic = list(compress(documents, new.tolist())), toxic[new]
    dictionaries = train_dictionaries(documents, toxic)
    known: dict[bytes, int] = {}
    rows = np.array([summary(saved_bytes(words, dictionaries, known)) for words in documents]).reshape(len(documents), len(SAVINGS) + 1)
    return ToxicityModel(dictionaries, *calibrate(rows, toxic))


def calibrate(rows: np.ndarray, toxic: np.ndarray) -> tuple[np.ndarray, float]:
    """Logistic weights; the offset puts ``TOXIC_SCORE`` where the F1 measure of the labelled rows is highest."""
    if not len(rows) or toxic.all() or not toxic.any():
        return np.zeros(rows.shape[1]), 4.0 if len(rows) and toxic.all() else -4.0
    mean, spread = rows.mean(axis=0), rows.std(axis=0) + 1e-9
    x = np.column_stack([np.ones(len(rows)), (rows - mean) / spread])
    w = np.zeros(x.shape[1])
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -50, 50)))
        w += np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(len(w)), x.T @ (toxic - p) - 0.1 * w)
    line = np.sort(x @ w)[::-1]
    hits = np.cumsum(toxic[np.argsort(-(x @ w), kind="stable")])
    best = int(np.argmax(2 * hits / (np.arange(1, len(rows) + 1) + toxic.sum())))
    border = (line[best] + line[min(best + 1, len(line) - 1)]) / 2
    weights = w[1:] / spread
    return weights, float(w[0] - weights @ mean - border + np.log(TOXIC_SCORE / (1 - TOXIC_SCORE)))


def labelled_sample(docs: DataFrame, labels: DataFrame, per_class: int = 3000, most_characters: int = 50_000) -> DataFrame:
    """(text, toxic) of at most ``per_class`` documents of each class, spread by a hash of the doc_id.

    Documents of more than ``most_characters`` are left out of the sample, so that it has a bounded size.
    """
    known = labels.where("toxic is not null").select("doc_id", (F.col("toxic") == 1).alias("toxic"))
    chosen = [known.where(F.col("toxic") == kind).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class) for kind in (True, False)]
    ids = staged(chosen[0].union(chosen[1]), "labelled-sample")
    short = F.coalesce(F.char_length("text"), F.lit(0)) <= most_characters
    return docs.select("doc_id", "text").where(short).join(F.broadcast(ids), "doc_id").orderBy("doc_id").select("text", "toxic")


def learn_toxicity(docs: DataFrame, labels: DataFrame, **bounds: int) -> ToxicityModel:
    """A model from a bounded sample of the documents that ``labels`` (doc_id, toxic 0 or 1) names."""
    rows = labelled_sample(docs, labels, **bounds).collect()
    return fit_model([row["text"] for row in rows], np.array([row["toxic"] for row in rows], bool))


def toxicity_of(spark: SparkSession, model: ToxicityModel, text: str) -> Column:
    """Score of each whole text; null and empty texts score like text without a toxic word."""
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def toxicity(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        known: dict[bytes, int] = {}
        for batch in batches:
            yield pd.Series([shared.value.score(text, known) for text in batch], dtype="float64")

    return toxicity(text)
