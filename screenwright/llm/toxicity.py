"""Toxic passages tagged by a linear-chain conditional random field.

The field has two states, clean and toxic, and reads a text as chains of words. A word's evidence
comes from the word itself and from its first and last letters, so inflected and unseen forms of
abusive words count too. Forward-backward gives each word's probability of being toxic in its
context; documents are scored by how much toxic wording they hold.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from screenwright.llm.tables import texts_of

WORD = re.compile(r"\w+")
CHAIN = 64          # words of a chain; a longer text is several chains
HEADS = (3, 4, 5, 6, 7, 8)  # letters of the beginnings and ends that count as features
ENDS = (4,)
_CACHED_WORDS = 150_000
_TEXTS_AT_ONCE = 250
_CHAINS_AT_ONCE = 8_192


def words_of(text: str) -> list[str]:
    """The text's words in lower case. A capital that becomes two characters (İ) would break its
    word in two, so such texts are cut first."""
    lowered = text.lower()
    return WORD.findall(lowered) if len(lowered) == len(text) else [w.lower() for w in WORD.findall(text)]


def features(word: str) -> list[str]:
    """The word itself and its longer beginnings and ends."""
    return [word, *[word[:n] + "*" for n in HEADS if len(word) > n],
            *["*" + word[-n:] for n in ENDS if len(word) > n]]


def marginals(evidence: np.ndarray, moves: np.ndarray, count: bool = False
              ) -> tuple[np.ndarray, np.ndarray]:
    """Probability of the toxic state at each place of each chain (columns of ``evidence``:
    log-odds of a word for that state) and, if asked for, the expected counts of the four moves
    between states.

    ``moves[a, b]`` is the weight of state ``b`` after ``a``. With two states a message is one
    number, its odds for the toxic one, so forward and backward passes are a few operations on
    all chains at once.
    """
    odds = np.exp(np.clip(evidence, -30, 30))
    stay, turn, calm, last = np.exp(moves).reshape(-1).tolist()
    ahead, back = np.empty_like(odds), np.ones_like(odds)
    ahead[0] = odds[0]
    for t in range(1, len(odds)):
        before = ahead[t - 1]
        ahead[t] = odds[t] * (turn + last * before) / (stay + calm * before)
    counts = np.zeros((2, 2))
    for t in range(len(odds) - 1, 0, -1):
        after = odds[t] * back[t]
        back[t - 1] = (calm + last * after) / (stay + turn * after)
        if count:
            before = ahead[t - 1]
            pairs = np.stack([np.full_like(after, stay), turn * after, calm * before, last * before * after])
            counts += (pairs / pairs.sum(axis=0)).sum(axis=1).reshape(2, 2)
    both = ahead * back
    return both / (1 + both), counts


def _chains(words: int) -> int:
    return -(-words // CHAIN)


@dataclass(frozen=True)
class ToxicTagger:
    """A fitted field: feature weights, the constant, move weights and the score's calibration."""

    weights: dict[str, float]
    constant: float
    moves: np.ndarray
    calibration: tuple[float, float]

    def evidence(self, word: str) -> float:
        weights = self.weights
        return self.constant + sum([weights[f] for f in features(word) if f in weights])

    def tag(self, texts: list[str], known: dict[str, float] | None = None) -> list[np.ndarray]:
        """Each word's probability of being toxic, for each text."""
        known = {} if known is None else known
        words = [words_of(text) for text in texts]
        for word in set().union(*words).difference(known):
            known[word] = self.evidence(word)
        starts = np.cumsum([0, *(_chains(len(w)) for w in words)])
        # places past a text's end are certainly clean and so don't disturb the words before them
        evidence = np.full((int(starts[-1]), CHAIN), -30.0)
        flat = evidence.reshape(-1)
        for at, w in zip(starts.tolist(), words):
            flat[at * CHAIN:at * CHAIN + len(w)] = list(map(known.__getitem__, w))
        toxic = np.empty_like(evidence)
        for at in range(0, len(evidence), _CHAINS_AT_ONCE):
            part = np.ascontiguousarray(evidence[at:at + _CHAINS_AT_ONCE].T)
            toxic[at:at + _CHAINS_AT_ONCE] = marginals(part, self.moves)[0].T
        flat = toxic.reshape(-1)
        return [flat[at * CHAIN:at * CHAIN + len(w)] for at, w in zip(starts.tolist(), words)]

    def score(self, tagged: np.ndarray) -> float:
        """A document's probability of being toxic, from its tagged words."""
        slope, constant = self.calibration
        return float(1 / (1 + np.exp(-(slope * _amount(tagged) + constant))))


def _amount(tagged: np.ndarray) -> float:
    """Toxic wording of a document: its tagged words, fewer than even chances not counted, on a
    scale that flattens out."""
    return float(np.log1p(np.maximum(0.0, 2 * tagged - 1).sum()))


def _word_labels(texts: list[str], toxic: np.ndarray, least_docs: int, purity: float) -> set[str]:
    """Words that mark toxic documents.

    A feature marks them when it occurs in at least ``least_docs`` toxic documents and ``purity``
    of its occurrences, by documents and after evening out the classes, are toxic. The number is
    no share of the toxic documents, which words of a less common language would never reach.
    """
    seen = {1: Counter(), 0: Counter()}
    vocabulary = set()
    for text, label in zip(texts, toxic):
        words = set(words_of(text))
        vocabulary |= words
        seen[int(label)].update({f for w in words for f in features(w)})
    of_toxic, of_clean = max(1, int(toxic.sum())), max(1, int((1 - toxic).sum()))
    marks = {f for f, n in seen[1].items() if n >= least_docs
             and (rate := n / of_toxic) / (rate + (seen[0][f] + 0.5) / of_clean) >= purity}
    return {w for w in vocabulary if not marks.isdisjoint(features(w))}


def fit_tagger(texts: list[str], toxic: np.ndarray, toxic_share: float, least_docs: int = 3,
               purity: float = 0.97, rounds: int = 50, penalty: float = 1e-3) -> ToxicTagger:
    """Fit a tagger to documents labelled toxic (1) or clean (0).

    The documents' labels first become word labels: in a toxic document, words that mark toxic
    documents are toxic, all others are clean. The field is fitted to those by gradient steps on
    its likelihood. Scores are then calibrated on the documents' own labels, weighted to
    ``toxic_share``, the share of toxic documents to expect. Equal texts count once.
    """
    unique = {text: label for text, label in zip(texts, toxic)}
    texts, toxic = list(unique), np.array(list(unique.values()), dtype=np.int64)
    marks = _word_labels(texts, toxic, least_docs, purity)
    words = [words_of(text) for text in texts]
    vocabulary = {w: n for n, w in enumerate(sorted(set().union(*words)))}
    uses = Counter(f for w in vocabulary for f in features(w))
    names = {f: n for n, f in enumerate(sorted(f for f, n in uses.items() if n > 1 or f in marks))}
    pairs = np.array([(n, names[f]) for w, n in vocabulary.items() for f in features(w) if f in names],
                     dtype=np.int64).reshape(-1, 2)
    # padding is one more word, always clean
    chains = np.full((sum(_chains(len(w)) for w in words), CHAIN), len(vocabulary), dtype=np.int64)
    labels = np.zeros(chains.shape)
    at = 0
    for w, label in zip(words, toxic):
        chains.reshape(-1)[at * CHAIN:at * CHAIN + len(w)] = [vocabulary[x] for x in w]
        if label:
            labels.reshape(-1)[at * CHAIN:at * CHAIN + len(w)] = [x in marks for x in w]
        at += _chains(len(w))
    weights, constant, moves = np.zeros(len(names)), -4.0, np.zeros((2, 2))
    given = labels.astype(int)
    wanted = np.bincount((given[:, :-1] * 2 + given[:, 1:]).reshape(-1), minlength=4).reshape(2, 2)
    steps = [np.zeros(len(names)), 0.0, np.zeros((2, 2))]
    real, places = chains < len(vocabulary), np.ascontiguousarray(chains.T)
    for _ in range(rounds if len(chains) else 0):
        by_word = np.append(constant + np.bincount(pairs[:, 0], weights[pairs[:, 1]], len(vocabulary)), -30.0)
        expected, counts = marginals(by_word[places], moves, count=True)
        miss = np.where(real, labels - expected.T, 0.0)
        by_word = np.bincount(chains.reshape(-1), miss.reshape(-1), len(vocabulary) + 1)
        slopes = [np.bincount(pairs[:, 1], by_word[pairs[:, 0]], len(names)) - penalty * weights,
                  miss.sum() - penalty * constant, wanted - counts - penalty * moves]
        steps = [s + g * g for s, g in zip(steps, slopes)]
        weights, constant, moves = (x + 0.8 * g / np.sqrt(s + 1e-9)
                                    for x, g, s in zip((weights, constant, moves), slopes, steps))
    fitted = ToxicTagger({f: float(weights[n]) for f, n in names.items() if abs(weights[n]) > 0.02},
                         float(constant), moves, (0.0, 0.0))
    amounts = np.array([_amount(t) for t in fitted.tag(texts)])
    return ToxicTagger(fitted.weights, fitted.constant, moves, _calibrate(amounts, toxic, toxic_share))


def _calibrate(amounts: np.ndarray, toxic: np.ndarray, toxic_share: float) -> tuple[float, float]:
    """Slope and constant of a logistic curve, by Newton's method with a small penalty."""
    inputs = np.stack([amounts, np.ones(len(amounts))], axis=1)
    sizes = np.array([max(1, int((toxic == 0).sum())), max(1, int((toxic == 1).sum()))])
    weight = np.array([1 - toxic_share, toxic_share])[toxic] / sizes[toxic] * len(toxic)
    curve = np.zeros(2)
    for _ in range(30):
        chance = 1 / (1 + np.exp(-np.clip(inputs @ curve, -30, 30)))
        slope = inputs.T @ (weight * (toxic - chance)) - 0.1 * curve
        bend = (inputs * (weight * chance * (1 - chance))[:, None]).T @ inputs + 0.1 * np.eye(2)
        curve = curve + np.clip(np.linalg.solve(bend, slope), -2, 2)
    return float(curve[0]), float(curve[1])


def train(docs: DataFrame, labels: DataFrame, per_class: int = 1000, longest: int = 100_000) -> ToxicTagger:
    """A tagger fitted to labelled documents (``labels``: ``doc_id``, ``toxic``).

    At most ``per_class`` documents of each class are gathered, chosen by a hash of their id, and
    none of more than ``longest`` characters, so what is fitted doesn't grow with the corpus.
    Without toxic examples every score is low.
    """
    marked = (labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL")
              .groupBy("doc_id").agg((F.max("toxic") > 0).cast("int").alias("toxic")))
    sizes = {r["toxic"]: r["count"] for r in marked.groupBy("toxic").count().collect()}
    order = [F.xxhash64("doc_id"), F.col("doc_id")]
    chosen = marked.where("toxic = 1").orderBy(*order).limit(per_class).unionByName(
        marked.where("toxic = 0").orderBy(*order).limit(per_class))
    rows = (texts_of(docs).where(F.length("text") <= longest).join(F.broadcast(chosen), "doc_id")
            .orderBy("doc_id", "text").select("text", "toxic").collect())
    share = sizes.get(1, 0) / max(1, sum(sizes.values()))
    return fit_tagger([r["text"] for r in rows], np.array([r["toxic"] for r in rows], dtype=np.int64), share)


def score_toxicity(docs: DataFrame, tagger: ToxicTagger, spans_over: float = 0.5,
                   with_rows: bool = False) -> DataFrame:
    """``doc_id``, ``score`` (0 to 1) and ``spans`` of every document.

    With ``with_rows``, ``row`` holds the document's own columns as they are, so a filter on the
    score needs no join back to the documents.

    ``spans`` gives ``start`` and ``end`` (code points of the text, end exclusive) of each run of
    words more likely toxic than ``spans_over``. NULL and empty texts have no words and so the
    lowest score.
    """
    rows = texts_of(docs, more=[F.struct("*").alias("row")] if with_rows else [])
    carried = [f for f in rows.schema if f.name != "text"]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, float] = {}
        for batch in batches:
            for at in range(0, batch.num_rows, _TEXTS_AT_ONCE):
                part = batch.slice(at, _TEXTS_AT_ONCE)
                texts = part["text"].to_pylist()
                tagged = tagger.tag(texts, known)
                yield pa.RecordBatch.from_arrays(
                    [*(part[f.name] for f in carried), pa.array([tagger.score(t) for t in tagged], pa.float64()),
                     pa.array([_spans(text, t > spans_over) for text, t in zip(texts, tagged)], _SPANS)],
                    names=[*(f.name for f in carried), "score", "spans"])
                if len(known) > _CACHED_WORDS:
                    known.clear()

    return rows.mapInArrow(score, StructType([*carried, *StructType.fromDDL(
        "score double, spans array<struct<start:int,end:int>>")]))


_SPANS = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))


def _spans(text: str, toxic: np.ndarray) -> list[dict[str, int]]:
    if not toxic.any():
        return []
    spans: list[dict[str, int]] = []
    before = False
    for word, bad in zip(WORD.finditer(text), toxic.tolist()):
        if bad and before:
            spans[-1]["end"] = word.end()
        elif bad:
            spans.append({"start": word.start(), "end": word.end()})
        before = bad
    return spans
