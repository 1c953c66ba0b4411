"""A small linear-chain conditional random field over word shapes, in numpy."""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np

OUTSIDE = "O"


def _shape(word: str) -> str:
    return re.sub(r"[^\W\d_]", "a", re.sub(r"[0-9]", "9", word))


def word_features(words: list[str]) -> list[list[str]]:
    """Shape features of each word and its neighbours."""
    own = []
    for w in words:
        shape, digits = _shape(w), sum(c.isdigit() for c in w)
        kinds = "".join(sorted(set(shape) - set(".,;:!?")))
        own.append([f"shape={shape[:20]}", f"kinds={kinds[:8]}", f"size={min(len(w), 24) // 4}", f"short={re.sub(r'(.)\1+', r'\1', shape)[:20]}", f"digits={min(digits, 20)}", f"word={w.lower().strip('.,:;!?')[:20]}"])
    edge = ["shape=", "kinds=", "size=0", "short=", "digits=-1", "word="]
    return [
        ["bias", *here, *(f"-1{f}" for f in before), *(f"+1{f}" for f in after)]
        for before, here, after in zip([edge, *own[:-1]], own, [*own[1:], edge], strict=True)
    ]


@dataclass
class SequenceTagger:
    """Weights of features and of label changes; ``labels`` are O and B-, I- for each kind."""

    labels: list[str]
    features: dict[str, int]
    emission: np.ndarray
    change: np.ndarray

    def scores(self, sentences: list[list[str]]) -> tuple[np.ndarray, np.ndarray]:
        """Label scores per sentence, position and label, padded; and the sentences' lengths."""
        lengths = np.array([len(s) for s in sentences])
        out = np.zeros((len(sentences), lengths.max(), len(self.labels)))
        for i, words in enumerate(sentences):
            for k, names in enumerate(word_features(words)):
                out[i, k] = self.emission[[self.features[f] for f in names if f in self.features]].sum(axis=0)
        return out, lengths

    def decode(self, sentences: list[list[str]]) -> list[list[str]]:
        """The most likely labels of each sentence (Viterbi, all sentences at once)."""
        if not sentences:
            return []
        scores, lengths = self.scores(sentences)
        best, back = scores[:, 0], []
        for k in range(1, scores.shape[1]):
            steps = best[:, :, None] + self.change
            arrived = steps.max(axis=1) + scores[:, k]
            going = (k < lengths)[:, None]
            back.append(np.where(going, steps.argmax(axis=1), np.arange(len(self.labels))))
            best = np.where(going, arrived, best)
        path = [best.argmax(axis=1)]
        for pointer in reversed(back):
            path.append(pointer[np.arange(len(sentences)), path[-1]])
        found = np.array(path[::-1]).T
        return [[self.labels[x] for x in row[:n]] for row, n in zip(found, lengths, strict=True)]


def train_tagger(rows: list[tuple[list[str], list[str]]], steps: int = 100, penalty: float = 0.02) -> SequenceTagger:
    """Fit by gradient ascent on the penalised conditional likelihood of (words, labels) rows."""
    labels = sorted({OUTSIDE, *(x for _, own in rows for x in own)}, key=lambda x: (x != OUTSIDE, x))
    named = [word_features(words) for words, _ in rows]
    features = {f: i for i, f in enumerate(sorted({f for s in named for names in s for f in names}))}
    n, longest, k = len(rows), max(len(w) for w, _ in rows), len(labels)
    lengths = np.array([len(w) for w, _ in rows])
    inside = np.arange(longest) < lengths[:, None]
    width = max(len(names) for s in named for names in s)
    ids = np.full((n, longest, width), len(features))
    gold = np.zeros((n, longest, k))
    for i, (s, (_, own)) in enumerate(zip(named, rows, strict=True)):
        for t, names in enumerate(s):
            ids[i, t, : len(names)] = [features[f] for f in names]
            gold[i, t, labels.index(own[t])] = 1
    gold_change = np.einsum("nta,ntb->ab", gold[:, :-1], gold[:, 1:])
    emission, change = np.zeros((len(features) + 1, k)), np.zeros((k, k))
    moments = [np.zeros_like(emission), np.zeros_like(change)]
    going = inside[:, :, None]
    for _ in range(steps):
        # Probabilities, scaled to sum up to 1 at each position, so that long lines don't vanish.
        score = emission[ids].sum(axis=2)
        local, moves = np.exp(score - score.max(axis=2, keepdims=True)), np.exp(change)
        forward, backward = np.ones((2, n, longest, k))
        forward[:, 0] = local[:, 0] / local[:, 0].sum(axis=1, keepdims=True)
        for t in range(1, longest):
            step = (forward[:, t - 1] @ moves) * local[:, t]
            forward[:, t] = np.where(going[:, t], step / step.sum(axis=1, keepdims=True), forward[:, t - 1])
        for t in range(longest - 2, -1, -1):
            step = (local[:, t + 1] * backward[:, t + 1]) @ moves.T
            backward[:, t] = np.where(going[:, t + 1], step / step.sum(axis=1, keepdims=True), 1)
        expected = forward * backward
        expected = expected / expected.sum(axis=2, keepdims=True) * going
        after = local[:, 1:] * backward[:, 1:]
        total = np.einsum("nta,ab,ntb->nt", forward[:, :-1], moves, after, optimize=True)[:, :, None]
        expected_change = moves * np.einsum("nta,ntb->ab", forward[:, :-1], after / total * going[:, 1:])
        slope = np.zeros_like(emission)
        np.add.at(slope, ids, (gold - expected)[:, :, None, :])
        slope[-1] = 0
        for weights, g, square in zip((emission, change), (slope, gold_change - expected_change), moments, strict=True):
            g = g - penalty * weights
            square += g * g
            weights += 0.5 * g / np.sqrt(square + 1e-8)
    return SequenceTagger(labels, features, emission[:-1], change)
