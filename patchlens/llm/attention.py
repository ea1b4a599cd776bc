"""A small causal language model with one self-attention layer, written in numpy.

Every token of a window attends to itself and the tokens before it, and predicts
the next one. The prediction goes in two steps, first the token's class and then
the token in its class, so its cost grows with the root of the vocabulary. The
biases start at the tokens' shares in the corpus.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from copy import copy

import numpy as np

WINDOW = 32  # tokens that are seen together
CONTEXT = 8  # of them, those that a later window only sees again
WIDTH = 32
HIDDEN = 48
FEW, MANY, ROWS = 64, 2048, 1024  # windows and tokens that are worked on at once


class Vocabulary:
    """Subword ids by falling frequency; ids that the corpus lacks share the last place.

    Classes are runs of neighbours and grow with rarity, so frequent tokens have few rivals in theirs.
    """

    def __init__(self, counts: np.ndarray):
        order = np.argsort(-counts, kind="stable")
        seen = int((counts > 0).sum())
        self.place = np.full(len(counts), seen, np.int32)
        self.place[order[:seen]] = np.arange(seen)
        self.size = seen + 1
        self.unseen = max(1, len(counts) - seen)
        self.counts = np.append(counts[order[:seen]], 1).astype(np.float64)
        starts = [0]
        while starts[-1] < self.size:
            starts.append(min(self.size, starts[-1] + max(16, starts[-1] // 5)))
        self.starts = np.array(starts)
        self.class_of = np.repeat(np.arange(len(starts) - 1, dtype=np.int16), np.diff(starts))


def _softmax(hidden: np.ndarray, weights: np.ndarray, bias: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Log probabilities of the wanted outcomes, and all outcomes' weights with their sums."""
    p = hidden @ weights
    p += bias
    np.clip(p, -60, 60, out=p)
    picked = p[np.arange(len(wanted)), wanted]
    np.exp(p, out=p)
    total = np.einsum("ij->i", p)
    return picked - np.log(total), p, total


class AttentionLM:
    """Weights, scoring and training."""

    def __init__(self, vocabulary: Vocabulary, seed: int = 7):
        r, v = np.random.default_rng(seed), vocabulary
        self.v = v

        def normal(*shape: int, scale: float) -> np.ndarray:
            return (r.standard_normal(shape) * scale).astype(np.float32)

        by_class = np.add.reduceat(v.counts, v.starts[:-1])
        self.w = {
            "tokens": normal(v.size, WIDTH, scale=0.5), "places": normal(WINDOW, WIDTH, scale=0.5),
            "mix": normal(WIDTH, 3 * WIDTH + HIDDEN, scale=WIDTH ** -0.5),  # keys, values, queries and the token itself
            "attended": normal(WIDTH, HIDDEN, scale=WIDTH ** -0.5), "bias": np.zeros(HIDDEN, np.float32),
            "classes": normal(HIDDEN, len(by_class), scale=0.02), "class_bias": np.log(by_class / by_class.sum()).astype(np.float32),
            "members": normal(v.size, HIDDEN, scale=0.02),
            "member_bias": np.log(v.counts / by_class[v.class_of]).astype(np.float32),
        }
        self._future = np.triu(np.full((WINDOW, WINDOW), -1e9, np.float32), 1)[CONTEXT:]

    def flat(self) -> np.ndarray:
        """All weights end to end."""
        return np.concatenate([p.reshape(-1) for p in self.w.values()])

    def with_weights(self, flat: np.ndarray) -> AttentionLM:
        """A copy of this model with other weights."""
        other = copy(self)
        cuts = np.cumsum([p.size for p in self.w.values()])[:-1]
        other.w = {k: part.reshape(p.shape).astype(np.float32) for (k, p), part in zip(self.w.items(), np.split(flat, cuts))}
        return other

    def _attend(self, q: np.ndarray, k: np.ndarray, v: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """How far each scored token attends to each token of its window, and what it sees there."""
        a = np.matmul(q, k.transpose(0, 2, 1))
        a *= np.float32(WIDTH ** -0.5)
        a += self._future
        np.exp(np.minimum(a, 50, out=a), out=a)
        a /= np.einsum("ijk->ij", a)[:, :, None]
        return a, np.matmul(a, v)

    def text_scores(self, ids: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """The natural log probability of each text; ids lie end to end, and each text's first one only starts it.

        What follows a text's last token is its end, which has the id of the start.
        """
        own_tables = self._tables()
        total = np.zeros(len(lengths))
        for inputs, wanted, inside, of in self._windows(ids, lengths, MANY):
            found = self._log_probs(own_tables, inputs, wanted)
            found[wanted == self.v.size - 1] -= np.log(self.v.unseen)
            np.add.at(total, of, np.where(inside, found, 0).sum(axis=1, dtype=np.float64))
        return total

    def _windows(self, ids: np.ndarray, lengths: np.ndarray, size: int,
                 mixer: np.random.Generator | None = None) -> Iterator[tuple[np.ndarray, ...]]:
        """`size` windows at a time: their tokens, those that follow the scored ones, which of these count, and each window's text.

        Overlapping windows move over each text by WINDOW - CONTEXT tokens and score
        those after their first CONTEXT, so every token counts once. With a `mixer`,
        windows come in random order.
        """
        places, step = self.v.place[ids], WINDOW - CONTEXT
        following = np.append(places[1:], places[:1])
        counts = -(-lengths // step)
        ends = np.cumsum(lengths)
        text = np.repeat(np.arange(len(lengths)), counts)
        number = np.arange(len(text)) - np.repeat(np.cumsum(counts) - counts, counts)
        if mixer:
            order = mixer.permutation(len(text))
            text, number = text[order], number[order]
        for i in range(0, len(text), size):
            of = text[i:i + size]
            first, last = (ends - lengths)[of, None], ends[of, None] - 1
            at = first + (number[i:i + size] * step - CONTEXT)[:, None] + np.arange(WINDOW)
            inside = at[:, CONTEXT:] <= last  # beyond a text's edge, its last or first token is repeated
            at = np.clip(at, first, last)
            yield places[at], following[at[:, CONTEXT:]], inside, of

    def _tables(self) -> tuple[np.ndarray, ...]:
        """What each token and each place in a window adds to keys and values, and to queries and the token's own part."""
        w = self.w
        seen, own = np.split(w["mix"], [2 * WIDTH], axis=1)
        bias = np.append(np.zeros(WIDTH, np.float32), w["bias"])
        return w["tokens"] @ seen, w["places"] @ seen, w["tokens"] @ own, (w["places"] @ own + bias)[CONTEXT:]

    def _log_probs(self, tables: tuple[np.ndarray, ...], inputs: np.ndarray, targets: np.ndarray) -> np.ndarray:
        """Log probabilities of the tokens that follow each window's scored ones; one window a row."""
        w, (tokens, places, own_tokens, own_places) = self.w, tables
        wanted, step = targets.reshape(-1), WINDOW - CONTEXT
        log_p = np.empty(len(wanted), np.float32)
        hidden = np.empty((len(wanted), HIDDEN), np.float32)
        for i in range(0, len(inputs), FEW):  # small blocks stay in the processor's cache
            kv = tokens.take(inputs[i:i + FEW], axis=0)
            kv += places
            q = own_tokens.take(inputs[i:i + FEW, CONTEXT:], axis=0)
            q += own_places
            _, seen = self._attend(q[:, :, :WIDTH], kv[:, :, :WIDTH], kv[:, :, WIDTH:])
            at = slice(i * step, i * step + len(kv) * step)
            h = np.matmul(seen.reshape(-1, WIDTH), w["attended"], out=hidden[at])
            h += q[:, :, WIDTH:].reshape(-1, HIDDEN)
            np.maximum(h, 0, out=h)
            log_p[at] = _softmax(h, w["classes"], w["class_bias"], self.v.class_of[wanted[at]])[0]
        for at, members, within in self._by_class(wanted):
            log_p[at] += _softmax(hidden[at], w["members"][members].T, w["member_bias"][members], within)[0]
        return log_p.reshape(targets.shape)

    def _by_class(self, targets: np.ndarray) -> Iterator[tuple[np.ndarray, slice, np.ndarray]]:
        """Targets of one class: where they are, the class's members, and which of them each target is."""
        own, starts = self.v.class_of[targets], self.v.starts
        order = np.argsort(own, kind="stable")
        cuts = np.searchsorted(own[order], np.arange(len(starts)))
        for c in range(len(starts) - 1):
            for i in range(cuts[c], cuts[c + 1], ROWS):
                at = order[i:min(i + ROWS, cuts[c + 1])]
                yield at, slice(starts[c], starts[c + 1]), targets[at] - starts[c]

    def _predict(self, hidden: np.ndarray, targets: np.ndarray) -> tuple[dict[str, np.ndarray], np.ndarray]:
        """The gradients of the targets' mean loss, for the weights used here and for the hidden values."""
        w = self.w

        def loss(h: np.ndarray, weights: np.ndarray, bias: np.ndarray, wanted: np.ndarray) -> np.ndarray:
            _, p, total = _softmax(h, weights, bias, wanted)
            p /= total[:, None]
            p[np.arange(len(wanted)), wanted] -= 1
            p /= len(targets)
            return p

        p = loss(hidden, w["classes"], w["class_bias"], self.v.class_of[targets])
        grads = {"classes": hidden.T @ p, "class_bias": p.sum(axis=0), "members": np.zeros_like(w["members"]),
                 "member_bias": np.zeros_like(w["member_bias"])}
        back = p @ w["classes"].T
        for at, members, within in self._by_class(targets):
            p = loss(hidden[at], w["members"][members].T, w["member_bias"][members], within)
            grads["members"][members] += p.T @ hidden[at]
            grads["member_bias"][members] += p.sum(axis=0)
            back[at] += p @ w["members"][members]
        return grads, back

    def _gradients(self, inputs: np.ndarray, targets: np.ndarray, inside: np.ndarray) -> dict[str, np.ndarray]:
        """The gradients of the mean loss of the targets that count."""
        w = self.w
        x = w["tokens"].take(inputs, axis=0) + w["places"]
        k, v, q, own = np.split(x @ w["mix"], [WIDTH, 2 * WIDTH, 3 * WIDTH], axis=2)
        q, own = q[:, CONTEXT:], own[:, CONTEXT:]
        a, seen = self._attend(q, k, v)
        hidden = np.maximum(own + seen @ w["attended"] + w["bias"], 0)
        d_own = np.zeros_like(hidden)
        grads, d_own[inside] = self._predict(hidden[inside], targets[inside])
        d_own *= hidden > 0
        d_seen = d_own @ w["attended"].T
        d_a = np.matmul(d_seen, v.transpose(0, 2, 1))
        d_a -= np.einsum("ijk,ijk->ij", a, d_a)[:, :, None]
        d_a *= a
        d_a *= np.float32(WIDTH ** -0.5)
        d_mixed = np.zeros((*inputs.shape, 3 * WIDTH + HIDDEN), np.float32)
        d_mixed[:, :, :WIDTH], d_mixed[:, :, WIDTH:2 * WIDTH] = np.matmul(d_a.transpose(0, 2, 1), q), np.matmul(a.transpose(0, 2, 1), d_seen)
        d_mixed[:, CONTEXT:, 2 * WIDTH:3 * WIDTH], d_mixed[:, CONTEXT:, 3 * WIDTH:] = np.matmul(d_a, k), d_own
        d_x = d_mixed @ w["mix"].T
        order = np.argsort(inputs, axis=None, kind="stable")
        used, first = np.unique(inputs.reshape(-1)[order], return_index=True)
        d_tokens = np.zeros_like(w["tokens"])
        d_tokens[used] = np.add.reduceat(d_x.reshape(-1, WIDTH)[order], first)
        return grads | {
            "tokens": d_tokens, "places": d_x.sum(axis=0), "mix": x.reshape(-1, WIDTH).T @ d_mixed.reshape(-1, d_mixed.shape[2]),
            "attended": seen.reshape(-1, WIDTH).T @ d_own.reshape(-1, HIDDEN), "bias": d_own.sum(axis=(0, 1))}

    def fit(self, texts: Iterable[tuple[np.ndarray, np.ndarray]], batch: int, rate: float, seed: int = 8) -> int:
        """Learn every token of some texts by Adam, and return how many windows they have.

        `texts` are ids and lengths as in `text_scores`, many texts at a time; each step takes `batch` windows of them.
        """
        mixer, step, learned = np.random.default_rng(seed), 0, 0
        m, v = ({k: np.zeros_like(p) for k, p in self.w.items()} for _ in range(2))
        for ids, lengths in texts:
            for inputs, targets, inside, _ in self._windows(ids, lengths, batch, mixer):
                step, learned = step + 1, learned + len(inputs)
                scale = np.float32(rate * (1 - 0.99 ** step) ** 0.5 / (1 - 0.9 ** step))
                for k, g in self._gradients(inputs, targets, inside).items():
                    m[k] *= np.float32(0.9)
                    m[k] += np.float32(0.1) * g
                    v[k] *= np.float32(0.99)
                    g *= g
                    g *= np.float32(0.01)
                    v[k] += g
                    np.sqrt(v[k], out=g)
                    g += np.float32(1e-8)
                    np.divide(m[k], g, out=g)
                    g *= scale
                    self.w[k] -= g
        return learned
