"""A small causal self-attention model over subword ids, trained and run in NumPy.

Windows of ``WINDOW`` ids overlap by ``CONTEXT``: what stands in the overlap is
only read, so that every id is predicted once and with context.  The
next id is predicted in two steps, its class and then its place in the class,
which costs a fraction of a softmax over all ids.
"""

from __future__ import annotations

import numpy as np

WINDOW, CONTEXT = 64, 16
SCORED = WINDOW - CONTEXT
WIDTH, HIDDEN = 32, 64
CLASSES = 32  # of as many ids each
BATCH = 64  # windows that a step learns from
START = 0  # id that fills the context before a text
_AGE = np.clip(np.arange(WINDOW)[:, None] - np.arange(WINDOW), 0, None)
_FUTURE = np.triu(np.full((WINDOW, WINDOW), -1e9, dtype=np.float32), 1)


def windows(ids: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Inputs and targets in windows, for texts of ``lengths`` ids (one at least) laid end to end; and each id's place.

    Rows hold ``CONTEXT`` ids that were scored before, then up to ``SCORED``
    inputs; the places index the targets, one row of ``SCORED`` to a window.
    """
    rows = -(-lengths // SCORED)
    first = np.cumsum(rows) - rows
    places = np.arange(len(ids)) + np.repeat(first * SCORED - (np.cumsum(lengths) - lengths), lengths)
    targets = np.full((rows.sum(), SCORED), START, dtype=ids.dtype)
    targets.ravel()[places] = ids
    inputs = np.full((rows.sum(), WINDOW), START, dtype=ids.dtype)
    inputs[:, CONTEXT + 1:] = targets[:, :-1]
    follows = np.ones(len(inputs), dtype=bool)
    follows[first] = False
    after = np.flatnonzero(follows)
    inputs[after, :CONTEXT + 1] = targets[after - 1, -CONTEXT - 1:]
    return inputs, targets, places


class AttentionModel:
    """Embeddings, one head of masked attention, a hidden layer, and the two-step prediction."""

    def __init__(self, seed: int = 5):
        rng = np.random.default_rng(seed)

        def drawn(*shape: int) -> np.ndarray:
            return (rng.standard_normal(shape) / np.sqrt(shape[-2])).astype(np.float32)

        self.p = {
            "ids": drawn(CLASSES * CLASSES, WIDTH) * 8, "query": drawn(WIDTH, WIDTH), "key": drawn(WIDTH, WIDTH),
            "value": drawn(WIDTH, WIDTH), "age": np.zeros(WINDOW, dtype=np.float32), "hidden": drawn(2 * WIDTH, HIDDEN),
            "hidden_bias": np.zeros(HIDDEN, dtype=np.float32), "classes": drawn(HIDDEN, CLASSES) * 0.1,
            "class_bias": np.zeros(CLASSES, dtype=np.float32), "members": drawn(CLASSES, HIDDEN, CLASSES) * 0.1,
            "member_bias": np.zeros((CLASSES, CLASSES), dtype=np.float32),
        }

    def flat(self) -> np.ndarray:
        """All weights end to end."""
        return np.concatenate([w.ravel() for w in self.p.values()])

    def load(self, weights: np.ndarray) -> None:
        """Take over weights that ``flat`` gave."""
        ends = np.cumsum([w.size for w in self.p.values()])
        self.p = {k: part.reshape(w.shape).copy() for (k, w), part in zip(self.p.items(), np.split(weights, ends[:-1]))}

    def log_probabilities(self, inputs: np.ndarray, targets: np.ndarray) -> np.ndarray:
        """Natural logarithm of the probability of each target."""
        p, found = self.p, np.empty(targets.shape, dtype=np.float32)
        # What depends on a single id is worked out once for each id.
        queries, keys = p["ids"] @ p["query"] * np.float32(WIDTH**-0.5), p["ids"] @ p["key"]
        values = np.pad(p["ids"] @ p["value"] @ p["hidden"][WIDTH:], ((0, 0), (0, 1)), constant_values=1)  # 1: sums the weights
        own = p["ids"] @ p["hidden"][:WIDTH] + p["hidden_bias"]
        ages = (p["age"][_AGE] + _FUTURE)[CONTEXT:]
        for at in range(0, len(inputs), 256):
            now = inputs[at:at + 256]
            scores = queries[now[:, CONTEXT:]] @ keys[now].transpose(0, 2, 1)
            scores += ages
            np.minimum(scores, 60, out=scores)
            seen = np.exp(scores, out=scores) @ values[now]
            hidden = np.maximum(own[now[:, CONTEXT:]] + seen[:, :, :-1] / seen[:, :, -1:], 0)
            found[at:at + 256] = self._predict(hidden.reshape(-1, HIDDEN), targets[at:at + 256].ravel())[0].reshape(-1, SCORED)
        return found

    def _predict(self, hidden: np.ndarray, targets: np.ndarray, learn: bool = False) -> tuple:
        """Log probabilities; to learn, also the gradients of their negative sum."""
        p = self.p
        order = np.argsort((targets // CLASSES).astype(np.uint8), kind="stable")  # so that a class stands together
        near, sorted_targets = hidden[order], targets[order]
        group, member = sorted_targets // CLASSES, sorted_targets % CLASSES
        ends = np.cumsum(np.bincount(group, minlength=CLASSES)).tolist()
        parts = [(c, slice(start, end)) for c, (start, end) in enumerate(zip([0, *ends], ends)) if start < end]
        second = np.empty((len(near), CLASSES), dtype=np.float32)
        for c, at in parts:
            np.matmul(near[at], p["members"][c], out=second[at])
            second[at] += p["member_bias"][c]
        first = near @ p["classes"]
        first += p["class_bias"]
        found, slopes, start = 0, [], np.arange(len(near)) * CLASSES
        for odds, chosen in ((first, start + group), (second, start + member)):
            np.clip(odds, -60, 60, out=odds)
            found = found + odds.ravel()[chosen]
            np.exp(odds, out=odds)
            total = odds @ np.ones(CLASSES, dtype=np.float32)
            found -= np.log(total)
            if learn:
                odds *= (1 / total)[:, None]
                odds.ravel()[chosen] -= 1
                slopes.append(odds)
        result = np.empty_like(found)
        result[order] = found
        if not learn:
            return result, {}, None
        first, second = slopes
        grads = {"classes": near.T @ first, "class_bias": first.sum(axis=0),
                 "members": np.zeros_like(p["members"]), "member_bias": np.zeros_like(p["member_bias"])}
        slope = first @ p["classes"].T
        for c, at in parts:
            np.matmul(near[at].T, second[at], out=grads["members"][c])
            np.add.reduce(second[at], axis=0, out=grads["member_bias"][c])
            slope[at] += second[at] @ p["members"][c].T
        back = np.empty_like(slope)
        back[order] = slope
        return result, grads, back

    def _gradients(self, inputs: np.ndarray, targets: np.ndarray) -> dict[str, np.ndarray]:
        """Slopes of the targets' negative log probability, added up.

        What depends on a single id is worked out once for each id.
        """
        p, scale, ids = self.p, np.float32(WIDTH**-0.5), self.p["ids"]
        scored = inputs[:, CONTEXT:]
        near, far = p["hidden"][:WIDTH], p["hidden"][WIDTH:]
        q = (ids @ (p["query"] * scale))[scored]
        read = (ids @ np.concatenate([p["key"], p["value"]], axis=1))[inputs]
        k, v = read[:, :, :WIDTH], read[:, :, WIDTH:]
        weights = q @ k.transpose(0, 2, 1)
        weights += (p["age"][_AGE] + _FUTURE)[CONTEXT:]
        np.minimum(weights, 60, out=weights)
        np.exp(weights, out=weights)
        share = 1 / (weights @ np.ones(WINDOW, dtype=np.float32))[:, :, None]
        mixed = weights @ v
        mixed *= share
        hidden = (ids @ near + p["hidden_bias"])[scored]
        hidden += (mixed.reshape(-1, WIDTH) @ far).reshape(hidden.shape)
        np.maximum(hidden, 0, out=hidden)
        hidden = hidden.reshape(-1, HIDDEN)
        _, grads, back = self._predict(hidden, targets.ravel(), learn=True)
        back *= hidden > 0

        to_mixed = (back @ far.T).reshape(mixed.shape)
        to_mixed *= share
        to_scores = to_mixed @ v.transpose(0, 2, 1)
        to_scores -= np.einsum("bij,bij->bi", to_mixed, mixed)[:, :, None]
        to_scores *= weights
        to_read = np.empty_like(read)
        np.matmul(to_scores.transpose(0, 2, 1), q, out=to_read[:, :, :WIDTH])
        np.matmul(weights.transpose(0, 2, 1), to_mixed, out=to_read[:, :, WIDTH:])
        to_own = np.concatenate([(to_scores @ k).reshape(-1, WIDTH), back], axis=1)
        x, to_read = ids[inputs], to_read.reshape(-1, 2 * WIDTH)
        by_own, by_read = x[:, CONTEXT:].reshape(-1, WIDTH).T @ to_own, x.reshape(-1, WIDTH).T @ to_read
        grads["query"], grads["key"], grads["value"] = by_own[:, :WIDTH] * scale, by_read[:, :WIDTH], by_read[:, WIDTH:]
        grads["hidden"] = np.concatenate([by_own[:, WIDTH:], mixed.reshape(-1, WIDTH).T @ back])
        grads["hidden_bias"] = np.ones(len(back), dtype=np.float32) @ back
        grads["age"] = np.bincount(_AGE[CONTEXT:].ravel(), to_scores.sum(axis=0).ravel(), WINDOW).astype(np.float32)
        to_x = (to_read @ np.concatenate([p["key"], p["value"]], axis=1).T).reshape(x.shape)
        to_x[:, CONTEXT:] += (to_own @ np.concatenate([p["query"] * scale, near], axis=1).T).reshape(len(x), SCORED, WIDTH)
        grads["ids"] = _sums_by_id(inputs, to_x.reshape(-1, WIDTH))
        return grads

    def train(self, inputs: np.ndarray, targets: np.ndarray, steps: int = 1500, rate: float = 4e-3) -> None:
        """Learn from random windows, with a falling rate."""
        rng, trainer = np.random.default_rng(11), Trainer(self)
        for step in range(1, steps + 1 if len(inputs) else 1):
            at = rng.integers(0, len(inputs), BATCH)
            trainer.learn(inputs[at], targets[at], rate * (1 - 0.95 * step / steps))


def _sums_by_id(ids: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Sum of the ``rows`` of each id, one row for every id there is."""
    ids = ids.ravel().astype(np.uint16)
    order = np.argsort(ids, kind="stable")
    counts = np.bincount(ids, minlength=CLASSES * CLASSES)
    present = np.flatnonzero(counts)
    sums = np.zeros((CLASSES * CLASSES, rows.shape[1]), dtype=rows.dtype)
    sums[present] = np.add.reduceat(rows[order], (np.cumsum(counts) - counts)[present], axis=0)
    return sums


class Trainer:
    """Adam on the weights of a model."""

    def __init__(self, model: AttentionModel):
        self.model, self.step = model, 0
        self.mean, self.square = ({k: np.zeros_like(v) for k, v in model.p.items()} for _ in range(2))

    def learn(self, inputs: np.ndarray, targets: np.ndarray, rate: float) -> None:
        """One step on these windows; the first ones are small."""
        self.step += 1
        now = rate * min(1, self.step / 50)
        for name, gradient in self.model._gradients(inputs, targets).items():
            gradient *= np.float32(1 / targets.size)
            gradient += np.float32(1e-15)  # far below any step, but processors are slow with numbers nearer to zero
            mean, square = self.mean[name], self.square[name]
            mean *= 0.9
            mean += 0.1 * gradient
            gradient *= gradient
            square *= 0.99
            square += 0.01 * gradient
            size = np.sqrt(square * (1 / (1 - 0.99**self.step)))
            size += 1e-8
            np.divide(mean, size, out=size)
            size *= now / (1 - 0.9**self.step)
            self.model.p[name] -= size
