"""A log-bilinear next-symbol model, trained with noise-contrastive estimation (NCE).

The context embeddings are linearly projected to a predicted embedding, and each symbol is scored by
the dot product of its embedding with that prediction (Mnih and Teh, ICML 2012). Training only has
to distinguish the target from a few noise samples. Scoring uses an exact softmax over all symbols.
"""

import numpy as np

from haulcast.llm.arrays import sigmoid

_STEP_TOKENS = 1024
_TOKENS_PER_DRAW = 64
_NOISE_SYMBOLS = 16
_LEARNING_RATE = 0.1
_SCORING_BATCH_TOKENS = 512


class LogBilinear:
    """A model over symbol ids below ``len(priors)``. That id itself is the start-of-text padding.

    The weights and AdaGrad's squared gradients share one ``state`` vector, so that replicas trained
    on different partitions can be averaged.
    """

    def __init__(
        self, priors: np.ndarray, context: int, dimensions: int, seed: int = 0
    ) -> None:
        self.context = context
        self._dimensions = dimensions
        self._start = len(priors)
        self._log_shares = np.log(priors, dtype=np.float32)
        self._share_ends = np.cumsum(priors)
        embeddings = np.random.default_rng(seed).normal(
            0, 0.1, (len(priors) + 1) * dimensions
        )
        projection = np.tile(np.eye(dimensions), (context, 1)).ravel() / context
        weights = np.concatenate([embeddings, projection, np.zeros(len(priors))])
        self.state = np.concatenate([weights, np.ones(len(weights))], dtype=np.float32)

    def contexts(self, symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return each symbol's predecessors, nearest first, within texts bounded by ``offsets``."""
        positions = np.arange(len(symbols)) - np.repeat(offsets[:-1], np.diff(offsets))
        lags = range(1, self.context + 1)
        lagged = [
            np.where(positions >= lag, np.roll(symbols, lag), self._start)
            for lag in lags
        ]
        return np.stack(lagged, axis=1)

    def train(
        self, contexts: np.ndarray, targets: np.ndarray, rng: np.random.Generator
    ) -> None:
        """Run one training pass over the given tokens, in shuffled order."""
        n_draws = -(-len(targets) // _TOKENS_PER_DRAW)
        order = np.resize(rng.permutation(len(targets)), n_draws * _TOKENS_PER_DRAW)
        for start in range(0, len(order), _STEP_TOKENS):
            batch = order[start : start + _STEP_TOKENS].reshape(-1, _TOKENS_PER_DRAW)
            noise = self._share_ends[:-1].searchsorted(
                rng.random((len(batch), _NOISE_SYMBOLS))
            )
            gradient = self.gradient(
                contexts.take(batch, axis=0), targets[batch], noise
            )
            weights, squared_grads = self.state.reshape(2, -1)
            squared_grads += gradient * gradient
            weights += _LEARNING_RATE * gradient / np.sqrt(squared_grads)

    def gradient(
        self, contexts: np.ndarray, targets: np.ndarray, noise: np.ndarray
    ) -> np.ndarray:
        """Return the gradient of the NCE objective. Each row of targets shares one row of noise.

        Scores include the log priors, which are also the noise distribution, so they cancel out of
        the log odds.
        """
        embeddings, projection, bias = self._weights()
        dim = self._dimensions
        log_k = np.log(noise.shape[1], dtype=np.float32)
        inputs = embeddings.take(contexts, axis=0).reshape(targets.size, -1)
        predicted = (inputs @ projection).reshape(*targets.shape, dim)
        target_emb = embeddings.take(targets, axis=0)
        noise_emb = embeddings.take(noise, axis=0)
        grad_target = sigmoid(
            log_k - bias[targets] - np.einsum("gtd,gtd->gt", predicted, target_emb)
        )
        grad_noise = -sigmoid(
            predicted @ noise_emb.transpose(0, 2, 1) + (bias[noise] - log_k)[:, None]
        )

        grad_predicted = (
            grad_target[..., None] * target_emb + grad_noise @ noise_emb
        ).reshape(-1, dim)
        grad_embeddings = np.zeros(embeddings.size, np.float32)
        flat_indices = np.arange(embeddings.size).reshape(embeddings.shape)
        for symbols, grads in (
            (contexts, grad_predicted @ projection.T),
            (targets, grad_target[..., None] * predicted),
            (noise, grad_noise.transpose(0, 2, 1) @ predicted),
        ):
            np.add.at(
                grad_embeddings,
                flat_indices.take(symbols, axis=0).ravel(),
                grads.ravel(),
            )
        grad_bias = np.bincount(targets.ravel(), grad_target.ravel(), len(bias))
        grad_bias += np.bincount(
            noise.ravel(), grad_noise.sum(axis=1).ravel(), len(bias)
        )
        grad_projection = (inputs.T @ grad_predicted).ravel()
        return np.concatenate(
            [grad_embeddings, grad_projection, grad_bias], dtype=np.float32
        )

    def log_probabilities(
        self, contexts: np.ndarray, targets: np.ndarray
    ) -> np.ndarray:
        """Return the natural log probability of each target given its context."""
        embeddings, projection, bias = self._weights()
        output_weights = np.vstack([embeddings[:-1].T, bias + self._log_shares])
        predicted = np.ones((len(targets), self._dimensions + 1), np.float32)
        predicted[:, :-1] = (
            embeddings.take(contexts, axis=0).reshape(len(targets), -1) @ projection
        )
        log_probs = np.empty(len(targets))
        for start in range(0, len(targets), _SCORING_BATCH_TOKENS):
            batch = slice(start, start + _SCORING_BATCH_TOKENS)
            logits = predicted[batch] @ output_weights
            logits -= logits.max(axis=1, keepdims=True)
            target_logits = logits[np.arange(len(logits)), targets[batch]]
            log_probs[batch] = target_logits - np.log(
                np.exp(logits, out=logits).sum(axis=1)
            )
        return log_probs

    def _weights(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        dim = self._dimensions
        proj_start = (self._start + 1) * dim
        bias_start = proj_start + self.context * dim * dim
        embeddings = self.state[:proj_start]
        projection = self.state[proj_start:bias_start]
        bias = self.state[bias_start : bias_start + self._start]
        return embeddings.reshape(-1, dim), projection.reshape(-1, dim), bias
