"""A log-bilinear language model (Mnih and Hinton, 2007), trained by noise-contrastive estimation (Mnih and Teh, 2012).

The predicted vector is the sum of the context embeddings, each multiplied by a position-specific matrix. A symbol's
score is the dot product of that vector and its output embedding, plus its bias. Training discriminates target symbols
from noise samples, which avoids summing over all symbols. Scoring uses the full softmax, so its probabilities are
normalised.
"""

from dataclasses import dataclass

import numpy as np

from kerbside.llm.words import mix64

# End-of-text symbol, also used to pad the context at the start of a text.
END = 0

_EXAMPLES_PER_NOISE_DRAW = 64
_CONTEXTS_PER_PRODUCT = 256
_TOKENS_PER_PRODUCT = 8192


@dataclass(frozen=True)
class Hyperparameters:
    """Model dimensions and optimiser settings."""

    context: int = 2
    dimensions: int = 24
    noise_samples: int = 16
    batch_size: int = 2048
    learning_rate: float = 0.1


class LogBilinear:
    """A log-bilinear model. Parameters are views into `state[0]`; `state[1]` holds AdaGrad's squared-gradient sums.

    `noise` is the distribution that noise samples are drawn from.
    """

    def __init__(self, hparams: Hyperparameters, noise: np.ndarray, state: np.ndarray):
        self.design = hparams
        self.noise = noise
        self.state = state
        table_size = len(noise) * hparams.dimensions
        inputs, outputs, self.biases, positions = np.split(
            state[0], np.cumsum([table_size, table_size, len(noise)])
        )
        self.inputs = inputs.reshape(len(noise), -1)
        self.outputs = outputs.reshape(len(noise), -1)
        self.positions = positions.reshape(
            hparams.context, hparams.dimensions, hparams.dimensions
        )

    def __reduce__(self):
        return LogBilinear, (self.design, self.noise, self.state)

    @classmethod
    def untrained(
        cls, hparams: Hyperparameters, noise: np.ndarray, seed: int
    ) -> "LogBilinear":
        """Initialise a model that predicts the noise distribution for every context."""
        inputs = np.random.default_rng(seed).normal(
            0, 0.1, len(noise) * hparams.dimensions
        )
        positions = np.tile(np.eye(hparams.dimensions).ravel(), hparams.context)
        parameters = np.concatenate(
            [inputs, np.zeros_like(inputs), np.log(noise), positions]
        )
        return cls(
            hparams,
            noise,
            np.stack([parameters, np.ones_like(parameters)]).astype(np.float32),
        )

    def with_state(self, state: np.ndarray) -> "LogBilinear":
        return LogBilinear(self.design, self.noise, state.astype(np.float32))

    def learn(self, symbols: np.ndarray, rng: np.random.Generator) -> None:
        """Run one shuffled training pass over complete, `END`-terminated texts."""
        contexts = self._contexts(symbols)
        order = rng.permutation(len(symbols))
        n_grouped = len(order) - len(order) % _EXAMPLES_PER_NOISE_DRAW
        draws_per_batch = max(1, self.design.batch_size // _EXAMPLES_PER_NOISE_DRAW)
        for examples in (
            order[:n_grouped].reshape(-1, _EXAMPLES_PER_NOISE_DRAW),
            order[n_grouped:, None],
        ):
            noise = rng.choice(
                len(self.noise),
                (len(examples), self.design.noise_samples),
                p=self.noise,
            )
            for start in range(0, len(examples), draws_per_batch):
                batch = slice(start, start + draws_per_batch)
                gradient = self.gradient(
                    contexts.take(examples[batch], 1),
                    symbols.take(examples[batch]),
                    noise[batch],
                )
                self.state[1] += gradient * gradient
                self.state[0] += (
                    self.design.learning_rate * gradient / np.sqrt(self.state[1])
                )

    def gradient(
        self, contexts: np.ndarray, targets: np.ndarray, noise: np.ndarray
    ) -> np.ndarray:
        """Compute the NCE log-likelihood gradient, contrasting each row of `targets` with the same row of `noise`."""
        predicted = self._predict(contexts)
        log_odds = self.biases - np.log(noise.shape[1] * self.noise).astype(
            self.biases.dtype
        )
        target_vectors = self.outputs.take(targets, 0)
        noise_vectors = self.outputs.take(noise, 0)
        target_grad = _sigmoid(
            -np.einsum("ged,ged->ge", predicted, target_vectors)
            - log_odds.take(targets)
        )[..., None]
        noise_grad = -_sigmoid(
            predicted @ noise_vectors.mT + log_odds.take(noise)[:, None]
        )

        prediction_grad = target_grad * target_vectors + noise_grad @ noise_vectors
        context_grad = np.stack(
            [self._by_symbol(symbols, prediction_grad) for symbols in contexts]
        )
        param_grads = (
            (context_grad @ self.positions.mT).sum(axis=0),
            self._by_symbol(targets, target_grad * predicted)
            + self._by_symbol(noise, noise_grad.mT @ predicted),
            self._by_symbol(targets, target_grad)
            + self._by_symbol(noise, noise_grad.sum(axis=1)[..., None]),
            self.inputs.T @ context_grad,
        )
        return np.concatenate(param_grads, axis=None)

    def log_probabilities(self, symbols: np.ndarray) -> np.ndarray:
        """Return the natural log probability of each symbol in complete, `END`-terminated texts."""
        contexts = self._contexts(symbols)
        keys = np.zeros(len(symbols), np.uint64)
        for lagged_symbols in contexts:
            keys = mix64(keys + lagged_symbols + 1)
        _, first_indices, context_ids = np.unique(
            keys, return_index=True, return_inverse=True
        )
        predicted = self._predict(contexts.take(first_indices, 1))
        log_probs = self.biases.take(symbols) - self._log_normalisers(predicted).take(
            context_ids
        )
        for start in range(0, len(symbols), _TOKENS_PER_PRODUCT):
            chunk = slice(start, start + _TOKENS_PER_PRODUCT)
            vectors = self.outputs.take(symbols[chunk], 0)
            log_probs[chunk] += np.einsum(
                "td,td->t", predicted.take(context_ids[chunk], 0), vectors
            )
        return log_probs

    def _contexts(self, symbols: np.ndarray) -> np.ndarray:
        """Build the context matrix, where row `i` holds the symbols lagged by `i + 1` within each text."""
        contexts = np.full((self.design.context, len(symbols)), END, symbols.dtype)
        for lag, row in enumerate(contexts, start=1):
            row[lag:] = symbols[:-lag]
            if lag > 1:
                row[contexts[lag - 2] == END] = END
        return contexts

    def _predict(self, contexts: np.ndarray) -> np.ndarray:
        projected = self.inputs @ self.positions
        predicted = projected[0].take(contexts[0], 0)
        for vectors, symbols in zip(projected[1:], contexts[1:], strict=True):
            predicted += vectors.take(symbols, 0)
        return predicted

    def _log_normalisers(self, predicted: np.ndarray) -> np.ndarray:
        log_z = np.empty(len(predicted))
        outputs = np.ascontiguousarray(self.outputs.T)
        priors = np.exp(self.biases)
        for start in range(0, len(predicted), _CONTEXTS_PER_PRODUCT):
            scores = predicted[start : start + _CONTEXTS_PER_PRODUCT] @ outputs
            max_scores = scores.max(axis=1)
            scores -= max_scores[:, None]
            log_z[start : start + _CONTEXTS_PER_PRODUCT] = (
                np.log(np.exp(scores, out=scores) @ priors) + max_scores
            )
        return log_z

    def _by_symbol(self, symbols: np.ndarray, vectors: np.ndarray) -> np.ndarray:
        """Sum the vectors, grouped by symbol."""
        width = vectors.shape[-1]
        sums = np.zeros(len(self.noise) * width, vectors.dtype)
        np.add.at(
            sums,
            np.arange(sums.size).reshape(-1, width).take(symbols, 0).ravel(),
            vectors.ravel(),
        )
        return sums.reshape(-1, width)


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)
