"""Log-bilinear language model trained with noise-contrastive estimation (Mnih and Teh, 2012).

The predicted embedding is the sum of the context embeddings, each multiplied by a position-specific
matrix. A symbol's logit is the dot product of its target embedding and the prediction, plus a bias.
"""

from dataclasses import dataclass

import numpy as np

from gridcast.llm.logistic import sigmoid

_GROUP_SIZE = 64
_TRAIN_BATCH_SIZE = 32 * _GROUP_SIZE
_NOISE_SAMPLES = 16
_SCORING_BATCH_SIZE = 256


@dataclass(frozen=True)
class LogBilinear:
    """A log-bilinear model, stored as one flat parameter vector that tasks exchange and average."""

    parameters: np.ndarray
    n_symbols: int
    context: int
    width: int

    @classmethod
    def initial(
        cls, unigram_probs: np.ndarray, context: int, width: int, seed: int
    ) -> "LogBilinear":
        """Initialise a model that predicts approximately ``unigram_probs`` in any context."""
        n_parameters = (2 * len(unigram_probs) + context * width) * width + len(
            unigram_probs
        )
        parameters = (
            np.random.default_rng(seed).normal(0, 0.1, n_parameters).astype(np.float32)
        )
        parameters[-len(unigram_probs) :] = np.log(unigram_probs)
        return cls(parameters, len(unigram_probs), context, width)

    def parts(self) -> tuple[np.ndarray, ...]:
        """Return views of the context embeddings, position matrices, target embeddings and biases."""
        matrix = self.parameters[: -self.n_symbols].reshape(-1, self.width)
        blocks = np.split(matrix, [self.n_symbols, len(matrix) - self.n_symbols])
        return *blocks, self.parameters[-self.n_symbols :]

    def log_probabilities(
        self, contexts: np.ndarray, targets: np.ndarray
    ) -> np.ndarray:
        """Return each target's natural log probability under a softmax over all symbols."""
        input_emb, position_weights, output_emb, biases = self.parts()
        shape = (self.n_symbols,) * self.context
        context_ids, inverse = np.unique(
            np.ravel_multi_index(contexts.T, shape), return_inverse=True
        )
        unique_contexts = np.stack(np.unravel_index(context_ids, shape), axis=1)
        predicted = (
            input_emb.take(unique_contexts, 0).reshape(len(unique_contexts), -1)
            @ position_weights
        )
        log_normalisers = np.empty(len(predicted))
        for start in range(0, len(predicted), _SCORING_BATCH_SIZE):
            logits = predicted[start : start + _SCORING_BATCH_SIZE] @ output_emb.T
            logits += biases
            max_logits = logits.max(1)
            logits -= max_logits[:, None]
            sum_exp = np.exp(logits, out=logits).sum(1)
            log_normalisers[start : start + _SCORING_BATCH_SIZE] = max_logits + np.log(
                sum_exp
            )
        target_scores = np.einsum(
            "ij,ij->i", predicted.take(inverse, 0), output_emb.take(targets, 0)
        )
        return np.minimum(target_scores + biases[targets] - log_normalisers[inverse], 0)

    def trained(
        self,
        contexts: np.ndarray,
        targets: np.ndarray,
        noise_probs: np.ndarray,
        learning_rate: float,
        rng: np.random.Generator,
    ) -> "LogBilinear":
        """Return a copy of the model trained for one AdaGrad epoch on the shuffled examples."""
        model = LogBilinear(
            self.parameters.copy(), self.n_symbols, self.context, self.width
        )
        order = np.resize(
            rng.permutation(len(targets)), -(-len(targets) // _GROUP_SIZE) * _GROUP_SIZE
        )
        noise_samples = rng.choice(
            len(noise_probs), (len(order) // _GROUP_SIZE, _NOISE_SAMPLES), p=noise_probs
        )
        noise_logits = np.log(_NOISE_SAMPLES * noise_probs).astype(np.float32)
        sum_sq_grads = np.ones_like(model.parameters)
        for start in range(0, len(order), _TRAIN_BATCH_SIZE):
            batch_indices = order[start : start + _TRAIN_BATCH_SIZE]
            batch_noise = noise_samples[
                start // _GROUP_SIZE : (start + _TRAIN_BATCH_SIZE) // _GROUP_SIZE
            ]
            grad = model.gradient(
                contexts[batch_indices],
                targets[batch_indices],
                batch_noise,
                noise_logits,
            )
            sum_sq_grads += grad * grad
            model.parameters[:] += learning_rate * grad / np.sqrt(sum_sq_grads)
        return model

    def gradient(
        self,
        contexts: np.ndarray,
        targets: np.ndarray,
        noise_samples: np.ndarray,
        noise_logits: np.ndarray,
    ) -> np.ndarray:
        """Compute the gradient of the log-likelihood of classifying targets against noise samples.

        This avoids normalising over all symbols. Examples are split into equal groups, one per row
        of ``noise_samples``. Each group shares its samples, so they are scored by matrix products.
        """
        input_emb, position_weights, output_emb, biases = self.parts()
        offsets = biases - noise_logits
        context_emb = input_emb.take(contexts, 0).reshape(len(targets), -1)
        predicted = context_emb @ position_weights
        grouped = predicted.reshape(len(noise_samples), -1, self.width)
        target_emb = output_emb.take(targets, 0)
        noise_emb = output_emb.take(noise_samples, 0)

        grad_target_logits = sigmoid(
            -np.einsum("ij,ij->i", predicted, target_emb) - offsets[targets]
        )[:, None]
        grad_sampled_logits = -sigmoid(
            grouped @ noise_emb.transpose(0, 2, 1) + offsets[noise_samples][:, None]
        )
        grad_predicted = grad_target_logits * target_emb + (
            grad_sampled_logits @ noise_emb
        ).reshape(predicted.shape)
        grad_noise_emb = (grad_sampled_logits.transpose(0, 2, 1) @ grouped).reshape(
            -1, self.width
        )
        symbols = np.concatenate([targets, noise_samples.ravel()])
        grads = [
            self._sum_by_symbol(contexts.ravel(), grad_predicted @ position_weights.T),
            (context_emb.T @ grad_predicted).ravel(),
            self._sum_by_symbol(
                symbols,
                np.concatenate([grad_target_logits * predicted, grad_noise_emb]),
            ),
            np.bincount(
                symbols,
                np.append(grad_target_logits, grad_sampled_logits.sum(1)),
                self.n_symbols,
            ),
        ]
        return np.concatenate(grads, dtype=self.parameters.dtype)

    def _sum_by_symbol(self, symbols: np.ndarray, rows: np.ndarray) -> np.ndarray:
        flat_indices = symbols[:, None] * self.width + np.arange(self.width)
        return np.bincount(
            flat_indices.ravel(), rows.ravel(), self.n_symbols * self.width
        )
