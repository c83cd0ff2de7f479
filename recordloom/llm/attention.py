"""A multiple instance learning (MIL) classifier with gated attention (Ilse, Tomczak and Welling, 2018).

Each instance is encoded, the encodings in a bag are pooled using learned attention weights, and the pooled vector is
scored. Labels exist only at the bag level, so the attention must learn which instances determine the label.
"""

from dataclasses import dataclass
from types import SimpleNamespace

import numpy as np

from recordloom.llm import ragged

ENCODING_SIZE, ATTENTION_SIZE = 32, 16
STEPS, BAGS_PER_STEP = 600, 64
LEARNING_RATE, WEIGHT_DECAY = 0.01, 0.001

_MIN_FEATURE_SCALE = 0.05
# Weight decay would keep the attention near uniform, diluting the signal of a single key instance in a large bag.
_NO_DECAY_PARAMS = ("content", "gate", "attend")


@dataclass(frozen=True)
class AttentionModel:
    """Learned weights, plus the mean (``centre``) and scale (``spread``) used to standardize features."""

    centre: np.ndarray
    spread: np.ndarray
    weights: dict[str, np.ndarray]

    def forward(self, features: np.ndarray, bag_sizes: np.ndarray) -> SimpleNamespace:
        """Run the forward pass and return all activations, including ``attention`` and each bag's ``score``."""
        weights = self.weights
        offsets = ragged.sizes_to_offsets(bag_sizes)[:-1]
        inputs = (features - self.centre) / self.spread
        encoded = np.tanh(inputs @ weights["encode"] + weights["encode_bias"])
        content = np.tanh(encoded @ weights["content"])
        gate = _sigmoid(encoded @ weights["gate"])
        attn_logits = (content * gate) @ weights["attend"]
        attention = np.exp(
            attn_logits
            - np.repeat(np.maximum.reduceat(attn_logits, offsets), bag_sizes)
        )
        attention /= np.repeat(np.add.reduceat(attention, offsets), bag_sizes)
        pooled = np.add.reduceat(attention[:, None] * encoded, offsets)
        score = _sigmoid(pooled @ weights["score"] + weights["score_bias"])
        return SimpleNamespace(
            inputs=inputs,
            encoded=encoded,
            content=content,
            gate=gate,
            attention=attention,
            pooled=pooled,
            score=score,
        )

    def gradients(
        self, features: np.ndarray, bag_sizes: np.ndarray, labels: np.ndarray
    ) -> dict[str, np.ndarray]:
        """Compute the gradient of the mean cross-entropy loss with respect to each weight."""
        weights = self.weights
        activations = self.forward(features, bag_sizes)
        bag_ids = ragged.segment_ids(bag_sizes)
        d_logit = (activations.score - labels) / len(labels)
        weighted_d_logit = d_logit[bag_ids] * activations.attention
        d_attn_logits = weighted_d_logit * (
            (activations.encoded - activations.pooled[bag_ids]) @ weights["score"]
        )
        d_gated = np.outer(d_attn_logits, weights["attend"])
        d_content = d_gated * activations.gate * (1 - activations.content**2)
        d_gate = (
            d_gated * activations.content * activations.gate * (1 - activations.gate)
        )
        d_encoded = (
            np.outer(weighted_d_logit, weights["score"])
            + d_content @ weights["content"].T
            + d_gate @ weights["gate"].T
        )
        d_hidden = d_encoded * (1 - activations.encoded**2)
        return {
            "encode": activations.inputs.T @ d_hidden,
            "encode_bias": d_hidden.sum(axis=0),
            "content": activations.encoded.T @ d_content,
            "gate": activations.encoded.T @ d_gate,
            "attend": (activations.content * activations.gate).T @ d_attn_logits,
            "score": activations.pooled.T @ d_logit,
            "score_bias": d_logit.sum(keepdims=True),
        }


def init_model(
    mean: np.ndarray, scale: np.ndarray, rng: np.random.Generator, logit: float = 0
) -> AttentionModel:
    """Initialize a model that outputs the same ``logit`` for every bag."""
    shapes = {
        "encode": (len(mean), ENCODING_SIZE),
        "encode_bias": (ENCODING_SIZE,),
        "content": (ENCODING_SIZE, ATTENTION_SIZE),
        "gate": (ENCODING_SIZE, ATTENTION_SIZE),
        "attend": (ATTENTION_SIZE,),
    }
    weights = {
        name: rng.normal(0, 0.5 / np.sqrt(shape[0]), shape)
        for name, shape in shapes.items()
    }
    weights |= {
        "score": np.zeros(ENCODING_SIZE),
        "score_bias": np.full(1, logit, np.float64),
    }
    return AttentionModel(mean, scale, weights)


def fit(
    features: np.ndarray, bag_sizes: np.ndarray, labels: np.ndarray, seed: int = 0
) -> AttentionModel:
    """Train with Adam on random mini-batches of bags, decaying the learning rate linearly to zero. Deterministic."""
    rng = np.random.default_rng(seed)
    offsets = ragged.sizes_to_offsets(bag_sizes)
    scale = np.maximum(
        features.std(axis=0, dtype=np.float32), _MIN_FEATURE_SCALE
    ).astype(np.float64)
    model = init_model(features.mean(axis=0, dtype=np.float64), scale, rng)
    first_moments = dict.fromkeys(model.weights, 0.0)
    second_moments = dict.fromkeys(model.weights, 0.0)
    for step in range(1, STEPS + 1):
        batch = rng.integers(len(bag_sizes), size=min(BAGS_PER_STEP, len(bag_sizes)))
        gradients = model.gradients(
            features[ragged.concat_ranges(offsets[batch], bag_sizes[batch])],
            bag_sizes[batch],
            labels[batch],
        )
        step_size = (
            LEARNING_RATE
            * (1 - step / STEPS)
            * np.sqrt(1 - 0.99**step)
            / (1 - 0.9**step)
        )
        for name, weight in model.weights.items():
            gradient = gradients[name] + (
                0 if name in _NO_DECAY_PARAMS else WEIGHT_DECAY * weight
            )
            first_moments[name] = 0.9 * first_moments[name] + 0.1 * gradient
            second_moments[name] = 0.99 * second_moments[name] + 0.01 * gradient**2
            weight -= (
                step_size * first_moments[name] / (np.sqrt(second_moments[name]) + 1e-8)
            )
    return model


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)
