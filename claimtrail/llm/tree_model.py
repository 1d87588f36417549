"""A conditional random field on DOM trees, with exact sum-product inference.

Each node is boilerplate, content, or layout (a container of both). Node features define the unary
potentials, and a parent-child table defines the pairwise potentials. Messages pass from the leaves
to the root and back, one level at a time, vectorised across all pages in a batch.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from claimtrail.llm.chunks import offsets_of, run_start_mask
from claimtrail.llm.page_features import FEATURES, Page

BOILERPLATE, CONTENT, LAYOUT = STATES = range(3)

# Prior log-odds of content versus boilerplate for each feature.
_PRIOR_ODDS = {
    "text_block": -3.0,
    "in_landmark": 5.0,
    "beside_landmark": -4.0,
    "in_furniture": -8.0,
    "in_named_article": 1.5,
    "in_densest": 4.0,
    "link_share": -3.0,
    "length": 1.0,
    "sentence": 0.3,
    "paragraph": 0.5,
    "heading": 1.0,
    "title": 3.5,
    "notice": -2.5,
}
# Prior pairwise log-potentials, indexed by parent state (row) and child state (column).
_PRIOR_LINKS = ((0.5, -5.0, -5.0), (-1.5, 0.5, -3.0), (-0.5, -0.5, -0.5))
_LOG_ZERO = -1e4
_TOLERANCE = 1e-5


@dataclass(frozen=True)
class Forest:
    """The flattened DOM trees of a batch of pages; page `i` has nodes `bounds[i]:bounds[i + 1]`."""

    parents: np.ndarray
    features: np.ndarray
    bounds: np.ndarray
    # Node indices grouped by increasing depth, excluding the roots.
    levels: list[np.ndarray]

    @classmethod
    def of(cls, pages: Sequence[Page]) -> "Forest":
        """Build a forest from one or more pages, indexing their nodes consecutively."""
        bounds = offsets_of([len(page.parents) for page in pages])
        parents = np.concatenate(
            [page.parents + offset for page, offset in zip(pages, bounds)]
        )
        depths = np.concatenate([page.depths for page in pages])
        by_depth = np.argsort(depths, kind="stable")
        levels = np.split(by_depth, np.flatnonzero(run_start_mask(depths[by_depth])))[
            2:
        ]
        return cls(
            parents, np.concatenate([page.features for page in pages]), bounds, levels
        )

    @property
    def is_text(self) -> np.ndarray:
        """Boolean mask of the nodes that are text blocks."""
        return self.features[:, FEATURES.index("text_block")] > 0


@dataclass(frozen=True)
class Beliefs:
    """Inference results: node marginals, expected parent-child state pair counts, and log Z."""

    marginals: np.ndarray
    link_counts: np.ndarray
    log_partition: float


@dataclass(frozen=True)
class TreeModel:
    """CRF log-potentials: `weights` has one row per feature and `links` one per parent state."""

    weights: np.ndarray
    links: np.ndarray

    @classmethod
    def prior(cls) -> "TreeModel":
        """Return the prior model, used to initialise and regularise training."""
        log_odds = np.array([_PRIOR_ODDS.get(name, 0.0) for name in FEATURES])
        return cls(np.outer(log_odds, [-0.5, 0.5, 0.0]), np.array(_PRIOR_LINKS))

    def infer(self, forest: Forest, is_content: np.ndarray | None = None) -> Beliefs:
        """Run belief propagation, clamping text blocks to the `is_content` labels if given."""
        inside = forest.features @ self.weights
        inside[forest.is_text, LAYOUT] = _LOG_ZERO
        if is_content is not None:
            inside[forest.is_text & is_content, BOILERPLATE] = _LOG_ZERO
            inside[forest.is_text & ~is_content, CONTENT] = _LOG_ZERO

        messages = np.zeros_like(inside)
        for nodes in reversed(forest.levels):
            messages[nodes] = _logsumexp(inside[nodes, None, :] + self.links)
            np.add.at(inside, forest.parents[nodes], messages[nodes])

        roots = forest.bounds[:-1]
        log_partitions = _logsumexp(inside[roots])
        marginals = np.zeros_like(inside)
        link_counts = np.zeros_like(self.links)
        marginals[roots] = np.exp(inside[roots] - log_partitions[:, None])
        for nodes in forest.levels:
            conditional = np.exp(
                inside[nodes, None, :] + self.links - messages[nodes, :, None]
            )
            joint = marginals[forest.parents[nodes], :, None] * conditional
            marginals[nodes] = joint.sum(axis=1)
            link_counts += joint.sum(axis=0)
        return Beliefs(marginals, link_counts, float(log_partitions.sum()))


def fit(forest: Forest, is_content: np.ndarray, ridge: float) -> TreeModel:
    """Fit the model by maximising the log-likelihood of the text block labels, with an L2 penalty
    of strength `ridge` towards the prior. The states of ancestor elements are marginalised out.

    Gradient ascent increases the step size when the objective improves and reduces it otherwise,
    stopping once the predicted improvement is within the tolerance.
    """
    prior = TreeModel.prior()
    num_blocks = max(int(forest.is_text.sum()), 1)

    def build_model(delta: np.ndarray) -> TreeModel:
        return TreeModel(
            prior.weights + delta[len(STATES) :], prior.links + delta[: len(STATES)]
        )

    def objective(delta: np.ndarray) -> tuple[float, np.ndarray]:
        clamped = build_model(delta).infer(forest, is_content)
        free = build_model(delta).infer(forest)
        weight_gradient = forest.features.T @ (clamped.marginals - free.marginals)
        gradient = np.vstack([clamped.link_counts - free.link_counts, weight_gradient])
        log_likelihood = (clamped.log_partition - free.log_partition) / num_blocks
        return (
            log_likelihood - ridge * (delta**2).sum() / 2,
            gradient / num_blocks - ridge * delta,
        )

    delta, step_size = np.zeros((len(STATES) + len(FEATURES), len(STATES))), 1.0
    value, gradient = objective(delta)
    while step_size * (gradient**2).sum() > _TOLERANCE:
        trial = objective(delta + step_size * gradient)
        if trial[0] > value:
            delta, (value, gradient), step_size = (
                delta + step_size * gradient,
                trial,
                step_size * 2,
            )
        else:
            step_size /= 4
    return build_model(delta)


def _logsumexp(values: np.ndarray) -> np.ndarray:
    return np.logaddexp(np.logaddexp(values[..., 0], values[..., 1]), values[..., 2])
