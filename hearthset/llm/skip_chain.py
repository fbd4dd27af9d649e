"""A skip-chain conditional random field (Sutton and McCallum, 2004) with loopy belief propagation for inference.

In addition to the linear chain between adjacent tokens, skip edges connect distant mentions of the same entity
and share a single potential table. They form a star whose hub is the mention with the strongest entity evidence,
so there are no more edges than mentions and any two mentions are at most two edges apart.

Mentions with uninformative context carry little evidence, but a hundred of them would outweigh the one that
introduces a name. With ``discounts_repeats``, each skip edge's potential is therefore divided, per hub label, by its
expectation under the leaf's local context. A leaf then only sends its hub evidence received via other skip edges.

Arrays have shape (n_labels, n_tokens), and all messages are updated in parallel in each iteration (sweep),
so a chunk of texts costs a few dozen matrix multiplications.
"""

from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np

# Evidence propagates one edge per sweep, and must cross an entity, a skip edge, and then the linked mention.
SWEEPS = 7

# The initial sweeps use only chain edges, to compute each mention's local context.
_CONTEXT_SWEEPS = 2

_LEARNING_RATE = 1.0
_DAMPING = 40.0
_HEAD_START = 0.5
_MAX_POTENTIAL = 8.0


class Graph(NamedTuple):
    """The token graph for a batch of texts.

    ``features`` has shape (n_templates, n_tokens). ``firsts`` holds the index of each text's first token.
    Token ``mentions[i]`` belongs to group ``groups[i]``. Group ids start at 0, and each group has two or more mentions.
    """

    features: np.ndarray
    firsts: np.ndarray
    mentions: np.ndarray
    groups: np.ndarray


class Block(NamedTuple):
    """A slice of a long text that starts at token index ``offset`` and uses the full text's group ids.

    Blocks overlap, and ``is_own`` assigns each token to exactly one of them. In that block, the token has at least
    one context token per sweep on each side, except at the text boundaries.
    """

    graph: Graph
    offset: int
    is_own: np.ndarray


class _HubMessages(NamedTuple):
    """Per-group state for one sweep: the hub's belief (``believed``) and its summed incoming messages (``heard``)."""

    believed: np.ndarray
    heard: np.ndarray


class _Beliefs(NamedTuple):
    """Token marginals, plus the beliefs at both endpoints of each edge excluding that edge's message."""

    marginals: np.ndarray
    chain_ends: tuple[np.ndarray, np.ndarray]
    skip_ends: tuple[np.ndarray, np.ndarray]
    skip_edges: tuple[np.ndarray, np.ndarray]


class SkipChainCRF:
    """A CRF with log potentials per feature and label (``emissions``) and per label pair (``chain``, ``skip``)."""

    def __init__(self, n_features: int, n_labels: int, discounts_repeats: bool = False):
        self.discounts_repeats = discounts_repeats
        self.emissions = np.zeros((n_features, n_labels), np.float32)
        self.chain = np.zeros((n_labels, n_labels), np.float32)
        self.skip = np.zeros((n_labels, n_labels), np.float32)

    def marginals(self, graph: Graph, sweeps: int = SWEEPS) -> np.ndarray:
        """Return the marginal probability of each label for each token."""
        return self._propagate(graph, sweeps).marginals

    def marginals_by_block(
        self, blocks: Iterable[Block], n_groups: int, sweeps: int = SWEEPS
    ) -> Iterator[np.ndarray]:
        """Yield each block's marginals, which match the full-text marginals for the tokens the block owns.

        Only hub messages are stored, so memory scales with the number of groups rather than tokens. The
        trade-off is one pass over ``blocks`` per sweep, in which each block replays all previous sweeps.
        """
        hubs, history = self._hubs(blocks, n_groups), []
        for _ in range(_CONTEXT_SWEEPS, sweeps + 1):
            shape = (len(self.chain), n_groups)
            hub_messages = _HubMessages(np.zeros(shape, np.float32), np.zeros(shape))
            for block in blocks:
                messages, is_hub = self._replayed(block, hubs, history)
                hub_beliefs, leaf_messages = messages.send()
                groups = block.graph.groups
                is_owned = block.is_own[block.graph.mentions]
                hub_messages.believed[:, groups[is_hub & is_owned]] = hub_beliefs[
                    :, is_owned[is_hub]
                ]
                np.add.at(
                    hub_messages.heard.T,
                    groups[~is_hub & is_owned],
                    leaf_messages[:, is_owned[~is_hub]].T,
                )
            history.append(hub_messages)
        for block in blocks:
            messages, _ = self._replayed(block, hubs, history)
            yield messages.marginals()

    def fit(self, batches: Sequence[tuple[Graph, np.ndarray]], epochs: int) -> None:
        """Maximise the label likelihood with Adagrad, approximating marginals by belief propagation.

        Every feature is initialised with a bias towards label 0, so rare features are not mistaken for entities.
        """
        self.emissions[:, 0] = _HEAD_START
        params = (self.emissions, self.chain, self.skip)
        accumulators = [np.full_like(param, _DAMPING) for param in params]
        for _ in range(epochs):
            for graph, labels in batches:
                for param, accumulator, grad in zip(
                    params, accumulators, self._gradients(graph, labels), strict=True
                ):
                    accumulator += grad**2
                    param += _LEARNING_RATE * grad / np.sqrt(accumulator)
                    param.clip(-_MAX_POTENTIAL, _MAX_POTENTIAL, out=param)

    def _gradients(self, graph: Graph, labels: np.ndarray) -> list[np.ndarray]:
        beliefs = self._propagate(graph, SWEEPS)
        one_hot = np.eye(len(self.chain), dtype=np.float32)[:, labels]
        features = graph.features.ravel()
        n_templates = len(graph.features)
        errors = np.tile(one_hot - beliefs.marginals, n_templates)
        emissions = np.stack(
            [np.bincount(features, error, len(self.emissions)) for error in errors],
            axis=1,
        )
        edge_starts = np.delete(np.arange(len(labels)), graph.firsts) - 1
        left, right = (end[:, edge_starts] for end in beliefs.chain_ends)
        chain = one_hot[:, edge_starts] @ one_hot[
            :, edge_starts + 1
        ].T - _expected_pair_counts(self.chain, left, right)
        hubs, leaves = beliefs.skip_edges
        skip = one_hot[:, hubs] @ one_hot[:, leaves].T - _expected_pair_counts(
            self.skip, *beliefs.skip_ends
        )
        return [emissions.astype(np.float32), chain, (skip + skip.T) / 2]

    def _scores(self, graph: Graph) -> np.ndarray:
        return np.ascontiguousarray(
            sum(self.emissions.take(template, axis=0) for template in graph.features).T
        )

    def _propagate(self, graph: Graph, sweeps: int) -> _Beliefs:
        scores = self._scores(graph)
        hubs, leaves, leaf_groups = _build_skip_edges(
            graph.mentions, graph.groups, scores
        )
        messages = _Messages(self, scores, graph.firsts, hubs, leaves)
        for _ in range(_CONTEXT_SWEEPS, sweeps + 1):
            hub_beliefs, leaf_messages = messages.send()
            messages.receive(
                hub_beliefs[:, leaf_groups],
                np.array([np.bincount(leaf_groups, row) for row in leaf_messages]),
            )
        skip_ends = messages.hub_ends, messages.leaf_ends
        return _Beliefs(
            messages.marginals(),
            messages.chain_ends,
            skip_ends,
            (hubs[leaf_groups], leaves),
        )

    def _hubs(self, blocks: Iterable[Block], n_groups: int) -> np.ndarray:
        """Return the token index of each group's hub within the full text."""
        hubs = np.zeros(n_groups, np.int64)
        max_evidence = np.full(n_groups, -np.inf)
        for graph, offset, is_owned in blocks:
            scores = self._scores(graph)
            mention_mask = is_owned[graph.mentions]
            candidates, _, _ = _build_skip_edges(
                graph.mentions[mention_mask], graph.groups[mention_mask], scores
            )
            groups = np.unique(graph.groups[mention_mask])
            evidence = _entity_evidence(scores, candidates)
            improved = evidence > max_evidence[groups]
            hubs[groups[improved]], max_evidence[groups[improved]] = (
                offset + candidates[improved],
                evidence[improved],
            )
        return hubs

    def _replayed(
        self, block: Block, hubs: np.ndarray, history: Sequence[_HubMessages]
    ) -> tuple["_Messages", np.ndarray]:
        """Replay the sweeps in ``history`` and return the block's messages and a mask of its hub mentions."""
        _, text_starts, mentions, groups = block.graph
        is_hub = block.offset + mentions == hubs[groups]
        messages = _Messages(
            self,
            self._scores(block.graph),
            text_starts,
            mentions[is_hub],
            mentions[~is_hub],
        )
        for hub_beliefs, message_sums in history:
            messages.send()
            messages.receive(
                hub_beliefs[:, groups[~is_hub]], message_sums[:, groups[is_hub]]
            )
        return messages, is_hub


class _Messages:
    """Belief propagation state. Each sweep calls ``send``, routes the hub and leaf messages, then calls ``receive``."""

    def __init__(
        self,
        crf: SkipChainCRF,
        scores: np.ndarray,
        text_starts: np.ndarray,
        hubs: np.ndarray,
        leaves: np.ndarray,
    ):
        self._chain = np.exp(crf.chain)
        self._skip = np.exp(crf.skip)
        self._firsts = text_starts
        self._linked = np.concatenate([hubs, leaves])
        self._n_hubs = len(hubs)
        self._linked_scores = scores[:, self._linked]
        # Each token's belief from its features and skip edges, and the incoming messages from adjacent tokens.
        self._own = _softmax(scores)
        self._from_left, self._from_right = np.ones_like(self._own), np.ones_like(
            self._own
        )
        self._from_skips = np.zeros_like(self._linked_scores)
        self._said_before = self._said = 0
        self._discounts = None if crf.discounts_repeats else 0
        self.chain_ends = self.hub_ends = self.leaf_ends = None
        for _ in range(_CONTEXT_SWEEPS - 1):
            self._pass_along_chain()

    def send(self) -> tuple[np.ndarray, np.ndarray]:
        """Pass messages along the chain and return the hub beliefs and leaf-to-hub messages in log space."""
        self._pass_along_chain()
        logits = self._linked_scores + np.log(
            self._from_left[:, self._linked] * self._from_right[:, self._linked]
        )
        self.leaf_ends = _softmax(logits[:, self._n_hubs :])
        self._said_before, self._said = self._said, np.log(self._skip @ self.leaf_ends)
        return (logits + self._from_skips)[:, : self._n_hubs], self._said

    def receive(self, hub_beliefs: np.ndarray, message_sums: np.ndarray) -> None:
        """Update the skip-edge messages from ``hub_beliefs`` (per leaf) and incoming ``message_sums`` (per hub)."""
        if self._discounts is None:
            self._discounts = message_sums
        self.hub_ends = _softmax(hub_beliefs - self._said_before)
        self._from_skips[:, : self._n_hubs] = message_sums - self._discounts
        self._from_skips[:, self._n_hubs :] = np.log(self._skip.T @ self.hub_ends)
        self._own[:, self._linked] = _softmax(self._linked_scores + self._from_skips)

    def marginals(self) -> np.ndarray:
        return _normalise(self._own * self._from_left * self._from_right)

    def _pass_along_chain(self) -> None:
        local_beliefs = self._own
        from_left = self._from_left
        from_right = self._from_right
        self.chain_ends = (
            local_beliefs[:, :-1] * from_left[:, :-1],
            local_beliefs[:, 1:] * from_right[:, 1:],
        )
        _normalise(self._chain.T @ self.chain_ends[0], out=from_left[:, 1:])
        _normalise(self._chain @ self.chain_ends[1], out=from_right[:, :-1])
        from_left[:, self._firsts] = from_right[:, self._firsts - 1] = 1


def _build_skip_edges(
    mentions: np.ndarray, groups: np.ndarray, scores: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the hubs, leaves and leaf group ids. A group's hub is its first mention with the highest evidence."""
    order = np.lexsort([-_entity_evidence(scores, mentions), groups])
    mentions, groups = mentions[order], groups[order]
    is_hub = np.diff(groups, prepend=-1) > 0
    return mentions[is_hub], mentions[~is_hub], groups[~is_hub]


def _entity_evidence(scores: np.ndarray, tokens: np.ndarray) -> np.ndarray:
    """Return the score margin of the best entity label over label 0 for each of ``tokens``."""
    return scores[1:, tokens].max(axis=0) - scores[0, tokens]


def _expected_pair_counts(
    log_potentials: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the expected count of each label pair over a set of edges, given their endpoint beliefs."""
    potentials = np.exp(log_potentials)
    return potentials * ((left / (left * (potentials @ right)).sum(axis=0)) @ right.T)


def _softmax(logits: np.ndarray) -> np.ndarray:
    """Compute a column-wise softmax, flooring the odds at exp(-30) to avoid underflow in later products."""
    return _normalise(np.exp(np.maximum(logits - logits.max(axis=0), -30)))


def _normalise(columns: np.ndarray, out: np.ndarray | None = None) -> np.ndarray:
    return np.divide(columns, columns.sum(axis=0), out=out)
