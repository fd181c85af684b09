"""Byte-pair encoding (BPE) as a single-pass finite-state transducer.

A token sequence is the BPE encoding of its bytes if and only if every adjacent pair is the BPE encoding of that pair's
bytes (Berglund and van der Merwe, 2023). A nondeterministic transducer can therefore propose token boundaries and
validate each token against the previous one. The determinized transducer tracks all hypotheses at once and emits a
token as soon as they agree on it. It has too many states to enumerate, so states are built lazily on first use.
"""

from __future__ import annotations

import marshal
from collections.abc import Mapping

# A candidate tokenization of the pending bytes: the complete token ids and the prefix of the next token.
Hypothesis = tuple[tuple[int, ...], bytes]

_END_SYMBOL = 256
_ALPHABET_SIZE = 257
_NO_MERGE = 2**62
# The latest `marshal` format version that serializes equal values to identical bytes.
_PLAIN_FORMAT = 2


class MergeTransducer:
    """BPE transducer for a vocabulary of byte strings ranked by merge order, where a token's rank is its id.

    The transition cache is cleared once it exceeds `max_arcs` entries, which bounds memory use.
    """

    def __init__(self, ranks: Mapping[bytes, int], max_arcs: int = 400_000) -> None:
        self._ranks, self._max_arcs = ranks, max_arcs
        self._tokens = {rank: token for token, rank in ranks.items()}
        self._beginnings = {
            token[:end] for token in ranks for end in range(1, len(token) + 1)
        }
        self._forget()

    def _forget(self) -> None:
        # State ids are multiples of the alphabet size, so `state + symbol` is a unique arc key.
        self._arcs: dict[int, tuple[int, tuple[int, ...]]] = {_END_SYMBOL: (0, ())}
        # Hypotheses are only needed to build new arcs, so they are stored serialized, using a fifth of the memory.
        self._guesses: list[bytes] = []
        self._states: dict[bytes, int] = {}
        self._stable: dict[tuple[int, ...], bool] = {}
        self._number(())

    def encode(self, piece: bytes) -> list[int]:
        """Return the token ids for `piece`. A piece in the vocabulary is one token, even if no merges produce it."""
        if piece in self._ranks:
            return [self._ranks[piece]]
        arcs, state, ids = self._arcs, 0, []
        for symbol in (*piece, _END_SYMBOL):
            arc = arcs.get(state + symbol)
            if arc is None:
                arc = self._determinise(state, symbol)
                arcs = self._arcs
            state, emitted = arc
            ids += emitted
        return ids

    def longest_lookahead(self) -> int:
        """Return the maximum number of bytes read but not yet emitted in any state built so far."""
        hypotheses = (marshal.loads(state)[0] for state in self._guesses[1:])
        return max(
            (
                len(prefix) + sum(len(self._tokens[token_id]) for token_id in ids)
                for ids, prefix in hypotheses
            ),
            default=0,
        )

    def _determinise(self, state: int, symbol: int) -> tuple[int, tuple[int, ...]]:
        """Build and cache the outgoing arc from `state` for a byte or the end-of-piece symbol."""
        hypotheses = marshal.loads(self._guesses[state // _ALPHABET_SIZE])
        if len(self._arcs) > self._max_arcs:
            self._forget()
            state = self._number(hypotheses)
        if symbol == _END_SYMBOL:
            arc = 0, self._finish(hypotheses)
        else:
            byte = bytes((symbol,))
            end_arc = self._arcs.get(state + _END_SYMBOL) or self._arcs.setdefault(
                state + _END_SYMBOL, (0, self._finish(hypotheses))
            )
            active = [
                (ids, prefix + byte)
                for ids, prefix in hypotheses
                if prefix + byte in self._beginnings
            ]
            active.append((end_arc[1], byte))
            emitted = _common_prefix([ids for ids, _ in active])
            arc = (
                self._number(
                    tuple((ids[len(emitted) :], prefix) for ids, prefix in active)
                ),
                emitted,
            )
        self._arcs[state + symbol] = arc
        return arc

    def _number(self, hypotheses: tuple[Hypothesis, ...]) -> int:
        serialized = marshal.dumps(hypotheses, _PLAIN_FORMAT)
        if serialized not in self._states:
            self._states[serialized] = len(self._guesses) * _ALPHABET_SIZE
            self._guesses.append(serialized)
        return self._states[serialized]

    def _finish(self, hypotheses: tuple[Hypothesis, ...]) -> tuple[int, ...]:
        """Return the pending token ids assuming a token boundary here. Exactly one hypothesis is valid in that case."""
        candidates = (
            (*ids, self._ranks[prefix])
            for ids, prefix in hypotheses
            if prefix in self._ranks
        )
        return next(ids for ids in candidates if self._is_stable(ids[-2:]))

    def _is_stable(self, ids: tuple[int, ...]) -> bool:
        """Return whether applying BPE to the bytes of one or two tokens reproduces the same tokens."""
        if ids not in self._stable:
            tokens = [self._tokens[token_id] for token_id in ids]
            self._stable[ids] = self._merge(b"".join(tokens)) == tokens
        return self._stable[ids]

    def _merge(self, data: bytes) -> list[bytes]:
        """Repeatedly merge the lowest-ranked adjacent pair, leftmost on ties, until no merge applies."""
        parts = [data[i : i + 1] for i in range(len(data))]
        while len(parts) > 1:
            pair_ranks = [
                self._ranks.get(left + right, _NO_MERGE)
                for left, right in zip(parts, parts[1:])
            ]
            if (min_rank := min(pair_ranks)) == _NO_MERGE:
                break
            i = pair_ranks.index(min_rank)
            parts[i : i + 2] = [self._tokens[min_rank]]
        return parts


def _common_prefix(sequences: list[tuple[int, ...]]) -> tuple[int, ...]:
    low, high = min(sequences), max(sequences)
    return low[
        : next((i for i, token_id in enumerate(low) if token_id != high[i]), len(low))
    ]
