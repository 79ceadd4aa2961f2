"""Byte-pair encoding (BPE) of words using dynamic programming over their prefixes.

A token sequence is a valid BPE encoding if and only if every adjacent pair is *compatible*: encoding the pair's
text on its own yields the same two tokens. Each prefix of a word therefore has a unique last token. An Aho-Corasick
automaton enumerates the tokens that are suffixes of the prefix, the one compatible with its preceding token is
stored, and the ids are recovered by backtracking from the end of the word. Runtime is linear in word length.
"""

import numpy as np

# Byte-level vocabularies map printable Latin-1 bytes to themselves and all other bytes to U+0100 and up.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
CHAR_TO_BYTE = {chr(byte): byte for byte in _PRINTABLE_BYTES} | {
    chr(0x100 + index): byte
    for index, byte in enumerate(sorted(set(range(256)) - set(_PRINTABLE_BYTES)))
}
# If the vocabulary has an end-of-word suffix, a word's last byte is shifted by this offset to get a distinct symbol.
_WORD_END_OFFSET = 0x200
_ALPHABET_SIZE = 2 * _WORD_END_OFFSET
# Encoding is vectorized across words until at most this many remain. The rest are finished in a scalar loop.
_MIN_VECTORIZED_WORDS = 100
_MAX_SENTINEL = 1 << 62


class _AhoCorasickAutomaton:
    """Aho-Corasick automaton whose state is the longest suffix of the input that is a prefix of some token.

    ``longest`` maps each state to its longest matching token, and ``shorter`` maps each token to the longest token
    that is a proper suffix of it.
    """

    def __init__(self, token_strings: dict[int, str], size: int):
        token_ids = {
            token_string: token for token, token_string in token_strings.items()
        }
        prefixes = dict.fromkeys(
            token_string[:end]
            for token_string in token_ids
            for end in range(len(token_string) + 1)
        )
        states = {prefix: state for state, prefix in enumerate(prefixes)}

        def find_longest_suffix(text: str, candidates: dict[str, int]) -> int:
            while text and text not in candidates:
                text = text[1:]
            return candidates.get(text, -1)

        self.longest = np.array(
            [find_longest_suffix(prefix, token_ids) for prefix in states]
        )
        self.shorter = np.array(
            [
                find_longest_suffix(token_strings.get(token, "")[1:], token_ids)
                for token in range(size)
            ]
        )
        self._fallback = np.array(
            [find_longest_suffix(prefix[1:], states) for prefix in states]
        )
        self._moves = {
            states[text[:-1]] * _ALPHABET_SIZE + ord(text[-1]): state
            for text, state in states.items()
            if text
        }
        self._move_table = _build_sorted_lookup(self._moves)

    def step(self, state: int, symbol: int) -> int:
        while state * _ALPHABET_SIZE + symbol not in self._moves:
            state = self._fallback.item(state)
        return self._moves[state * _ALPHABET_SIZE + symbol]

    def step_all(self, states: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        """Vectorized ``step`` over arrays of states and symbols."""
        transition_keys, target_states = self._move_table
        keys, inverse = np.unique(
            states * _ALPHABET_SIZE + symbols, return_inverse=True
        )
        next_states = np.empty_like(keys)
        pending = np.arange(len(keys))
        while len(pending):
            indices = np.searchsorted(transition_keys, keys)
            next_states[pending] = target_states[indices]
            unmatched = np.flatnonzero(transition_keys[indices] != keys)
            states, symbols = np.divmod(keys[unmatched], _ALPHABET_SIZE)
            pending = pending[unmatched]
            keys = self._fallback[states] * _ALPHABET_SIZE + symbols
        return next_states[inverse]


class PrefixEncoder:
    """BPE encoder for words in the byte-level alphabet, built from the ``model`` section of a tokenizer file."""

    def __init__(self, model: dict):
        vocabulary = model["vocab"]
        self._word_end = model.get("end_of_word_suffix")
        self._size = max(vocabulary.values()) + 1
        # The (rank, left, right) merge that produces each token. Base symbols have rank -1.
        self._merges = [(-1, 0, 0)] * self._size
        self._pair_ranks: dict[int, int] = {}

        symbols = {character: character for character in CHAR_TO_BYTE}
        if self._word_end:
            symbols |= {
                character + self._word_end: chr(ord(character) + _WORD_END_OFFSET)
                for character in CHAR_TO_BYTE
            }
        token_strings = {vocabulary[token]: symbol for token, symbol in symbols.items()}
        for rank, (left, right) in enumerate(_parse_merge_pairs(model)):
            token, left, right = (
                vocabulary[left + right],
                vocabulary[left],
                vocabulary[right],
            )
            # Skip unreachable merges, where an earlier merge would apply across the boundary of the two inputs.
            if (
                left in token_strings
                and right in token_strings
                and self._compatible(left, right)
            ):
                token_strings[token] = token_strings[left] + token_strings[right]
                self._merges[token] = (rank, left, right)
                self._pair_ranks[left * self._size + right] = rank

        self._lengths = np.array(
            [len(token_strings.get(token, "")) for token in range(self._size)]
        )
        self._merge_table = np.array(self._merges).T.copy()
        self._pair_table = _build_sorted_lookup(self._pair_ranks)
        self._suffixes = _AhoCorasickAutomaton(token_strings, self._size)

    def encode(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the token count per word. Words must be non-empty."""
        symbols = np.frombuffer(
            " ".join(["", *words, ""]).encode("utf-16-le"), "<u2"
        ).copy()
        separators = np.flatnonzero(symbols == ord(" "))
        if self._word_end:
            symbols[separators[1:] - 1] += _WORD_END_OFFSET
        last_tokens = self._last_tokens(symbols, separators[:-1] + 1, separators[1:])

        is_token_end = np.zeros(len(symbols), bool)
        positions = separators[1:] - 1
        while len(positions := positions[last_tokens[positions] >= 0]):
            is_token_end[positions] = True
            positions = positions - self._lengths[last_tokens[positions]]
        return last_tokens[is_token_end], np.diff(np.cumsum(is_token_end)[separators])

    def _last_tokens(
        self, symbols: np.ndarray, positions: np.ndarray, stops: np.ndarray
    ) -> np.ndarray:
        """Return the last token of the word prefix ending at each symbol, or -1 at word separators."""
        automaton = self._suffixes
        last_tokens = np.full(len(symbols), -1)
        states = np.zeros(len(positions), np.int64)
        while len(positions) > _MIN_VECTORIZED_WORDS:
            states = automaton.step_all(states, symbols[positions])
            pending = positions
            tokens = automaton.longest[states]
            while len(pending):
                last_tokens[pending] = tokens
                previous = last_tokens[pending - self._lengths[tokens]]
                incompatible = np.flatnonzero(previous >= 0)
                incompatible = incompatible[
                    ~self._all_compatible(previous[incompatible], tokens[incompatible])
                ]
                pending = pending[incompatible]
                tokens = automaton.shorter[tokens[incompatible]]
            active = np.flatnonzero(positions + 1 < stops)
            positions = positions[active] + 1
            stops = stops[active]
            states = states[active]

        for start, stop, state in zip(
            positions.tolist(), stops.tolist(), states.tolist()
        ):
            for position in range(start, stop):
                state = automaton.step(state, symbols.item(position))
                token = automaton.longest.item(state)
                while (
                    previous := last_tokens.item(position - self._lengths[token])
                ) >= 0:
                    if self._compatible(previous, token):
                        break
                    token = automaton.shorter.item(token)
                last_tokens[position] = token
        return last_tokens

    def _compatible(self, left: int, right: int) -> bool:
        """Return whether the two tokens are compatible, i.e. no merge would apply across their boundary.

        Their merges are undone in reverse rank order. At each step, the pair spanning the boundary must not have a
        merge that takes priority over the one just undone. Ties go to the leftmost merge.
        """
        rank_limit = _MAX_SENTINEL
        while (
            self._pair_ranks.get(left * self._size + right, _MAX_SENTINEL) >= rank_limit
        ):
            (left_rank, _, left_inner), (right_rank, right_inner, _) = (
                self._merges[left],
                self._merges[right],
            )
            if left_rank > right_rank:
                rank_limit, left = left_rank, left_inner
            elif right_rank >= 0:
                rank_limit, right = right_rank + 1, right_inner
            else:
                return True
        return False

    def _all_compatible(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Vectorized ``_compatible`` over arrays of tokens. Each distinct pair is checked once."""
        (ranks, left_children, right_children), (merged_pairs, pair_ranks) = (
            self._merge_table,
            self._pair_table,
        )
        pairs, inverse = np.unique(left * self._size + right, return_inverse=True)
        is_compatible = np.ones(len(pairs), bool)
        pending = np.arange(len(pairs))
        rank_limit = _MAX_SENTINEL
        while len(pending):
            indices = np.searchsorted(merged_pairs, pairs)
            crosses_boundary = (merged_pairs[indices] == pairs) & (
                pair_ranks[indices] < rank_limit
            )
            is_compatible[pending[crosses_boundary]] = False
            left, right = np.divmod(pairs, self._size)
            rank_limit = np.maximum(ranks[left], ranks[right] + 1)
            inner_left = right_children[left] * self._size + right
            inner_right = left * self._size + left_children[right]
            pairs = np.where(ranks[left] > ranks[right], inner_left, inner_right)
            active = np.flatnonzero(~crosses_boundary & (rank_limit > 0))
            pending = pending[active]
            pairs = pairs[active]
            rank_limit = rank_limit[active]
        return is_compatible[inverse]


def validate_bpe_model(model: dict) -> None:
    """Raise ``ValueError`` for models where encoding by pair compatibility would not match standard BPE."""
    if model["type"] != "BPE" or any(
        map(model.get, ("dropout", "continuing_subword_prefix", "ignore_merges"))
    ):
        raise ValueError("only plain BPE models are supported")
    known_tokens = {
        symbol + suffix
        for symbol in CHAR_TO_BYTE
        for suffix in ("", model.get("end_of_word_suffix") or "")
    }
    if not known_tokens <= model["vocab"].keys():
        raise ValueError("the vocabulary must have a token for every byte")
    for left, right in _parse_merge_pairs(model):
        if (
            left not in known_tokens
            or right not in known_tokens
            or left + right in known_tokens
        ):
            raise ValueError(
                f"the merge of {left!r} and {right!r} must follow its halves and make a new token"
            )
        known_tokens.add(left + right)


def _parse_merge_pairs(model: dict) -> list[list[str]]:
    return [
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in model["merges"]
    ]


def _build_sorted_lookup(mapping: dict[int, int]) -> np.ndarray:
    """Return a two-row array of sorted keys and their values, terminated by a sentinel larger than any key."""
    return np.array([*sorted(mapping.items()), (_MAX_SENTINEL, _MAX_SENTINEL)]).T.copy()
