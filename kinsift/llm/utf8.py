"""Incremental UTF-8 decoding for byte streams in which tokens may end in the middle of a character."""

from __future__ import annotations

_START_STATE = "between characters"
_MAX_PENDING_BYTES = 3

# State machine for well-formed UTF-8 per the Unicode standard. Each state maps to (low byte, high byte, next state).
_TRANSITIONS = {
    _START_STATE: (
        (0x00, 0x7F, _START_STATE),
        (0xC2, 0xDF, "one more"),
        (0xE0, 0xE0, "after E0"),
        (0xE1, 0xEC, "two more"),
        (0xED, 0xED, "after ED"),
        (0xEE, 0xEF, "two more"),
        (0xF0, 0xF0, "after F0"),
        (0xF1, 0xF3, "three more"),
        (0xF4, 0xF4, "after F4"),
    ),
    "one more": ((0x80, 0xBF, _START_STATE),),
    "two more": ((0x80, 0xBF, "one more"),),
    "three more": ((0x80, 0xBF, "two more"),),
    "after E0": ((0xA0, 0xBF, "one more"),),
    "after ED": ((0x80, 0x9F, "one more"),),
    "after F0": ((0x90, 0xBF, "two more"),),
    "after F4": ((0x80, 0x8F, "two more"),),
}
_NEXT_STATE = {
    (state, byte): next_state
    for state, transitions in _TRANSITIONS.items()
    for low, high, next_state in transitions
    for byte in range(low, high + 1)
}


class Utf8StreamDecoder:
    """Incremental decoder that emits each character once its last byte arrives. Invalid bytes become U+FFFD."""

    def __init__(self) -> None:
        self._unfinished = b""

    def feed(self, data: bytes) -> str:
        """Decode `data` and return the completed characters, buffering any incomplete trailing sequence."""
        data = self._unfinished + data
        # UTF-8 is self-synchronizing, so the final state depends only on the last three bytes.
        state, n_pending = _START_STATE, 0
        for byte in data[-_MAX_PENDING_BYTES:]:
            if (state, byte) not in _NEXT_STATE:
                state, n_pending = _START_STATE, 0
            state = _NEXT_STATE.get((state, byte), _START_STATE)
            n_pending = 0 if state == _START_STATE else n_pending + 1
        end = len(data) - n_pending
        self._unfinished = data[end:]
        return data[:end].decode(errors="replace")

    def close(self) -> str:
        """Flush the buffer, returning U+FFFD if the stream ends mid-character and an empty string otherwise."""
        pending, self._unfinished = self._unfinished, b""
        return pending.decode(errors="replace")
