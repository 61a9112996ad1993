"""Chat formatting: conversations written as training text that can be read back.

A turn is written as

    ### role
    text
    </turn>

The control strings ``### `` and ``</turn>`` mark turns only.  Where a text holds
one, with any number of backslashes before it, it gets one backslash more; the
parser takes one off.  Every turn is parsed as soon as it is written: what does
not read back as it was is escaped and parsed again.
"""

import re

import pyarrow as pa
from pyspark.sql import DataFrame

_CONTROL = re.compile(r"(\\*)(### |</turn>)")
_ESCAPED = re.compile(r"\\(\\*(?:### |</turn>))")
_HEAD, _FOOT = "### ", "\n</turn>\n"
SCHEMA = "conv_id long, position long, role string, formatted string, text_start long, text_end long, in_loss boolean"


class Malformed(ValueError):
    """The string is not a sequence of turns."""


def escape(text: str) -> str:
    """Put one more backslash before every control string."""
    return _CONTROL.sub(r"\\\1\2", text)


def unescape(text: str) -> str:
    """Take one backslash off before every control string."""
    return _ESCAPED.sub(r"\1", text)


def _name(role: str) -> str:
    """A role on one line."""
    return role.replace("\\", "\\\\").replace("\n", "\\n")


def _role(name: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], name)


def parse(formatted: str) -> list[tuple[str, str]]:
    """The (role, text) of every turn of a formatted conversation."""
    marks = [m.start(2) for m in _CONTROL.finditer(formatted) if not m[1]]
    turns, at = [], 0
    for head, foot in zip(marks[::2], marks[1::2]):
        line = formatted.find("\n", head)
        if (head != at or not formatted.startswith(_HEAD, head) or not formatted.startswith(_FOOT, foot - 1)
                or not head < line < foot - 1):
            raise Malformed(f"no turn at character {at}")
        turns.append((_role(unescape(formatted[head + len(_HEAD):line])), unescape(formatted[line + 1:foot - 1])))
        at = foot - 1 + len(_FOOT)
    if at != len(formatted) or len(marks) % 2:
        raise Malformed(f"no turn at character {at}")
    return turns


def _reads_back(formatted: str, role: str, text: str) -> bool:
    try:
        return parse(formatted) == [(role, text)]
    except Malformed:
        return False


def format_turn(role: str, text: str) -> tuple[str, int, int]:
    """A turn as training text, and where its (escaped) text starts and ends in it."""
    name, body = _name(role), text
    if not _reads_back(f"{_HEAD}{name}\n{body}{_FOOT}", role, text):
        name, body = escape(name), escape(body)
        if not _reads_back(f"{_HEAD}{name}\n{body}{_FOOT}", role, text):
            raise Malformed("an escaped turn does not read back")
    start = len(_HEAD) + len(name) + 1
    return f"{_HEAD}{name}\n{body}{_FOOT}", start, start + len(body)


def format_conversations(turns: DataFrame, learned_role: str = "assistant") -> DataFrame:
    """Write every row of ``turns`` (conv_id, turn, role, text; other columns are
    ignored) as training text.

    Returns one row per turn: the strings ``formatted`` of a conversation, joined
    in the order of ``position``, are its training text.  Characters
    ``text_start`` to ``text_end`` of the conversation hold the turn's text, and
    count for the loss if ``in_loss``: the role is ``learned_role``.  Turns are
    ordered by turn, a null one first, then by role and text; repeated rows stay.
    A null role or text is empty; ``conv_id`` may be null, which is one
    conversation.  The rows of a conversation follow one another in one
    partition and stream through it, so that its length is not bounded by memory.
    """
    def write(batches):
        last, position, offset = object(), 0, 0
        for batch in batches:
            rows = []
            for conv_id, role, text in zip(*(batch.column(k).to_pylist() for k in (0, 2, 3))):
                if conv_id != last:
                    last, position, offset = conv_id, 0, 0
                formatted, start, end = format_turn(role or "", text or "")
                rows.append((conv_id, position, role or "", formatted, offset + start, offset + end, role == learned_role))
                position, offset = position + 1, offset + len(formatted)
            kinds = (pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.bool_())
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows) if rows else [[]] * 7, kinds)],
                                             [x.split()[0] for x in SCHEMA.split(", ")])

    order = ["conv_id", "turn", "role", "text"]
    return turns.select(order).repartition("conv_id").sortWithinPartitions(order).mapInArrow(write, SCHEMA)


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Read formatted conversations back, as ``format_conversations`` returns them.

    Returns per conversation n_turns, turns_sha256 (over role, line feed, text and
    line feed of every turn), loss_chars and loss_sha256 (of all text that counts
    for the loss, unescaped) and formatted_chars.
    """
    from hashlib import sha256

    def digest(batches):
        state = None
        for batch in batches:
            done = []
            for conv_id, written, start, end, loss, position in zip(*(batch.column(k).to_pylist() for k in range(6))):
                if position == 0:
                    done += [state] if state else []
                    state = [conv_id, 0, sha256(), 0, sha256(), 0]
                for role, text in parse(written):
                    state[1] += 1
                    state[2].update(f"{role}\n{text}\n".encode())
                if loss:
                    learned = unescape(written[start - state[5]:end - state[5]])
                    state[3] += len(learned)
                    state[4].update(learned.encode())
                state[5] += len(written)
            yield closed(done)
        yield closed([state] if state else [])

    def closed(done):
        rows = [(c, n, turns.hexdigest(), chars, loss.hexdigest(), size) for c, n, turns, chars, loss, size in done]
        kinds = (pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64())
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows) if rows else [[]] * 6, kinds)],
                                          ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"])

    return formatted.select("conv_id", "formatted", "text_start", "text_end", "in_loss", "position").mapInArrow(
        digest, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
