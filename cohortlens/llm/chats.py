"""Bring chat records of different layouts into one form and write them as training text.

The layout of a record is known by its fingerprint: a hash of the paths of all
its fields. Each fingerprint selects a declared mapping to turns (role, text).
Turns are written as ``### role: text</turn>`` with a mask over the assistant's
texts, and can be read back exactly.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain, combinations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ASSISTANT = "assistant"


@dataclass(frozen=True)
class Layout:
    """How records with certain fields become turns.

    ``turns`` is the path of a list of turns, or None if the record is the turn
    itself or names one field per role. ``fields`` holds (role, field) pairs,
    in order, where a field's name tells the role.
    """

    name: str
    required: tuple[str, ...]
    optional: tuple[str, ...] = ()
    turns: str | None = None
    role: str | None = None
    text: str | None = None
    fields: tuple[tuple[str, str], ...] = ()


LAYOUTS = (
    Layout("turn", (), ("role", "text"), role="role", text="text"),
    Layout("messages", ("messages[]",), ("messages[].role", "messages[].content"), "messages", "role", "content"),
    Layout("conversations", ("conversations[]",), ("conversations[].from", "conversations[].value"), "conversations",
           "from", "value"),
    Layout("instruction", ("instruction",), ("input", "output", "system"),
           fields=(("system", "system"), ("user", "instruction"), ("user", "input"), ("assistant", "output"))),
    Layout("prompt", ("prompt",), ("response", "system"),
           fields=(("system", "system"), ("user", "prompt"), ("assistant", "response"))),
    Layout("response", ("response",), (), fields=(("assistant", "response"),)),
)
# Other names of the roles.
ROLE_NAMES = {"human": "user", "gpt": "assistant", "bot": "assistant", "model": "assistant"}


def field_paths(value: object, path: str = "") -> set[str]:
    """Paths of all fields; elements of a list share the path of the list with ``[]``. NULL fields do not count."""
    if isinstance(value, dict):
        inner = [field_paths(v, f"{path}.{k}" if path else k) for k, v in value.items()]
        return set().union(*inner)
    if isinstance(value, list):
        return {f"{path}[]"}.union(*[field_paths(v, f"{path}[]") for v in value])
    return set() if value is None or path.endswith("[]") else {path}


def fingerprint(paths: set[str]) -> str:
    return hashlib.sha256("\n".join(sorted(paths)).encode()).hexdigest()[:16]


def mappings(layouts: tuple[Layout, ...] = LAYOUTS) -> dict[str, Layout]:
    """The layout of each fingerprint, with every choice of the optional fields."""
    known: dict[str, Layout] = {}
    for layout in layouts:
        choices = chain.from_iterable(combinations(layout.optional, k) for k in range(len(layout.optional) + 1))
        for extra in choices:
            known.setdefault(fingerprint({*layout.required, *extra}), layout)
    return known


def _word(value: object) -> str:
    return value if isinstance(value, str) else "" if value is None else json.dumps(value, ensure_ascii=False)


def _layout_of(value: dict, known: dict[str, Layout]) -> Layout | None:
    """The layout of a record; fields that no layout has are ignored if the known ones hold a whole conversation.

    Otherwise such a field may hold the missing text, so no layout fits.
    """
    paths = field_paths(value)
    exact = known.get(fingerprint(paths))
    if exact is not None:
        return exact
    fields = {f for layout in known.values() for f in (*layout.required, *layout.optional)}
    layout = known.get(fingerprint(paths & fields)) if paths - fields else None
    if layout is None:
        return None
    if layout.fields:
        told = {role for role, field in layout.fields if value.get(field) is not None}
        return layout if {"user", ASSISTANT} <= told else None
    found = value[layout.turns] if layout.turns else [value]
    whole = all(isinstance(t, dict) and t.get(layout.role) is not None and t.get(layout.text) is not None for t in found)
    return layout if whole else None


def turns_of(record: str | None, known: dict[str, Layout]) -> tuple[str | None, list[tuple[str, str]]]:
    """(layout name, [(role, text)]); no layout and no turns for what no mapping fits."""
    try:
        value = json.loads(record or "")
    except ValueError:
        return None, []
    layout = _layout_of(value, known) if isinstance(value, dict) else None
    if layout is None:
        return None, []
    if layout.fields:
        return layout.name, [(role, _word(value[field])) for role, field in layout.fields if value.get(field) is not None]
    found = [t or {} for t in value[layout.turns]] if layout.turns else [value]
    roles = [_word(t.get(layout.role)) for t in found]
    return layout.name, [(ROLE_NAMES.get(role, role), _word(t.get(layout.text))) for role, t in zip(roles, found)]


def canonical_turns(records: DataFrame, conversation_col: str, order_col: str, record_col: str,
                    layouts: tuple[Layout, ...] = LAYOUTS) -> DataFrame:
    """Turns of JSON records: conv_id, place, step, layout, role and text.

    A conversation may have several records, in ascending order of
    ``order_col`` (its value is the place); step counts the turns of a record.
    Missing and NULL roles and texts are empty. A record that no mapping fits,
    NULL and invalid JSON included, gives one row with NULL layout, role and text.
    """
    known = mappings(layouts)

    def convert(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for conversation, place, record in zip(batch["conv_id"], batch["place"], batch["record"]):
                name, turns = turns_of(record, known)
                for step, (role, text) in enumerate(turns or ([] if name else [(None, None)])):
                    rows.append((conversation, place, step, name, role, text))
            out = pd.DataFrame(rows, columns=["conv_id", "place", "step", "layout", "role", "text"])
            yield out.astype({"conv_id": "Int64", "place": "Int64"})

    return records.select(F.col(conversation_col).cast("long").alias("conv_id"), F.col(order_col).cast("long").alias(
        "place"), F.col(record_col).alias("record")).mapInPandas(
        convert, "conv_id long, place long, step int, layout string, role string, text string")


def unmatched_records(records: DataFrame, record_col: str, layouts: tuple[Layout, ...] = LAYOUTS) -> DataFrame:
    """The rows whose record no mapping fits, with all their columns; :func:`format_turns` leaves them out."""
    known = mappings(layouts)
    unmatched = F.udf(lambda record: turns_of(record, known)[0] is None, "boolean")
    return records.where(unmatched(F.col(record_col)))


def escape(text: str) -> str:
    """A text without ``###`` and ``</turn>``; :func:`unescape` gives it back."""
    return text.replace("\\", "\\\\").replace("##", "#\\#").replace("</turn>", "<\\/turn>")


def unescape(text: str) -> str:
    return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL)


_TURN = re.compile(r"### ((?:[^:\\]|\\.)*): (.*?)</turn>\n", re.DOTALL)


def format_turns(turns: DataFrame) -> DataFrame:
    """Written turns: conv_id, place, step, formatted, loss_start and loss_end (code points, NULL without loss).

    Each turn is written by itself, so a conversation of any length is spread
    over tasks; its text is that of its turns in order. The loss mask covers the text of the assistant.
    Rows without role and text stand for records that no mapping fits and are left out.
    """
    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            heads = [f"### {escape(role).replace(':', chr(92) + ':')}: " for role in batch["role"].fillna("")]
            texts = [escape(text) for text in batch["text"].fillna("")]
            own = batch["role"] == ASSISTANT
            yield pd.DataFrame({
                "conv_id": batch["conv_id"].astype("Int64"), "place": batch["place"].astype("Int64"),
                "step": batch["step"], "formatted": [f"{h}{t}</turn>\n" for h, t in zip(heads, texts)],
                "loss_start": pd.Series([len(h) for h in heads], dtype="Int64").where(own.to_numpy(bool)),
                "loss_end": pd.Series([len(h) + len(t) for h, t in zip(heads, texts)], dtype="Int64").where(
                    own.to_numpy(bool))})

    return turns.where("role IS NOT NULL OR text IS NOT NULL").select("conv_id", "place", "step", "role", "text").mapInPandas(
        write, "conv_id long, place long, step int, formatted string, loss_start long, loss_end long")


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """The (role, text) pairs of a written conversation."""
    return [(unescape(role), unescape(text)) for role, text in _TURN.findall(formatted)]


def measure_conversations(written: DataFrame) -> DataFrame:
    """Read written turns back and summarise each conversation.

    Returns conv_id, n_turns, turns_sha256 (of role, line feed, text, line feed per turn), loss_chars and
    loss_sha256 (of the unescaped text under the mask) and formatted_chars. Turns are read in order as a stream; only
    running digests are kept, however long a conversation is. Rows without a conv_id form one conversation.
    """
    columns = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]

    def summarise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, state = None, None

        def result() -> tuple:
            return current, state[0], state[1].hexdigest(), state[2], state[3].hexdigest(), state[4]

        for batch in batches:
            done = []
            for row in batch.astype({"conv_id": "Int64", "loss_start": "Int64"}).itertuples(index=False):
                conversation = None if row.conv_id is pd.NA else int(row.conv_id)
                if state is None or conversation != current:
                    if state is not None:
                        done.append(result())
                    current, state = conversation, [0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                for role, text in read_turns(row.formatted):
                    state[0] += 1
                    state[1].update(f"{role}\n{text}\n".encode("utf-8", "surrogatepass"))
                if row.loss_start is not pd.NA:
                    masked = unescape(row.formatted[int(row.loss_start):int(row.loss_end)])
                    state[2] += len(masked)
                    state[3].update(masked.encode("utf-8", "surrogatepass"))
                state[4] += len(row.formatted)
            yield pd.DataFrame(done, columns=columns).astype({"conv_id": "Int64"})
        if state is not None:
            yield pd.DataFrame([result()], columns=columns).astype({"conv_id": "Int64"})

    ordered = written.repartition("conv_id").sortWithinPartitions("conv_id", "place", "step", "formatted")
    return ordered.mapInPandas(summarise, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, "
                                          "loss_sha256 string, formatted_chars long")
