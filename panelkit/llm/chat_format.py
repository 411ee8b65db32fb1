"""Chat formatting by columnar byte assembly.

Each turn is a header with its role, the text and a footer. For a slice of turns the
lengths of all segments give their offsets in the output by one running sum, and
scatter indices copy headers, texts and footers into one buffer, which becomes the
Arrow column without a Python string per turn. Control strings inside texts are escaped,
so the output can be read back exactly.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelkit.llm.frames import CHUNK_CHARS, map_batches, pick

OPEN, MIDDLE, CLOSE = "<|im_start|>", "\n", "<|im_end|>\n"
TRAINED_ROLE = "assistant"
# Marks of this and other common templates. One backslash after the first character defuses a mark;
# a text that already holds such a spelling gets one more.
CONTROL = re.compile(r"([<\[])(\\*)(\|im_start\|>|\|im_end\|>|\|endoftext\|>|/?s>|</?SYS>>|/?INST\])")
ESCAPED = re.compile(r"([<\[])\\(\\*)(\|im_start\|>|\|im_end\|>|\|endoftext\|>|/?s>|</?SYS>>|/?INST\])")
TURN = re.compile(re.escape(OPEN) + r"([^\n]*)\n(.*?)" + re.escape(CLOSE), re.S)


def escape(text: str) -> str:
    return CONTROL.sub(r"\1\\\2\3", text)


def unescape(text: str) -> str:
    return ESCAPED.sub(r"\1\2\3", text)


def escape_role(role: str) -> str:
    return escape(role).replace("%", "%25").replace("\n", "%0A")


def unescape_role(role: str) -> str:
    return unescape(role.replace("%0A", "\n").replace("%25", "%"))


def assemble(roles: list[str], texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The formatted bytes of all turns, each turn's end in them, and where its text starts."""
    if pc.any(pc.match_substring_regex(texts, r"[<\[]\\*[|/s<I]")).as_py():
        texts = pa.array([escape(t) for t in texts.to_pylist()], pa.large_string())
    texts = texts.cast(pa.large_string())
    names = sorted(set(roles))
    headers = [(OPEN + escape_role(r) + MIDDLE).encode() for r in names]
    fixed = np.frombuffer(b"".join([*headers, CLOSE.encode()]), np.uint8)
    fixed_at = np.cumsum([0, *map(len, headers)])
    role = np.searchsorted(names, roles) if len(names) > 1 else np.zeros(len(roles), np.int64)
    cuts = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[cuts[0] : cuts[-1]]
    pool, text_at = np.concatenate((fixed, data)), cuts[:-1] - cuts[0] + len(fixed)
    sources = np.column_stack((fixed_at[role], text_at, np.full(len(roles), fixed_at[-1]))).reshape(-1)
    lengths = np.column_stack((np.diff(fixed_at)[role], np.diff(cuts), np.full(len(roles), len(CLOSE)))).reshape(-1)
    ends = np.cumsum(lengths)
    out = pool[np.repeat(sources - (ends - lengths), lengths) + np.arange(ends[-1])]
    return out, ends[2::3], ends[0::3]


def format_conversations(turns: DataFrame) -> DataFrame:
    """Per conv_id: n_turns, ``formatted`` text, and where its loss mask starts and ends, in UTF-8 bytes.

    Turns stand in order of turn, nulls first, then of role and text; repeated rows are turns of
    their own. A null role or text reads as empty, and a null conv_id is a conversation of its own.
    The mask covers the texts of assistant turns. Other columns are ignored.
    """

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size = np.cumsum([len(t) for t in batch.column("text").to_pylist()])
            start = 0
            while start < batch.num_rows:
                stop = max(start + 1, int(np.searchsorted(size, (size[start - 1] if start else 0) + CHUNK_CHARS)))
                rows = batch.slice(start, stop - start)
                data, ends, begins = assemble(rows.column("role").to_pylist(), rows.column("text"))
                offsets = np.concatenate(([0], ends)).astype(np.int64)
                column = pa.Array.from_buffers(pa.large_string(), len(ends), [None, pa.py_buffer(offsets), pa.py_buffer(data)])
                head = begins - offsets[:-1]
                yield pa.RecordBatch.from_arrays([rows.column("conv_id"), rows.column("place"), pa.array(rows.column("role").to_pylist(), pa.string()), column.cast(pa.string()), pa.array(head, pa.int64())], names=["conv_id", "place", "role", "part", "head"])
                start = stop

    kind = dict(turns.dtypes)["conv_id"]
    rows = pick(turns, conv_id="conv_id", place=F.col("turn").cast("long"), role=F.coalesce("role", F.lit("")), text=F.coalesce("text", F.lit("")))
    parts = map_batches(rows, task, f"conv_id {kind}, place long, role string, part string, head long")
    ordered = F.array_sort(F.collect_list(F.struct(F.coalesce("place", F.lit(-(1 << 63))).alias("place"), "role", "part", "head")))
    whole = parts.groupBy("conv_id").agg(ordered.alias("parts"))
    ends = F.aggregate("parts", F.array(F.lit(0).cast("long")), lambda a, p: F.array_append(a, F.element_at(a, -1) + F.octet_length(p["part"])))
    whole = whole.withColumn("ends", ends)
    spans = F.filter(F.transform("parts", lambda p, i: F.when(p["role"] == TRAINED_ROLE, F.struct((F.get("ends", i) + p["head"]).alias("start"), (F.get("ends", i + 1) - len(CLOSE)).alias("end")))), lambda s: s.isNotNull())
    return whole.select("conv_id", F.size("parts").cast("long").alias("n_turns"), F.array_join("parts.part", "").alias("formatted"), spans.alias("loss_mask"))


def read_back(formatted: DataFrame) -> DataFrame:
    """Per formatted conversation: its ``turns`` (role and text) and ``trained``, all text under the loss mask."""

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))
        for batch in batches:
            turns, trained = [], []
            for text, spans in zip(batch.column("formatted").to_pylist(), batch.column("loss_mask").to_pylist(), strict=True):
                turns.append([{"role": unescape_role(r), "text": unescape(t)} for r, t in TURN.findall(text)])
                raw = text.encode()
                trained.append("".join(unescape(raw[s["start"] : s["end"]].decode()) for s in spans))
            yield pa.RecordBatch.from_arrays([batch.column("conv_id"), batch.column("n_turns"), pa.array(turns, kind), pa.array(trained, pa.string()), pc.cast(pc.utf8_length(batch.column("formatted")), pa.int64())], names=["conv_id", "n_turns", "turns", "trained", "formatted_chars"])

    kind = dict(formatted.dtypes)["conv_id"]
    return map_batches(formatted, task, f"conv_id {kind}, n_turns long, turns array<struct<role: string, text: string>>, trained string, formatted_chars long")
