"""Chat formatting: a small template language, compiled to closures, turns conversations into training text.

A template is text with ``{{ value }}``, ``{% for m in messages %}``, ``{% if value == "x" %}``, ``{% else %}``,
``{% generation %}`` and ``{% end %}``. A value is a quoted string or a name with fields (``m.role``), and parts joined by
``+`` are concatenated. Names reach only what the conversation holds: there are no calls, attributes or imports. What
stands in a ``generation`` block is what the model learns to write. Control strings within texts are escaped, so only the
template can mark turns, and ``read_back`` restores every turn exactly.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TURNS = ('{% for m in messages %}<|turn|>{{ m.role }}<|text|>{% if m.role == "assistant" %}'
         '{% generation %}{{ m.text }}{% end %}{% else %}{{ m.text }}{% end %}<|end|>{% end %}')

# Strings that mark turns in this and in other common formats; backslashes after the first character escape them.
_CONTROL = re.compile(r"([<\[])(\\*)(\|[a-z_]+\|>|/?s>|/?INST\]|</?SYS>>)")
_TURN = re.compile(r"<\|turn\|>(.*?)<\|text\|>(.*?)<\|end\|>", re.DOTALL)
_TAG = re.compile(r"\{\{(.*?)\}\}|\{%(.*?)%\}", re.DOTALL)
_PART = re.compile(r'\s*(?:"([^"]*)"|([A-Za-z_]\w*(?:\.\w+)*))\s*')


def escape(text: str) -> str:
    return _CONTROL.sub(r"\1\\\2\3", text)


def unescape(text: str) -> str:
    return _CONTROL.sub(lambda m: m[1] + m[2][1:] + m[3], text)


def _value(source: str) -> tuple:
    """("text", string) if every part is constant, else ("join", parts)."""
    parts, at = [], 0
    while True:
        m = _PART.match(source, at)
        if not m:
            raise ValueError(f"not a value: {source!r}")
        parts.append(("text", m[1]) if m[1] is not None else ("name", m[2].split(".")))
        at = m.end()
        if at == len(source):
            break
        if source[at] != "+":
            raise ValueError(f"not a value: {source!r}")
        at += 1
    if all(p[0] == "text" for p in parts):
        return ("text", "".join(p[1] for p in parts))
    return ("join", parts)


def parse(template: str) -> list[tuple]:
    """The syntax tree, a list of nodes, with constant values and conditions already worked out."""
    root: list[tuple] = []
    open_blocks: list[tuple[str, list, tuple]] = [("", root, ())]

    def add(node: tuple) -> None:
        body = open_blocks[-1][1]
        if node[0] == "text" and body and body[-1][0] == "text":
            body[-1] = ("text", body[-1][1] + node[1])
        elif node != ("text", ""):
            body.append(node)

    at = 0
    for m in _TAG.finditer(template):
        add(("text", template[at:m.start()]))
        at = m.end()
        if m[1] is not None:
            add(_value(m[1].strip()))
            continue
        word, _, rest = m[2].strip().partition(" ")
        if word == "for" and (loop := re.fullmatch(r"(\w+) in (\w+(?:\.\w+)*)", rest.strip())):
            open_blocks.append(("for", [], (loop[1], loop[2].split("."))))
        elif word == "if" and (test := re.fullmatch(r"(.+?)(==|!=)(.+)", rest)):
            open_blocks.append(("if", [], (_value(test[1].strip()), test[2] == "==", _value(test[3].strip()))))
        elif word == "generation":
            open_blocks.append(("generation", [], ()))
        elif word == "else" and open_blocks[-1][0] == "if":
            open_blocks.append(("else", [], ()))
        elif word == "end" and len(open_blocks) > 1:
            kind, body, head = open_blocks.pop()
            other: list[tuple] = []
            if kind == "else":
                other = body
                kind, body, head = open_blocks.pop()
            if kind == "if" and head[0][0] == head[2][0] == "text":
                for node in body if (head[0][1] == head[2][1]) == head[1] else other:
                    add(node)
            else:
                add((kind, head, body, other))
        else:
            raise ValueError(f"unknown or misplaced tag: {m[0]}")
    add(("text", template[at:]))
    if len(open_blocks) > 1:
        raise ValueError(f"missing end of {open_blocks[-1][0]}")
    return root


class _Page:
    """The text rendered so far and the spans that the model learns."""

    def __init__(self) -> None:
        self.parts: list[str] = []
        self.length = 0
        self.spans: list[tuple[int, int]] = []

    def write(self, text: str) -> None:
        self.parts.append(text)
        self.length += len(text)


def _lookup(path: list[str]) -> Callable[[dict], object]:
    def find(names: dict) -> object:
        value: object = names
        for field in path:
            value = value.get(field) if isinstance(value, dict) else None
        return value
    return find


def _text_of(value: tuple, raw: bool = False) -> Callable[[dict], str]:
    if value[0] == "text":
        return lambda names, text=value[1]: text
    safe = (lambda s: s) if raw else escape
    parts = [(lambda names, s=p[1]: s) if p[0] == "text" else
             (lambda names, find=_lookup(p[1]): safe(str(x)) if (x := find(names)) is not None else "") for p in value[1]]
    return lambda names: "".join(p(names) for p in parts)


def _block(nodes: list[tuple]) -> Callable[[dict, _Page], None]:
    steps: list[Callable[[dict, _Page], None]] = []
    for node in nodes:
        if node[0] in ("text", "join"):
            steps.append(lambda names, page, text=_text_of(node): page.write(text(names)))
            continue
        kind, head, body, other = node[0], node[1], _block(node[2]), _block(node[3])
        if kind == "for":
            def step(names, page, name=head[0], find=_lookup(head[1]), body=body):
                for item in find(names) or []:
                    body({**names, name: item}, page)
        elif kind == "if":
            def step(names, page, a=_text_of(head[0], True), same=head[1], b=_text_of(head[2], True), body=body, other=other):
                (body if (a(names) == b(names)) == same else other)(names, page)
        else:
            def step(names, page, body=body):
                start = page.length
                body(names, page)
                page.spans.append((start, page.length))
        steps.append(step)

    def run(names: dict, page: _Page) -> None:
        for step in steps:
            step(names, page)
    return run


def compile_template(template: str) -> Callable[[list[dict]], tuple[str, list[tuple[int, int]]]]:
    """A function from messages to their text and the spans (start, end) that the model learns, in code points."""
    body = _block(parse(template))

    def render(messages: list[dict]) -> tuple[str, list[tuple[int, int]]]:
        page = _Page()
        body({"messages": messages}, page)
        return "".join(page.parts), page.spans
    return render


def read_back(formatted: str) -> list[tuple[str, str]]:
    """The turns (role, text) of a conversation formatted with the template ``TURNS``."""
    return [(unescape(role), unescape(text)) for role, text in _TURN.findall(formatted)]


def format_conversations(turns: DataFrame, template: str = TURNS, key: str = "conv_id") -> DataFrame:
    """One row for each conversation: the key, ``formatted`` and ``loss_spans``.

    Turns are ordered by turn, then role and text, NULLs first, so ties and repeated rows give the same text each time. A NULL
    role or text is empty, and rows with a NULL key form one conversation. A conversation becomes one value, so it must fit
    in memory; other columns are ignored.
    """
    render = compile_template(template)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for at in range(0, b.num_rows, 256):
                part = b.slice(at, 256)
                made = [render(messages) for messages in part.column(1).to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array([m[0] for m in made], pa.string()),
                     pa.array([[{"start": a, "end": z} for a, z in m[1]] for m in made],
                              pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))],
                    names=[key, "formatted", "loss_spans"])

    gathered = turns.groupBy(key).agg(F.sort_array(F.collect_list(F.struct("turn", "role", "text"))).alias("messages"))
    kind = turns.schema[key].dataType.simpleString()
    return gathered.mapInArrow(run, f"`{key}` {kind}, formatted string, loss_spans array<struct<start:long,end:long>>")
