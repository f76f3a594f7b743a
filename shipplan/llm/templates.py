"""A small template language for conversations, compiled to Python closures.

``{{ turn.text | escape }}`` writes a value, ``{% for turn in turns %}`` repeats,
``{% if turn.role == "assistant" %}`` with an optional ``{% else %}`` chooses, and what
stands between ``{% generation %}`` and ``{% endgeneration %}`` is marked as generated by
the model. A value is a quoted string or a name with fields; filters are ``escape``,
``upper``, ``lower`` and ``trim``. Templates reach nothing but the values they are given:
there are no calls, indexes or attributes of Python objects.

Templates are parsed into a tree, whose constant parts are worked out once, and the tree
becomes closures that write pieces of text one after another. A loop reads its items as it
goes, so a conversation of any length renders in the memory of one turn.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

#: A written piece and whether the model generates it.
Piece = tuple[str, bool]

_TAG = re.compile(r"\{\{(.*?)\}\}|\{%(.*?)%\}", re.S)
_VALUE = re.compile(r"""\s*(?:"([^"]*)"|'([^']*)'|([A-Za-z_]\w*(?:\.[A-Za-z_]\w*)*))\s*((?:\|\s*\w+\s*)*)$""")


def escape(text: str) -> str:
    """``text`` without any ``<``, so that it can't hold a control string; ``unescape`` restores it."""
    return text.replace("\\", "\\\\").replace("<", "\\l")


def unescape(text: str) -> str:
    return re.sub(r"\\(.)", lambda m: "<" if m[1] == "l" else m[1], text)


FILTERS: dict[str, Callable[[str], str]] = {"escape": escape, "upper": str.upper, "lower": str.lower, "trim": str.strip}


def _value(source: str) -> tuple:
    """``("text", constant)`` or ``("name", path, filters)``."""
    m = _VALUE.match(source)
    if not m:
        raise ValueError(f"not a value: {source.strip()!r}")
    filters = [f.strip() for f in m[4].split("|")[1:]]
    if unknown := set(filters) - set(FILTERS):
        raise ValueError(f"unknown filter: {', '.join(sorted(unknown))}")
    if m[3]:
        return "name", m[3].split("."), filters
    text = m[1] if m[1] is not None else m[2]
    for f in filters:
        text = FILTERS[f](text)
    return "text", text


def _test(source: str) -> tuple:
    sides = re.split(r"(==|!=)", source)
    if len(sides) != 3:
        raise ValueError(f"a condition compares two values: {source.strip()!r}")
    return _value(sides[0]), _value(sides[2]), sides[1] == "=="


def parse(template: str) -> list[tuple]:
    """The template's syntax tree, a list of nodes."""
    blocks: list[tuple] = [("", None, [], None)]
    at = 0
    for tag in [*_TAG.finditer(template), None]:
        nodes = blocks[-1][2]
        if text := template[at : tag.start() if tag else None]:
            nodes.append(("text", text))
        if not tag:
            break
        at = tag.end()
        if tag[1] is not None:
            nodes.append(_value(tag[1]))
            continue
        word, _, rest = tag[2].strip().partition(" ")
        if word == "for" and (m := re.fullmatch(r"\s*([A-Za-z_]\w*)\s+in\s+([A-Za-z_]\w*)\s*", rest)):
            blocks.append(("for", m.groups(), [], None))
        elif word == "if":
            blocks.append(("if", _test(rest), [], None))
        elif word == "generation" and not rest:
            blocks.append(("generation", None, [], None))
        elif word == "else" and blocks[-1][0] == "if" and blocks[-1][3] is None:
            blocks[-1] = ("if", blocks[-1][1], [], nodes)
        elif word == f"end{blocks[-1][0]}" and len(blocks) > 1:
            kind, head, body, before = blocks.pop()
            blocks[-1][2].append((kind, head, body, []) if before is None else (kind, head, before, body))
        else:
            raise ValueError(f"unexpected tag: {tag[0]!r}")
    if len(blocks) > 1:
        raise ValueError(f"{blocks[-1][0]!r} is not closed")
    return fold(blocks[0][2])


def fold(nodes: list[tuple]) -> list[tuple]:
    """The same tree with constant choices made and neighbouring texts joined."""
    out: list[tuple] = []
    for node in nodes:
        if node[0] in ("for", "if", "generation"):
            node = (node[0], node[1], fold(node[2]), fold(node[3]))
        if node[0] == "if" and node[1][0][0] == node[1][1][0] == "text":
            same = node[1][0][1] == node[1][1][1]
            more = node[2] if same == node[1][2] else node[3]
        else:
            more = [node]
        for n in more:
            if n[0] == "text" and out and out[-1][0] == "text":
                out[-1] = ("text", out[-1][1] + n[1])
            else:
                out.append(n)
    return out


def _reader(value: tuple) -> Callable[[dict], str]:
    if value[0] == "text":
        return lambda scope: value[1]
    _, path, filters = value

    def read(scope: dict) -> str:
        for field in path:
            scope = scope.get(field) if isinstance(scope, dict) else None
        text = "" if scope is None else str(scope)
        for f in filters:
            text = FILTERS[f](text)
        return text

    return read


def _writer(nodes: list[tuple], generated: bool = False) -> Callable[[dict], Iterator[Piece]]:
    """A closure that writes the nodes for a scope."""
    steps = []
    for node in nodes:
        if node[0] in ("text", "name"):
            steps.append(_write_value(_reader(node), generated))
        elif node[0] == "for":
            steps.append(_write_loop(*node[1], _writer(node[2], generated)))
        elif node[0] == "generation":
            steps.append(_writer(node[2], True))
        else:
            a, b, equal = node[1]
            steps.append(_write_choice(_reader(a), _reader(b), equal, _writer(node[2], generated), _writer(node[3], generated)))

    def write(scope: dict) -> Iterator[Piece]:
        for step in steps:
            yield from step(scope)

    return write


def _write_value(read, generated):
    def write(scope):
        yield read(scope), generated

    return write


def _write_loop(name, items, body):
    def write(scope):
        for item in scope.get(items) or ():
            yield from body({**scope, name: item})

    return write


def _write_choice(a, b, equal, yes, no):
    return lambda scope: (yes if (a(scope) == b(scope)) == equal else no)(scope)


def compile_template(template: str) -> Callable[..., Iterator[Piece]]:
    """A function that renders the template with the values given by name."""
    write = _writer(parse(template))
    return lambda **values: write(values)
