"""A small sandboxed template language for conversations.

A template is text with ``{{ expression }}`` and the blocks ``{% for name in
expression %}``, ``{% if %} {% elif %} {% else %}`` and ``{% generation %}``,
which marks what a model is to learn.  Expressions know names, fields
(``message.role``), quoted strings, ``+``, ``==``, ``!=``, ``not``, ``and``,
``or`` and filters (``value | escape``).  Nothing else of Python is in reach:
a field is a key of a dictionary, a filter comes from a given table.

``compile_template`` parses a template into a syntax tree, folds what does not
depend on the conversation, and turns the rest into nested closures.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Mapping
from typing import Any

Filters = Mapping[str, Callable[[str], str]]

_TAGS = re.compile(r"\{\{(.*?)\}\}|\{%(.*?)%\}", re.S)
_PARTS = re.compile(r"""\s*(?:('(?:[^'\\]|\\.)*'|"(?:[^"\\]|\\.)*")|([A-Za-z_]\w*)|(==|!=|[+|.()]))""")
_ESCAPES = {"n": "\n", "t": "\t"}


class TemplateError(ValueError):
    """The template cannot be parsed."""


class _Expression:
    """Recursive descent over the parts of one expression."""

    def __init__(self, source: str, filters: Filters):
        self.filters, self.parts, at = filters, [], 0
        source = source.rstrip()
        while at < len(source):
            match = _PARTS.match(source, at)
            if not match:
                raise TemplateError(f"unexpected text in expression: {source[at:]!r}")
            quoted, name, sign = match.groups()
            self.parts.append(("text", re.sub(r"\\(.)", lambda m: _ESCAPES.get(m[1], m[1]), quoted[1:-1], flags=re.S))
                              if quoted else ("name", name) if name else ("sign", sign))
            at = match.end()

    def take(self, *wanted: tuple[str, str]) -> str | None:
        if self.parts and self.parts[0] in wanted:
            return self.parts.pop(0)[1]
        return None

    def parse(self) -> tuple:
        node = self.either()
        if self.parts:
            raise TemplateError(f"unexpected {self.parts[0][1]!r}")
        return node

    def either(self) -> tuple:
        node = self.both()
        while self.take(("name", "or")):
            node = ("or", node, self.both())
        return node

    def both(self) -> tuple:
        node = self.negated()
        while self.take(("name", "and")):
            node = ("and", node, self.negated())
        return node

    def negated(self) -> tuple:
        if self.take(("name", "not")):
            return ("not", self.negated())
        node = self.joined()
        if sign := self.take(("sign", "=="), ("sign", "!=")):
            node = (sign, node, self.joined())
        return node

    def joined(self) -> tuple:
        node = self.filtered()
        while self.take(("sign", "+")):
            node = ("+", node, self.filtered())
        return node

    def filtered(self) -> tuple:
        node = self.value()
        while self.take(("sign", "|")):
            name = self.parts.pop(0)[1] if self.parts else ""
            if name not in self.filters:
                raise TemplateError(f"unknown filter {name!r}")
            node = ("filter", name, node)
        return node

    def value(self) -> tuple:
        if self.take(("sign", "(")):
            node = self.either()
            if not self.take(("sign", ")")):
                raise TemplateError("a bracket is not closed")
            return node
        kind, what = self.parts.pop(0) if self.parts else ("end", "end of expression")
        if kind not in ("text", "name"):
            raise TemplateError(f"unexpected {what!r}")
        node = (kind, what)
        while self.take(("sign", ".")):
            if not self.parts or self.parts[0][0] != "name":
                raise TemplateError("a field name is missing")
            node = ("field", node, self.parts.pop(0)[1])
        return node


def parse(source: str, filters: Filters) -> list[tuple]:
    """The syntax tree: a list of (kind, ...) nodes."""
    body: list[tuple] = []
    open_blocks: list[tuple[str, list[tuple], tuple | None]] = []
    at = 0

    def close(*kinds: str) -> tuple[str, list[tuple], tuple | None]:
        if not open_blocks or open_blocks[-1][0] not in kinds:
            raise TemplateError(f"no open {kinds[0]} block here")
        return open_blocks.pop()

    for match in _TAGS.finditer(source):
        body.append(("text", source[at:match.start()]))
        at = match.end()
        if match[1] is not None:
            body.append(("print", _Expression(match[1], filters).parse()))
            continue
        word, _, rest = match[2].strip().partition(" ")
        if word == "for":
            name, _, items = rest.strip().partition(" in ")
            open_blocks.append(("for", body, (name.strip(), _Expression(items, filters).parse())))
            body = []
        elif word in ("if", "generation"):
            open_blocks.append((word, body, _Expression(rest, filters).parse() if word == "if" else None))
            body = []
        elif word in ("elif", "else"):
            _, outer, test = close("if")
            branches = outer.pop()[1] if outer and outer[-1][0] == "branches" else []
            outer.append(("branches", [*branches, (test, body)]))
            open_blocks.append(("if", outer, _Expression(rest, filters).parse() if word == "elif" else ("text", "yes")))
            body = []
        elif word == "endfor":
            _, outer, (name, items) = close("for")
            outer.append(("for", name, items, body))
            body = outer
        elif word == "endif":
            _, outer, test = close("if")
            branches = outer.pop()[1] if outer and outer[-1][0] == "branches" else []
            outer.append(("if", [*branches, (test, body)]))
            body = outer
        elif word == "endgeneration":
            _, outer, _ = close("generation")
            outer.append(("generation", body))
            body = outer
        else:
            raise TemplateError(f"unknown block {word!r}")
    if open_blocks:
        raise TemplateError(f"the {open_blocks[-1][0]} block is not closed")
    return [*body, ("text", source[at:])]


def _fold_value(node: tuple, filters: Filters) -> tuple:
    kind = node[0]
    if kind in ("text", "name"):
        return node
    if kind == "field":
        return (kind, _fold_value(node[1], filters), node[2])
    if kind == "filter":
        inner = _fold_value(node[2], filters)
        return ("text", filters[node[1]](inner[1])) if inner[0] == "text" else (kind, node[1], inner)
    parts = [_fold_value(part, filters) for part in node[1:]]
    if all(part[0] == "text" for part in parts):
        found = _value((kind, *parts), filters)({})
        return ("text", found if isinstance(found, str) else "yes" if found else "")
    return (kind, *parts)


def fold(body: list[tuple], filters: Filters) -> list[tuple]:
    """The same tree with constant expressions, decided branches and
    neighbouring texts replaced by what they come to."""
    folded: list[tuple] = []

    def add(node: tuple) -> None:
        if node[0] == "text" and folded and folded[-1][0] == "text":
            folded[-1] = ("text", folded[-1][1] + node[1])
        elif node != ("text", ""):
            folded.append(node)

    for node in body:
        if node[0] == "print":
            value = _fold_value(node[1], filters)
            add(value if value[0] == "text" else ("print", value))
        elif node[0] == "for":
            add(("for", node[1], _fold_value(node[2], filters), fold(node[3], filters)))
        elif node[0] == "generation":
            add(("generation", fold(node[1], filters)))
        elif node[0] == "if":
            branches = []
            for test, inner in node[1]:
                test = _fold_value(test, filters)
                if test != ("text", ""):
                    branches.append((test, fold(inner, filters)))
                if test[0] == "text" and test[1]:
                    break
            if branches and branches[0][0][0] == "text":
                for inner in branches[0][1]:
                    add(inner)
            elif branches:
                add(("if", branches))
        else:
            add(node)
    return folded


def _value(node: tuple, filters: Filters) -> Callable[[dict], Any]:
    kind = node[0]
    if kind == "text":
        return lambda names: node[1]
    if kind == "name":
        return lambda names: names.get(node[1])
    if kind == "field":
        of, field = _value(node[1], filters), node[2]
        return lambda names: found.get(field) if isinstance(found := of(names), dict) else None
    if kind == "filter":
        of, use = _value(node[2], filters), filters[node[1]]
        return lambda names: use(_text(of(names)))
    if kind == "not":
        of = _value(node[1], filters)
        return lambda names: not of(names)
    left, right = (_value(part, filters) for part in node[1:])
    return {"+": lambda names: _text(left(names)) + _text(right(names)),
            "==": lambda names: left(names) == right(names), "!=": lambda names: left(names) != right(names),
            "and": lambda names: left(names) and right(names), "or": lambda names: left(names) or right(names)}[kind]


def _text(value: Any) -> str:
    return "" if value is None else value if isinstance(value, str) else str(value)


class _Output:
    def __init__(self):
        self.parts: list[str] = []
        self.size = 0
        self.spans: list[tuple[int, int]] = []

    def add(self, text: str) -> None:
        self.parts.append(text)
        self.size += len(text)


def _block(body: list[tuple], filters: Filters) -> Callable[[dict, _Output], None]:
    steps = [_step(node, filters) for node in body]

    def run(names: dict, out: _Output) -> None:
        for step in steps:
            step(names, out)
    return run


def _step(node: tuple, filters: Filters) -> Callable[[dict, _Output], None]:
    if node[0] == "text":
        return lambda names, out: out.add(node[1])
    if node[0] == "print":
        value = _value(node[1], filters)
        return lambda names, out: out.add(_text(value(names)))
    if node[0] == "for":
        name, items, inner = node[1], _value(node[2], filters), _block(node[3], filters)

        def loop(names: dict, out: _Output) -> None:
            for item in items(names) or ():
                inner({**names, name: item}, out)
        return loop
    if node[0] == "generation":
        marked = _block(node[1], filters)

        def mark(names: dict, out: _Output) -> None:
            start = out.size
            marked(names, out)
            out.spans.append((start, out.size))
        return mark
    branches = [(_value(test, filters), _block(inner, filters)) for test, inner in node[1]]

    def choose(names: dict, out: _Output) -> None:
        for test, inner in branches:
            if test(names):
                inner(names, out)
                return
    return choose


def compile_template(source: str, filters: Filters) -> Callable[..., tuple[str, list[tuple[int, int]]]]:
    """A function of the template's names that gives the text and the
    character spans of its generation blocks."""
    run = _block(fold(parse(source, filters), filters), filters)

    def render(**names: Any) -> tuple[str, list[tuple[int, int]]]:
        out = _Output()
        run(names, out)
        return "".join(out.parts), out.spans
    return render
