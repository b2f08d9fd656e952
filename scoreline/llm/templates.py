"""A small template language for conversations, compiled to Python closures.

    {% for m in messages %}...{% endfor %}     with loop.first, loop.last, loop.index0
    {% if m.role == 'user' %}...{% elif ... %}...{% else %}...{% endif %}
    {% generation %}...{% endgeneration %}     text that a model is trained to write
    {{ m.text | escape }}                      an expression, with filters

Expressions are names, fields, strings, numbers, comparisons, ``and``, ``or``, ``not``
and ``+``. Anything else (calls, private fields, subscripts) is refused when the
template is compiled. Constant expressions are folded, branches that can't run are
dropped and neighbouring texts joined. A compiled template yields its output piece by
piece while it reads the messages, so a conversation may be of any length.
"""

from __future__ import annotations

import ast
import operator
import re
from collections.abc import Callable, Iterable, Iterator

Piece = tuple[str, bool]  # output text, and whether it lies in a generation block
Render = Callable[[dict, bool], Iterator[Piece]]
Value = Callable[[dict], object]

COMPARE = {ast.Eq: operator.eq, ast.NotEq: operator.ne, ast.In: lambda a, b: a in b,
           ast.NotIn: lambda a, b: a not in b}


class Constant:
    """The closure of an expression whose value is known when compiling."""

    def __init__(self, value: object):
        self.value = value

    def __call__(self, env: dict) -> object:
        return self.value


def _apply(function: Callable, *parts: Value) -> Value:
    if all(isinstance(p, Constant) for p in parts):
        return Constant(function(*[p.value for p in parts]))
    return lambda env: function(*[p(env) for p in parts])


def expression(source: str, filters: dict[str, Callable]) -> Value:
    def build(node: ast.expr) -> Value:
        match node:
            case ast.Constant(value=str() | int() | float() | None):
                return Constant(node.value)
            case ast.Name(id=name):
                return lambda env: env[name]
            case ast.Attribute(value=inner, attr=field) if not field.startswith("_"):
                inner = build(inner)
                return lambda env: inner(env)[field]
            case ast.BinOp(left=left, op=ast.BitOr(), right=ast.Name(id=name)) if name in filters:
                return _apply(filters[name], build(left))
            case ast.BinOp(left=left, op=ast.Add(), right=right):
                return _apply(operator.add, build(left), build(right))
            case ast.UnaryOp(op=ast.Not(), operand=inner):
                return _apply(operator.not_, build(inner))
            case ast.BoolOp(op=op, values=values):
                every, parts = isinstance(op, ast.And), [build(v) for v in values]
                known = [bool(p.value) for p in parts if isinstance(p, Constant)]
                if (not every) in known or len(known) == len(parts):
                    return Constant(all(known) if every else any(known))
                return lambda env: (all if every else any)(p(env) for p in parts)
            case ast.Compare(left=left, ops=[op], comparators=[right]) if type(op) in COMPARE:
                return _apply(COMPARE[type(op)], build(left), build(right))
        raise ValueError(f"not allowed in a template: {ast.unparse(node)}")

    return build(ast.parse(source.strip(), mode="eval").body)


def _text(value: str) -> Render:
    def render(env: dict, generated: bool) -> Iterator[Piece]:
        yield value, generated
    render.text = value
    return render


def _output(value: Value) -> Render:
    if isinstance(value, Constant):
        return _text(str(value.value))

    def render(env: dict, generated: bool) -> Iterator[Piece]:
        yield str(value(env)), generated
    return render


def _sequence(parts: list[Render]) -> Render:
    joined: list[Render] = []
    for part in parts:
        if joined and hasattr(part, "text") and hasattr(joined[-1], "text"):
            joined[-1] = _text(joined[-1].text + part.text)
        else:
            joined.append(part)
    if len(joined) == 1:
        return joined[0]

    def render(env: dict, generated: bool) -> Iterator[Piece]:
        for part in joined:
            yield from part(env, generated)
    return render


def _branches(branches: list[tuple[Value, Render]]) -> Render:
    possible = []
    for test, body in branches:
        if isinstance(test, Constant) and not test.value:
            continue
        possible.append((test, body))
        if isinstance(test, Constant):
            break
    if not possible:
        return _text("")
    if isinstance(possible[0][0], Constant):
        return possible[0][1]

    def render(env: dict, generated: bool) -> Iterator[Piece]:
        for test, body in possible:
            if test(env):
                yield from body(env, generated)
                return
    return render


def _loop(name: str, items: Value, body: Render) -> Render:
    def render(env: dict, generated: bool) -> Iterator[Piece]:
        rest, number = iter(items(env)), 0
        item = next(rest, rest)  # the iterator itself stands for "no more"
        while item is not rest:
            following = next(rest, rest)
            loop = {"index0": number, "first": number == 0, "last": following is rest}
            yield from body({**env, name: item, "loop": loop}, generated)
            item, number = following, number + 1
    return render


def compile_template(source: str, filters: dict[str, Callable[[str], str]]
                     ) -> Callable[[Iterable[dict]], Iterator[Piece]]:
    """A function from the messages of a conversation to the pieces of its text."""
    tokens = re.split(r"(\{\{.*?\}\}|\{%.*?%\})", source, flags=re.S)
    at = 0

    def block(*ends: str) -> tuple[Render, str]:
        """What stands before the next tag that starts with one of ``ends``, and that tag."""
        nonlocal at
        parts: list[Render] = []
        while at < len(tokens):
            token, at = tokens[at], at + 1
            tag = token[2:-2].strip() if token.startswith("{%") else ""
            word = tag.partition(" ")[0]
            if word and word in ends:
                return _sequence(parts or [_text("")]), tag
            if token.startswith("{{"):
                parts.append(_output(expression(token[2:-2], filters)))
            elif word == "for" and (found := re.fullmatch(r"for (\w+) in (.+)", tag)):
                parts.append(_loop(found[1], expression(found[2], filters), block("endfor")[0]))
            elif word == "generation":
                inside = block("endgeneration")[0]
                parts.append(lambda env, _, inside=inside: inside(env, True))
            elif word == "if":
                branches = []
                while word != "endif":
                    test = Constant(True) if word == "else" else expression(tag.partition(" ")[2], filters)
                    body, tag = block("elif", "else", "endif")
                    branches.append((test, body))
                    word = tag.partition(" ")[0]
                parts.append(_branches(branches))
            elif word:
                raise ValueError(f"unknown or misplaced tag: {tag}")
            elif token:
                parts.append(_text(token))
        if ends:
            raise ValueError(f"missing {ends[-1]}")
        return _sequence(parts or [_text("")]), ""

    whole, _ = block()
    return lambda messages: whole({"messages": messages}, False)
