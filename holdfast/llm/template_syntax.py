"""Parse chat templates, written in a small subset of Jinja, into a syntax tree.

A template contains text, ``{{ expression }}``, ``{# comment #}`` and the statements ``for``, ``if``
with ``elif`` and ``else``, ``set`` and ``generation``. A ``-`` inside a delimiter strips adjacent
whitespace. Calls, imports and repetition operators are not supported.
"""

from __future__ import annotations

import ast
import re
from collections.abc import Iterator
from typing import Any, NamedTuple

STRING = r"""'(?:[^'\\]|\\.)*+'|"(?:[^"\\]|\\.)*+\""""
TAG = re.compile(
    rf"\{{#.*?#\}}|\{{\{{(?:{STRING}|[^'\"])*?\}}\}}|\{{%(?:{STRING}|[^'\"])*?%\}}",
    re.DOTALL,
)
TOKEN = re.compile(rf"{STRING}|\w+|[=!<>]=|\S", re.DOTALL)
NAME = re.compile(r"[A-Za-z]\w*")
LITERALS = {"true": True, "false": False, "none": None}
NOT_PRECEDENCE = 3
PRECEDENCE = {"or": 1, "and": 2, "+": 5, "-": 5, "~": 6, "%": 7} | dict.fromkeys(
    ("==", "!=", "<", "<=", ">", ">=", "in"), 4
)


class TemplateError(ValueError):
    """Raised when a template is malformed or violates the sandbox restrictions."""


class Node(NamedTuple):
    """A syntax tree node. ``value`` is a constant or the name of a variable, operator or filter."""

    kind: str
    value: Any = None
    children: tuple[Node, ...] = ()


def parse(source: str) -> Node:
    """Parse a template and return the root block of its syntax tree."""
    return _block(_tokenize_template(source), ())[0]


class _TokenStream:
    """A recursive descent parser over the tokens of a single tag."""

    def __init__(self, source: str):
        self.source = source
        self.rest = ["", *reversed(TOKEN.findall(source))]

    def accept(self, token: str) -> bool:
        if self.rest[-1] != token:
            return False
        self.rest.pop()
        return True

    def fail(self, expected: str) -> TemplateError:
        return TemplateError(
            f"Expected {expected} at {self.rest[-1]!r} in {self.source.strip()!r}"
        )

    def expect(self, token: str) -> None:
        if not self.accept(token):
            raise self.fail(repr(token) if token else "the end of the tag")

    def name(self) -> str:
        if not NAME.fullmatch(self.rest[-1]):
            raise self.fail("a name")
        return self.rest.pop()

    def to_end(self) -> Node:
        """Parse an expression that must consume the rest of the tag."""
        expression = self.expression()
        self.expect("")
        return expression

    def expression(self) -> Node:
        value = self.binary(0)
        if not self.accept("if"):
            return value
        condition = self.binary(0)
        otherwise = self.expression() if self.accept("else") else Node("constant")
        return Node("choose", None, (condition, value, otherwise))

    def binary(self, parent_precedence: int) -> Node:
        if self.accept("not"):
            left = Node("operator", "not", (self.binary(NOT_PRECEDENCE),))
        else:
            left = self.postfix()
        while PRECEDENCE.get(self.rest[-1], 0) > parent_precedence:
            symbol = self.rest.pop()
            right = self.binary(PRECEDENCE[symbol])
            left = Node(
                symbol if symbol in ("and", "or") else "operator", symbol, (left, right)
            )
        return left

    def postfix(self) -> Node:
        value = self.atom()
        while True:
            if self.accept("."):
                value = Node("operator", "[]", (value, Node("constant", self.name())))
            elif self.accept("["):
                value = Node("operator", "[]", (value, self.expression()))
                self.expect("]")
            elif self.accept("|"):
                name = self.name()
                arguments = self.items(")") if self.accept("(") else ()
                value = Node("filter", name, (value, *arguments))
            else:
                return value

    def items(self, end_token: str) -> tuple[Node, ...]:
        items = []
        while not self.accept(end_token):
            if items:
                self.expect(",")
            items.append(self.expression())
        return tuple(items)

    def atom(self) -> Node:
        if self.accept("("):
            inner = self.expression()
            self.expect(")")
            return inner
        if self.accept("["):
            return Node("operator", "list", self.items("]"))
        if self.rest[-1].isdecimal():
            return Node("constant", int(self.rest.pop()))
        if re.fullmatch(STRING, self.rest[-1], re.DOTALL):
            return Node(
                "constant", ast.literal_eval(self.rest.pop().replace("\n", r"\n"))
            )
        name = self.name()
        return (
            Node("constant", LITERALS[name]) if name in LITERALS else Node("name", name)
        )


def _tokenize_template(source: str) -> Iterator[Node | _TokenStream]:
    """Yield output nodes for text and expressions, and a token stream for each statement tag."""
    tags = ["", *TAG.findall(source), ""]
    for prev_tag, text, next_tag in zip(
        tags[:-1], TAG.split(source), tags[1:], strict=True
    ):
        if re.search(r"\{[{%#]", text):
            raise TemplateError(f"Unclosed tag in {text!r}")
        text = text.lstrip() if prev_tag[-3:-2] == "-" else text
        text = text.rstrip() if next_tag[2:3] == "-" else text
        yield Node("output", None, (Node("constant", text),))
        tokens = _TokenStream(next_tag[2:-2].removeprefix("-").removesuffix("-"))
        if next_tag.startswith("{{"):
            yield Node("output", None, (tokens.to_end(),))
        elif next_tag.startswith("{%"):
            yield tokens


def _block(
    segments: Iterator, end_tags: tuple[str, ...]
) -> tuple[Node, str, _TokenStream | None]:
    """Parse up to one of ``end_tags``; return the block, the end tag and its remaining tokens."""
    statements = []
    for segment in segments:
        if isinstance(segment, Node):
            statements.append(segment)
        elif (keyword := segment.name()) in end_tags:
            return Node("block", None, tuple(statements)), keyword, segment
        else:
            statements.append(_parse_statement(keyword, segment, segments))
    if end_tags:
        raise TemplateError(f"Missing {end_tags[-1]}")
    return Node("block", None, tuple(statements)), "", None


def _parse_statement(keyword: str, tokens: _TokenStream, segments: Iterator) -> Node:
    def parse_body(end_tag: str) -> Node:
        block, _, end_tokens = _block(segments, (end_tag,))
        end_tokens.expect("")
        return block

    match keyword:
        case "set":
            name = tokens.name()
            tokens.expect("=")
            return Node("set", name, (tokens.to_end(),))
        case "for":
            name = tokens.name()
            tokens.expect("in")
            return Node("for", name, (tokens.to_end(), parse_body("endfor")))
        case "generation":
            tokens.expect("")
            return Node("generation", None, (parse_body("endgeneration"),))
        case "if":
            condition = tokens.to_end()
            then, end_tag, rest = _block(segments, ("elif", "else", "endif"))
            if end_tag == "elif":
                return Node(
                    "choose",
                    None,
                    (condition, then, _parse_statement("if", rest, segments)),
                )
            rest.expect("")
            otherwise = parse_body("endif") if end_tag == "else" else Node("block")
            return Node("choose", None, (condition, then, otherwise))
    raise TemplateError(f"Unexpected statement {keyword!r}")
