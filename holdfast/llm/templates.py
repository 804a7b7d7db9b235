"""Compile chat templates by folding constants and converting each node to a Python closure.

Template source is never evaluated as Python code. A template sees only plain values, looks up keys
rather than attributes, and can call only the registered filters.

A template must have exactly one top-level ``for message in messages`` loop and cannot access the
messages any other way. Rendering therefore takes linear time, and a conversation of any length can
be rendered one turn at a time.
"""

from __future__ import annotations

import json
import operator
from collections.abc import Callable, Iterator, Mapping
from typing import Any

from holdfast.llm.template_syntax import Node, TemplateError, parse


def _to_text(value: Any) -> str:
    return "" if value is None else str(value)


def _lookup(container: Any, key: Any) -> Any:
    try:
        return container[key]
    except (LookupError, TypeError):
        return None


OPERATORS = {
    "==": operator.eq,
    "!=": operator.ne,
    "<": operator.lt,
    "<=": operator.le,
    ">": operator.gt,
    ">=": operator.ge,
    "+": operator.add,
    "-": operator.sub,
    "%": lambda left, right: operator.index(left) % operator.index(right),
    "~": lambda left, right: _to_text(left) + _to_text(right),
    "in": lambda item, container: item in container,
    "not": operator.not_,
    "[]": _lookup,
    "list": lambda *items: items,
}
FILTERS = {
    "trim": lambda value: _to_text(value).strip(),
    "upper": lambda value: _to_text(value).upper(),
    "lower": lambda value: _to_text(value).lower(),
    "capitalize": lambda value: _to_text(value).capitalize(),
    "length": len,
    "default": lambda value, fallback: fallback if value is None else value,
    "tojson": lambda value: json.dumps(value, ensure_ascii=False),
}


class RenderedOutput:
    """Rendered text and the spans produced by ``generation`` blocks."""

    def __init__(self):
        self.pieces: list[str] = []
        self.spans: list[tuple[int, int]] = []
        self.length = 0

    def write(self, text: str) -> None:
        """Append text."""
        self.pieces.append(text)
        self.length += len(text)


Closure = Callable[[dict, RenderedOutput], Any]


class CompiledTemplate:
    """A template compiled to three closures: the conversation's opening, a turn and the closing.

    ``constants`` maps names to values known at compile time, such as special tokens.
    """

    def __init__(
        self,
        source: str,
        constants: Mapping[str, Any] | None = None,
        filters: Mapping[str, Callable] | None = None,
    ):
        self.functions = {
            "operator": OPERATORS,
            "filter": FILTERS | dict(filters or {}),
        }
        tree = parse(source)
        constants = dict(constants or {})
        self._check(tree, constants)
        self.tree = self._fold(tree, constants)
        statements = self.tree.children
        loop_idx = next(i for i, node in enumerate(statements) if node.kind == "for")
        self.variable = statements[loop_idx].value
        self.opening = self._generate(Node("block", None, statements[:loop_idx]))
        self.turn = self._generate(statements[loop_idx].children[1])
        self.closing = self._generate(Node("block", None, statements[loop_idx + 1 :]))

    def render(
        self, message: dict, index: int, length: int, output: RenderedOutput
    ) -> None:
        """Render turn ``index`` of ``length``, with the opening if first and closing if last."""
        scope = {}
        first = index == 0
        last = index == length - 1
        self.opening(scope, output if first else RenderedOutput())
        loop = {
            "index0": index,
            "index": index + 1,
            "first": first,
            "last": last,
            "length": length,
        }
        self.turn(scope | {self.variable: message, "loop": loop}, output)
        if last:
            self.closing(scope, output)

    def _check(self, tree: Node, constants: Mapping[str, Any]) -> None:
        nodes = list(_walk(tree))
        messages = Node("name", "messages")
        loops = [node for node in nodes if node.kind == "for"]
        if (
            len(loops) != 1
            or loops[0] not in tree.children
            or loops[0].children[0] != messages
        ):
            raise TemplateError(
                "A template needs just one loop: over messages, at its top level"
            )
        if nodes.count(messages) > 1:
            raise TemplateError(
                "Only the loop may use messages; see loop.first and loop.length"
            )
        variables = {
            "loop",
            *(node.value for node in nodes if node.kind in ("for", "set")),
        }
        if conflicts := variables & constants.keys():
            raise TemplateError(f"Cannot assign to the constant {min(conflicts)}")
        known = {
            "name": {"messages", *variables, *constants},
            "filter": self.functions["filter"],
        }
        for node in nodes:
            if node.kind in known and node.value not in known[node.kind]:
                raise TemplateError(f"Unknown {node.kind} {node.value!r}")

    def _fold(self, node: Node, constants: Mapping[str, Any]) -> Node:
        """Fold constant expressions and eliminate dead branches."""
        children = tuple(self._fold(child, constants) for child in node.children)
        is_constant = [child.kind == "constant" for child in children]
        match node.kind:
            case "name" if node.value in constants:
                return Node("constant", constants[node.value])
            case "operator" | "filter" if all(is_constant):
                function = self.functions[node.kind][node.value]
                try:
                    return Node(
                        "constant", function(*(child.value for child in children))
                    )
                except (TypeError, ArithmeticError) as error:
                    raise TemplateError(
                        f"Cannot apply {node.value}: {error}"
                    ) from error
            case "choose" if is_constant[0]:
                return children[1 if children[0].value else 2]
            case "and" | "or" if is_constant[0]:
                return children[bool(children[0].value) == (node.kind == "and")]
            case "block":
                return Node("block", None, _flatten_statements(children))
        return node._replace(children=children)

    def _generate(self, node: Node) -> Closure:
        value = node.value
        child_fns = [self._generate(child) for child in node.children]

        def render_block(scope: dict, output: RenderedOutput) -> None:
            for fn in child_fns:
                fn(scope, output)

        def render_generation(scope: dict, output: RenderedOutput) -> None:
            start = output.length
            n_prior_spans = len(output.spans)
            render_block(scope, output)
            output.spans[n_prior_spans:] = [(start, output.length)]

        match node.kind, child_fns:
            case "constant", _:
                return lambda scope, output: value
            case "name", _:
                return lambda scope, output: scope.get(value)
            case "operator" | "filter", _:
                function = self.functions[node.kind][value]
                return lambda scope, output: function(
                    *[fn(scope, output) for fn in child_fns]
                )
            case "and", [left, right]:
                return lambda scope, output: left(scope, output) and right(
                    scope, output
                )
            case "or", [left, right]:
                return lambda scope, output: left(scope, output) or right(scope, output)
            case "choose", [test, then, otherwise]:
                return lambda scope, output: (
                    then if test(scope, output) else otherwise
                )(scope, output)
            case "output", [expression]:
                return lambda scope, output: output.write(
                    _to_text(expression(scope, output))
                )
            case "set", [expression]:
                return lambda scope, output: scope.update(
                    {value: expression(scope, output)}
                )
            case "generation", _:
                return render_generation
        return render_block


def _walk(node: Node) -> Iterator[Node]:
    yield node
    for child in node.children:
        yield from _walk(child)


def _flatten_statements(statements: tuple[Node, ...]) -> tuple[Node, ...]:
    """Inline nested blocks and merge adjacent constant outputs."""
    flattened, literal = [], ""
    for statement in (*statements, Node("end")):
        for node in statement.children if statement.kind == "block" else (statement,):
            if node.kind == "output" and node.children[0].kind == "constant":
                literal += _to_text(node.children[0].value)
                continue
            if literal:
                flattened.append(Node("output", None, (Node("constant", literal),)))
            flattened.append(node)
            literal = ""
    return tuple(flattened[:-1])
