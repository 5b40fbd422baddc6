"""Chat template compiler: parses source to an AST, folds constants, checks types and generates Python closures.

The language is a small Jinja-like dialect::

    {{ expression }}   {# comment #}   {%- a dash trims whitespace next to a tag -%}
    {% if e %} ... {% elif e %} ... {% else %} ... {% endif %}
    {% for message in messages %} ... {% endfor %}     exactly once, at the top level
    {% generation %} ... {% endgeneration %}           text the model is trained to generate

Expressions support strings, integers, ``true``, ``false``, ``and``, ``or``, ``not``, ``OPERATORS``, ``a if e else b``,
``FILTERS`` applied with ``|``, and constants passed to the compiler. ``TURN_FIELDS`` are also available inside the
loop, where ``message["role"]`` is equivalent to ``message.role``.

Templates are sandboxed: every name is resolved against these allowlists at compile time, nothing is passed to ``eval``
or ``getattr``, and the work per turn is bounded by the template size. A turn cannot access other turns, so any slice of
a conversation can be rendered independently. Invalid operand types and non-constant divisors are rejected at compile
time, so no turn can cause a template to fail mid-job.
"""

from __future__ import annotations

import operator
import re
from collections import deque
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass, field
from itertools import product
from typing import Any, NamedTuple


class TemplateError(ValueError):
    """Raised when the source is not a valid template."""


class Turn(NamedTuple):
    role: str
    text: str
    place: int
    n_turns: int


# Ordered from lowest to highest precedence.
OPERATORS = (
    {
        "==": operator.eq,
        "!=": operator.ne,
        "<": operator.lt,
        "<=": operator.le,
        ">": operator.gt,
        ">=": operator.ge,
        "in": lambda a, b: a in b,
        "not in": lambda a, b: a not in b,
    },
    {"+": operator.add, "-": operator.sub, "~": lambda a, b: f"{a}{b}"},
    {"%": lambda a, b: operator.index(a) % operator.index(b)},
)
FILTERS = {
    "trim": str.strip,
    "lower": str.lower,
    "upper": str.upper,
    "capitalize": str.capitalize,
    "length": len,
}
TURN_FIELDS = {
    "message.role": lambda turn: turn.role,
    "message.text": lambda turn: turn.text,
    "message.content": lambda turn: turn.text,
    "loop.index0": lambda turn: turn.place,
    "loop.index": lambda turn: turn.place + 1,
    "loop.first": lambda turn: turn.place == 0,
    "loop.last": lambda turn: turn.place == turn.n_turns - 1,
    "loop.length": lambda turn: turn.n_turns,
}

MAX_DEPTH = 40

_STRING_PATTERN = r"""(?:"(?:[^"\\]|\\.)*"|'(?:[^'\\]|\\.)*')"""
_TAG_PATTERN = re.compile(
    rf"""(\{{\{{(?:{_STRING_PATTERN}|[^"'])*?\}}\}}|\{{%(?:{_STRING_PATTERN}|[^"'])*?%\}}|\{{#.*?#\}})""",
    re.DOTALL,
)
_TOKEN_PATTERN = re.compile(rf"{_STRING_PATTERN}|not in\b|[\w.]+|[=!<>]=|\S", re.DOTALL)
_ESCAPE_PATTERN = re.compile(r"\\(.)", re.DOTALL)


@dataclass(frozen=True)
class Node:
    """An AST node.

    Expression kinds are ``constant``, ``field`` (``value`` is a getter on a turn), ``and``, ``or`` and ``call``
    (``value`` is the function applied to the children, and ``name`` is its source token). Statement kinds are ``write``,
    ``block``, ``generation`` and ``loop``. An ``if`` has a condition and two branches, either expressions or statements.
    """

    kind: str
    children: tuple[Node, ...] = ()
    value: Any = None
    name: str = ""


@dataclass
class RenderOutput:
    """Rendered text and the start and end offsets, in code points, of each generation block."""

    pieces: list[str] = field(default_factory=list)
    length: int = 0
    spans: list[tuple[int, int]] = field(default_factory=list)


class ChatTemplate:
    """A compiled template. Its ``escape`` filter escapes ``control_strings``, and ``unescape`` reverses that."""

    def __init__(
        self,
        source: str,
        control_strings: Sequence[str] = (),
        **constants: str | int | bool,
    ) -> None:
        filters = {**FILTERS, "escape": _make_escaper(control_strings)}
        try:
            self.tree = fold(
                _Parser(
                    source, {"true": True, "false": False, **constants}, filters
                ).template()
            )
        except RecursionError:
            raise TemplateError("the template is nested too deeply") from None
        _check_types(self.tree)
        self._head, self._turn, self._tail = map(_compile_node, self.tree.children)

    def render(self, turns: Iterable[Turn]) -> tuple[str, list[tuple[int, int]]]:
        """Render consecutive turns of one conversation and return the text and its generation spans."""
        output = RenderOutput()
        for turn in turns:
            if turn.place == 0:
                self._head(turn, output)
            self._turn(turn, output)
            if turn.place == turn.n_turns - 1:
                self._tail(turn, output)
        return "".join(output.pieces), output.spans


def unescape(text: str) -> str:
    return _ESCAPE_PATTERN.sub(r"\1", text)


def _make_escaper(control_strings: Sequence[str]) -> Callable[[str], str]:
    """Build a filter that inserts a backslash after each control string's first character and after each backslash."""
    if any(len(control) < 2 or "\\" in control for control in control_strings):
        raise TemplateError(
            "a control string needs two characters or more, and no backslash"
        )
    first_char_patterns = [
        f"{re.escape(control[0])}(?={re.escape(control[1:])})"
        for control in control_strings
    ]
    pattern = re.compile("|".join([r"\\", *first_char_patterns]))
    return lambda text: pattern.sub(r"\g<0>\\", text)


class _Parser:
    """Recursive descent parser over the source's literal text and tags, and the tokens of the current tag."""

    def __init__(
        self, source: str, constants: dict[str, Any], filters: dict[str, Callable]
    ) -> None:
        parts = _TAG_PATTERN.split(source)
        for i in range(1, len(parts), 2):
            parts[i - 1] = parts[i - 1].rstrip() if parts[i][2] == "-" else parts[i - 1]
            parts[i + 1] = (
                parts[i + 1].lstrip() if parts[i][-3] == "-" else parts[i + 1]
            )
        self.parts = deque([*parts, "{% end %}"])
        self.words = deque()
        self.names = {
            name: Node("constant", value=value) for name, value in constants.items()
        }
        self.filters, self.generating = filters, False

    def template(self) -> Node:
        head, outer_scope = self.block("for"), self.names
        self.close_tag("for", "message", "in", "messages")
        self.names = {
            **outer_scope,
            **{
                name: Node("field", value=getter)
                for name, getter in TURN_FIELDS.items()
            },
        }
        body = self.block("endfor")
        self.close_tag("endfor")
        self.names = outer_scope
        tail = self.block("end")
        if self.parts:
            raise TemplateError("unexpected 'end'")
        return Node("loop", (head, body, tail))

    def block(self, *end_tokens: str) -> Node:
        """Parse statements until a tag starts with one of ``end_tokens``, leaving that tag's tokens unconsumed."""
        statements = []
        while True:
            text = self.parts.popleft()
            tag = self.parts.popleft()
            if re.search(r"\{[{%#]", text):
                raise TemplateError(f"a tag is not closed in {text!r}")
            statements.append(_make_write_node(Node("constant", value=text)))
            self.words = deque(
                _TOKEN_PATTERN.findall(tag[2:-2].removeprefix("-").removesuffix("-"))
            )
            if tag.startswith("{{"):
                statements.append(_make_write_node(self.expression()))
                self.close_tag()
            elif tag.startswith("{%"):
                if self.ahead() in end_tokens:
                    return Node("block", tuple(statements))
                statements.append(self.statement(end_tokens))

    def statement(self, end_tokens: Sequence[str]) -> Node:
        if self.take("if"):
            return self.branches()
        if self.ahead() != "generation" or self.generating:
            raise TemplateError(
                f"expected {' or '.join(map(repr, end_tokens))}, found {self.ahead()!r}"
            )
        self.close_tag("generation")
        self.generating = True
        body = self.block("endgeneration")
        self.generating = False
        self.close_tag("endgeneration")
        return Node("generation", (body,))

    def branches(self) -> Node:
        condition = self.expression()
        self.close_tag()
        then_branch = self.block("elif", "else", "endif")
        else_branch = Node("block")
        if self.take("elif"):
            return Node("if", (condition, then_branch, self.branches()))
        if self.take("else"):
            self.close_tag()
            else_branch = self.block("endif")
        self.close_tag("endif")
        return Node("if", (condition, then_branch, else_branch))

    def expression(self) -> Node:
        value = self.disjunction()
        if not self.take("if"):
            return value
        condition = self.disjunction()
        self.expect("else")
        return Node("if", (condition, value, self.expression()))

    def disjunction(self) -> Node:
        left = self.conjunction()
        return Node("or", (left, self.disjunction())) if self.take("or") else left

    def conjunction(self) -> Node:
        left = self.negation()
        return Node("and", (left, self.conjunction())) if self.take("and") else left

    def negation(self) -> Node:
        return (
            Node("call", (self.negation(),), operator.not_, "not")
            if self.take("not")
            else self.operation(0)
        )

    def operation(self, precedence: int) -> Node:
        if precedence == len(OPERATORS):
            value = self.atom()
            while self.take("|"):
                name = self.ahead()
                value = Node("call", (value,), self.known(self.filters), name)
            return value
        left = self.operation(precedence + 1)
        while (name := self.ahead()) in OPERATORS[precedence]:
            function = self.known(OPERATORS[precedence])
            left = Node("call", (left, self.operation(precedence + 1)), function, name)
        return left

    def atom(self) -> Node:
        if self.take("("):
            inner = self.expression()
            self.expect(")")
            return inner
        if re.fullmatch(_STRING_PATTERN, self.ahead(), re.DOTALL):
            literal = self.words.popleft()[1:-1]
            return Node(
                "constant",
                value=_ESCAPE_PATTERN.sub(
                    lambda m: {"n": "\n", "t": "\t"}.get(m[1], m[1]), literal
                ),
            )
        if re.fullmatch(r"[0-9]{1,18}", self.ahead()):
            return Node("constant", value=int(self.words.popleft()))
        if self.take("message"):
            self.expect("[")
            key = self.atom().value
            self.expect("]")
            self.words.appendleft(f"message.{key}")
        return self.known(self.names)

    def ahead(self) -> str:
        return self.words[0] if self.words else ""

    def take(self, token: str) -> bool:
        return self.ahead() == token and bool(self.words.popleft())

    def expect(self, token: str) -> None:
        if not self.take(token):
            raise TemplateError(f"expected {token!r}, found {self.ahead()!r}")

    def known(self, allowed: dict[str, Any]) -> Any:
        if self.ahead() not in allowed:
            raise TemplateError(
                f"expected one of {', '.join(allowed)}, found {self.ahead()!r}"
            )
        return allowed[self.words.popleft()]

    def close_tag(self, *expected_tokens: str) -> None:
        for token in expected_tokens:
            self.expect(token)
        if self.words:
            raise TemplateError(f"unexpected {self.ahead()!r}")


def _make_write_node(expression: Node) -> Node:
    return Node("write", (expression,))


def fold(node: Node) -> Node:
    """Fold constants: evaluate calls with constant operands, prune dead branches and merge adjacent literal text."""
    if not node.children:
        return node
    first = fold(node.children[0])
    rest = node.children[1:]
    if first.kind == "constant" and node.kind == "if":
        return fold(rest[0] if first.value else rest[1])
    if first.kind == "constant" and node.kind in ("and", "or"):
        return first if bool(first.value) == (node.kind == "or") else fold(rest[0])

    children = (first, *map(fold, rest))
    if node.kind == "call" and all(child.kind == "constant" for child in children):
        return Node(
            "constant", value=_apply_call(node, [child.value for child in children])
        )
    if node.kind != "block":
        return Node(node.kind, children, node.value, node.name)

    statements: list[Node] = []
    for statement in (
        inner
        for child in children
        for inner in (child.children if child.kind == "block" else [child])
    ):
        text = _get_constant_text(statement)
        if (
            text
            and statements
            and (previous_text := _get_constant_text(statements[-1]))
        ):
            statements[-1] = _make_write_node(
                Node("constant", value=previous_text + text)
            )
        elif text != "":
            statements.append(statement)
    return Node("block", tuple(statements))


def _get_constant_text(statement: Node) -> str | None:
    is_constant = statement.kind == "write" and statement.children[0].kind == "constant"
    return str(statement.children[0].value) if is_constant else None


def _apply_call(call: Node, operands: Sequence[Any]) -> Any:
    try:
        return call.value(*operands)
    except (TypeError, ZeroDivisionError) as error:
        raise TemplateError(f"{call.name!r} cannot be applied: {error}") from None


def _check_types(node: Node, depth: int = 0) -> list[Any]:
    """Check each call against all its operand type combinations. Return one sample value per possible result type."""
    if depth > MAX_DEPTH:
        raise TemplateError("the template is nested too deeply")
    operand_samples = [_check_types(child, depth + 1) for child in node.children]
    if node.kind == "constant":
        return [node.value]
    if node.kind == "field":
        return [node.value(Turn("", "", 0, 1))]
    if node.name == "%" and node.children[1].kind != "constant":
        raise TemplateError("'%' needs a fixed divisor")
    if node.kind == "call":
        values = [_apply_call(node, operands) for operands in product(*operand_samples)]
    else:
        values = (
            [value for samples in operand_samples[-2:] for value in samples]
            if node.kind in ("if", "and", "or")
            else []
        )
    return list({type(value): value for value in values}.values())


def _compile_node(node: Node) -> Callable[[Turn, RenderOutput], Any]:
    child_fns = [_compile_node(child) for child in node.children]
    value = node.value

    def write(turn: Turn, output: RenderOutput) -> None:
        output.pieces.append(str(child_fns[0](turn, output)))
        output.length += len(output.pieces[-1])

    def render_block(turn: Turn, output: RenderOutput) -> None:
        for child_fn in child_fns:
            child_fn(turn, output)

    def render_generation(turn: Turn, output: RenderOutput) -> None:
        start = output.length
        render_block(turn, output)
        output.spans.append((start, output.length))

    return {
        "constant": lambda turn, output: value,
        "field": lambda turn, output: value(turn),
        "call": lambda turn, output: value(
            *[child_fn(turn, output) for child_fn in child_fns]
        ),
        "if": lambda turn, output: child_fns[1 if child_fns[0](turn, output) else 2](
            turn, output
        ),
        "and": lambda turn, output: child_fns[0](turn, output)
        and child_fns[1](turn, output),
        "or": lambda turn, output: child_fns[0](turn, output)
        or child_fns[1](turn, output),
        "write": write,
        "block": render_block,
        "generation": render_generation,
    }[node.kind]
