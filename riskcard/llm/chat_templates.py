"""A sandboxed language for chat templates, compiled to Python closures.

``{{ expression }}`` writes a value and ``{# ... #}`` is a comment. The statements are
``{% for name in expression %}``, inside which ``loop.index``, ``loop.first`` and ``loop.last``
are set; ``{% if %}`` with ``elif`` and ``else``; and ``{% generation %}``, which marks the text the
model is trained to generate. Each is closed by ``end`` plus its keyword, such as ``{% endif %}``.

Expressions support constants, names, ``mapping.key``, ``items[index]``, ``+``, ``-``, ``%``,
comparisons, ``and``, ``or``, ``not``, ``a if test else b`` and the ``FUNCTIONS``. Nothing is passed
to ``eval``, and dot notation is only a key lookup, so a template cannot access Python attributes.
"""

import ast
import operator
import re
from collections.abc import Callable, Collection, Iterator, Mapping, Sequence
from dataclasses import dataclass
from io import StringIO
from typing import Any

FUNCTIONS = {"length": len, "lower": str.lower, "trim": str.strip, "upper": str.upper}
_OPERATORS = {
    ast.Add: operator.add,
    ast.Sub: operator.sub,
    ast.Mod: lambda left, right: operator.index(left) % right,
    ast.Eq: operator.eq,
    ast.NotEq: operator.ne,
    ast.Lt: operator.lt,
    ast.LtE: operator.le,
    ast.Gt: operator.gt,
    ast.GtE: operator.ge,
    ast.Not: operator.not_,
    ast.USub: operator.neg,
}
_TAG_PATTERN = re.compile(r"(\{\{.*?\}\}|\{%.*?%\}|\{#.*?#\})", re.DOTALL)

Scope = Mapping[str, Any]
Span = tuple[int, int]


class TemplateError(ValueError):
    """Raised when a template is malformed or uses a feature that the sandbox does not allow."""


@dataclass(frozen=True)
class Output:
    value: ast.expr


@dataclass(frozen=True)
class If:
    test: ast.expr
    body: Sequence["Node"]
    otherwise: Sequence["Node"]


@dataclass(frozen=True)
class For:
    name: str
    items: ast.expr
    body: Sequence["Node"]


@dataclass(frozen=True)
class Generation:
    body: Sequence["Node"]


Node = Output | If | For | Generation


@dataclass(frozen=True)
class ListChunk:
    """Consecutive ``items`` of a list of length ``total``, beginning at index ``start``."""

    items: Sequence
    start: int
    total: int


def compile_template(
    source: str, constants: Scope, variables: Collection[str] = ("messages",)
) -> Callable[..., tuple[str, list[Span]]]:
    """Compile a template to a function returning the text and generation spans (in code points)."""
    run = _compile_block(fold(parse(source), constants), set(variables))

    def render(**scope: Any) -> tuple[str, list[Span]]:
        buffer, spans = StringIO(newline=""), []
        run(scope, buffer, spans)
        return buffer.getvalue(), spans

    return render


def compile_chunked_template(
    source: str, constants: Scope, variable: str = "messages"
) -> Callable[[ListChunk], tuple[str, list[Span]]] | None:
    """Compile a function that renders one chunk of ``variable``, or return None if unsupported.

    Concatenating the rendered chunks gives the same text as rendering the whole list. This requires
    a template that uses the variable only in a single top-level loop. Content before the loop is
    rendered with the first chunk, and content after it with the last.
    """
    nodes = fold(parse(source), constants)
    loop_indices = [
        index
        for index, node in enumerate(nodes)
        if isinstance(node, For) and ast.unparse(node.items) == variable
    ]
    if len(loop_indices) != 1:
        return None
    before, (loop, *after) = nodes[: loop_indices[0]], nodes[loop_indices[0] :]
    try:
        prefix = _compile_block(before, set())
        suffix = _compile_block(after, set())
        body = _compile_loop(loop, set())
    except TemplateError:
        return None

    def render(chunk: ListChunk) -> tuple[str, list[Span]]:
        buffer, spans = StringIO(newline=""), []
        if chunk.start == 0:
            prefix({}, buffer, spans)
        body(chunk, {}, buffer, spans)
        if chunk.start + len(chunk.items) == chunk.total:
            suffix({}, buffer, spans)
        return buffer.getvalue(), spans

    return render


def parse(source: str) -> list[Node]:
    """Parse a template into a syntax tree."""
    body, _ = _parse_block(enumerate(_TAG_PATTERN.split(source)), closers=())
    return body


def _parse_block(
    tokens: Iterator[tuple[int, str]], closers: Sequence[str]
) -> tuple[list, list]:
    """Parse up to a closing tag, and return the nodes and that tag's keyword and argument."""
    nodes = []
    for index, token in tokens:
        if index % 2 == 0:
            if re.search(r"\{[{%#]", token):
                raise TemplateError(f"A tag is not closed in {token!r}")
            nodes.append(Output(ast.Constant(token)))
        elif token.startswith("{{"):
            nodes.append(Output(_parse_expression(token[2:-2])))
        elif token.startswith("{%"):
            match statement := token[2:-2].split(maxsplit=1):
                case ["elif", _] | ["else" | "endif" | "endfor" | "endgeneration"] if (
                    statement[0] in closers
                ):
                    return nodes, statement
                case ["if", test]:
                    nodes.append(_parse_if(test, tokens))
                case ["for", rest] if loop := re.fullmatch(
                    r"(\w+)\s+in\s(.+)", rest, re.DOTALL
                ):
                    body, _ = _parse_block(tokens, ["endfor"])
                    nodes.append(For(loop[1], _parse_expression(loop[2]), body))
                case ["generation"]:
                    nodes.append(Generation(_parse_block(tokens, ["endgeneration"])[0]))
                case _:
                    raise TemplateError(f"Unexpected {token}")
    if closers:
        raise TemplateError(f"The template ends before {closers[-1]}")
    return nodes, []


def _parse_if(test: str, tokens: Iterator[tuple[int, str]]) -> If:
    body, closing_tag = _parse_block(tokens, ["elif", "else", "endif"])
    match closing_tag:
        case ["elif", next_test]:
            otherwise = [_parse_if(next_test, tokens)]
        case ["else"]:
            otherwise, _ = _parse_block(tokens, ["endif"])
        case _:
            otherwise = []
    return If(_parse_expression(test), body, otherwise)


def _parse_expression(source: str) -> ast.expr:
    try:
        return ast.parse(f"({source})", mode="eval").body
    except SyntaxError as error:
        raise TemplateError(f"Cannot read the expression {source.strip()!r}") from error


def fold(nodes: Sequence[Node], constants: Scope) -> list[Node]:
    """Fold constant expressions, remove dead branches and merge adjacent literal text."""
    folded = []
    for node in (
        result for original in nodes for result in _fold_node(original, constants)
    ):
        match folded[-1:], node:
            case _, Output(ast.Constant("")):
                pass
            case [Output(ast.Constant(previous))], Output(ast.Constant(value)):
                folded[-1] = Output(ast.Constant(f"{previous}{value}"))
            case _:
                folded.append(node)
    return folded


def _fold_node(node: Node, constants: Scope) -> list[Node]:
    simplify = _ConstantFolder(constants).visit
    match node:
        case Output(value):
            return [Output(simplify(value))]
        case If(test, body, otherwise):
            if isinstance(test := simplify(test), ast.Constant):
                return fold(body if test.value else otherwise, constants)
            return [If(test, fold(body, constants), fold(otherwise, constants))]
        case For(name, items, body):
            unshadowed = {
                key: constants[key] for key in constants.keys() - {name, "loop"}
            }
            return [For(name, simplify(items), fold(body, unshadowed))]
        case Generation(body):
            return [Generation(fold(body, constants))]


class _ConstantFolder(ast.NodeTransformer):
    """Replaces each subexpression that depends only on constants with its value."""

    def __init__(self, constants: Scope):
        self.constants = constants

    def visit(self, node: ast.AST) -> ast.AST:
        subnodes = list(ast.walk(node))
        callees = [sub.func for sub in subnodes if isinstance(sub, ast.Call)]
        names = {
            sub.id
            for sub in subnodes
            if isinstance(sub, ast.Name) and sub not in callees
        }
        if isinstance(node, ast.expr) and names <= self.constants.keys():
            evaluate = _compile_expression(node, names)
            try:
                return ast.Constant(evaluate(self.constants))
            except (ArithmeticError, LookupError, TypeError) as error:
                raise TemplateError(
                    f"{ast.unparse(node)} has no value: {error}"
                ) from error
        return self.generic_visit(node)


def _compile_block(nodes: Sequence[Node], names: set[str]) -> Callable:
    steps = [_compile_node(node, names) for node in nodes]

    def run(scope, buffer, spans):
        for step in steps:
            step(scope, buffer, spans)

    return run


def _compile_node(node: Node, names: set[str]) -> Callable:
    match node:
        case Output():
            value = _compile_expression(node.value, names)

            def run(scope, buffer, spans):
                buffer.write(str(value(scope)))

        case If():
            test = _compile_expression(node.test, names)
            body = _compile_block(node.body, names)
            otherwise = _compile_block(node.otherwise, names)

            def run(scope, buffer, spans):
                (body if test(scope) else otherwise)(scope, buffer, spans)

        case For():
            get_items, body = _compile_expression(node.items, names), _compile_loop(
                node, names
            )

            def run(scope, buffer, spans):
                items = get_items(scope)
                body(ListChunk(items, 0, len(items)), scope, buffer, spans)

        case Generation():
            body = _compile_block(node.body, names)

            def run(scope, buffer, spans):
                start = buffer.tell()
                body(scope, buffer, [])
                spans.append((start, buffer.tell()))

    return run


def _compile_loop(node: For, names: set[str]) -> Callable:
    name = node.name
    body = _compile_block(node.body, names | {node.name, "loop"})

    def run(chunk, scope, buffer, spans):
        for index, item in enumerate(chunk.items, chunk.start):
            loop = {
                "index": index,
                "first": index == 0,
                "last": index == chunk.total - 1,
            }
            body({**scope, name: item, "loop": loop}, buffer, spans)

    return run


def _compile_expression(node: ast.expr, names: set[str]) -> Callable[[Scope], Any]:
    def compile_all(*exprs: ast.expr) -> list[Callable[[Scope], Any]]:
        return [_compile_expression(expr, names) for expr in exprs]

    def compile_call(function: Callable, *exprs: ast.expr) -> Callable[[Scope], Any]:
        arguments = compile_all(*exprs)
        return lambda scope: function(*[argument(scope) for argument in arguments])

    match node:
        case ast.Constant(value):
            return lambda scope: value
        case ast.Name(name) if name in names:
            return operator.itemgetter(name)
        case ast.Attribute(mapping, key) if not key.startswith("_"):
            return compile_call(operator.itemgetter(key), mapping)
        case ast.Subscript(items, index):
            return compile_call(operator.getitem, items, index)
        case ast.Call(ast.Name(name), [argument], []) if name in FUNCTIONS:
            return compile_call(FUNCTIONS[name], argument)
        case ast.UnaryOp(op, operand) if type(op) in _OPERATORS:
            return compile_call(_OPERATORS[type(op)], operand)
        case ast.BinOp(left, op, right) | ast.Compare(left, [op], [right]) if (
            type(op) in _OPERATORS
        ):
            return compile_call(_OPERATORS[type(op)], left, right)
        case ast.BoolOp(op, [head, *tail]):
            first, rest = compile_all(
                head, ast.BoolOp(op, tail) if tail[1:] else tail[0]
            )
            if isinstance(op, ast.And):
                return lambda scope: first(scope) and rest(scope)
            return lambda scope: first(scope) or rest(scope)
        case ast.IfExp():
            test, body, otherwise = compile_all(node.test, node.body, node.orelse)
            return lambda scope: body(scope) if test(scope) else otherwise(scope)
    raise TemplateError(f"{ast.unparse(node)} is unknown or not allowed in a template")
