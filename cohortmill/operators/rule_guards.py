"""Error guards that make a rule safe to evaluate on any row: failed casts and computations return null.

Rules are not parsed here. Spark's analyzer has already produced a typed expression tree, and each
node that can throw is wrapped in the guard that Spark's own `try_` functions use. Guards apply per
operand, so `<fails> OR true` still matches, and the result is compiled like any other expression.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import cache, cached_property

from py4j.java_gateway import JavaObject, is_instance_of
from py4j.protocol import Py4JJavaError
from pyspark import SparkContext
from pyspark.errors import PySparkException
from pyspark.sql import Column
from pyspark.sql import functions as F

CATALYST_EXPRESSIONS_PACKAGE = "org.apache.spark.sql.catalyst.expressions"

# Catalyst node names of expressions that never throw, regardless of input or session config.
COMPARISONS = {
    "EqualTo",
    "EqualNullSafe",
    "GreaterThan",
    "GreaterThanOrEqual",
    "LessThan",
    "LessThanOrEqual",
    "In",
}
NON_THROWING_EXPRESSIONS = {
    *COMPARISONS,
    *(
        "AttributeReference",
        "Literal",
        "And",
        "Or",
        "Not",
        "IsNull",
        "IsNotNull",
        "Between",
    ),
    *(
        "CaseWhen",
        "Coalesce",
        "If",
        "LambdaFunction",
        "Length",
        "Lower",
        "Upper",
        "StringTrim",
        "Month",
        "Year",
    ),
}
# Replacements for arithmetic that overflows silently with ANSI mode disabled.
TRY_ARITHMETIC_FUNCTIONS = {
    "Add": F.try_add,
    "Subtract": F.try_subtract,
    "Multiply": F.try_multiply,
}
# Expressions whose value is not determined by the input row.
TIME_DEPENDENT_EXPRESSIONS = {
    "CurrentDate",
    "CurrentTime",
    "CurrentTimestamp",
    "LocalTimestamp",
    "Now",
}
SESSION_DEPENDENT_EXPRESSIONS = {
    "CurrentCatalog",
    "CurrentDatabase",
    "CurrentTimeZone",
    "CurrentUser",
    "SparkVersion",
}
# Special strings that Spark resolves against the current time when casting to a date or timestamp.
RELATIVE_DATE_REGEX = re.compile(r"\W*(now|today|tomorrow|yesterday)\b", re.IGNORECASE)

PATTERN_ERROR_REGEX = re.compile(r"\[[A-Z_.]*(PATTERN|INVALID_FORMAT\.ESC)")
NUMERIC_TYPE_REGEX = re.compile(r"(tiny|small|big)?int|float|double|decimal\(.*\)")


@dataclass(frozen=True, eq=False)
class ExpressionNode:
    """A node in a rule's analyzed expression tree. `kind` is the Catalyst node name."""

    expression: JavaObject
    kind: str
    operands: Sequence[ExpressionNode]

    @classmethod
    def of(
        cls,
        expression: JavaObject,
        common_exprs: Mapping[str, ExpressionNode] | None = None,
    ) -> ExpressionNode:
        """Build a tree from a Catalyst expression, inlining common subexpressions such as BETWEEN's operand."""
        kind, common_exprs = expression.nodeName(), dict(common_exprs or {})
        if kind == "CommonExpressionRef":
            return common_exprs[expression.id().toString()]
        if kind in ("Literal", "AttributeReference"):
            return cls(expression, kind, ())
        children = expression.children()
        children = [children.apply(index) for index in range(children.size())]
        if kind == "With":
            common_exprs |= {
                expr_def.id().toString(): cls.of(expr_def.child(), common_exprs)
                for expr_def in children[1:]
            }
            return cls.of(children[0], common_exprs)
        return cls(
            expression, kind, [cls.of(child, common_exprs) for child in children]
        )

    def walk(self) -> Iterator[ExpressionNode]:
        yield self
        for operand in self.operands:
            yield from operand.walk()

    def conjuncts(self) -> list[ExpressionNode]:
        """Return the operands of the top-level ANDs, from left to right."""
        return (
            [conjunct for operand in self.operands for conjunct in operand.conjuncts()]
            if self.kind == "And"
            else [self]
        )

    @cached_property
    def type(self) -> str:
        return self.expression.dataType().simpleString()

    @cached_property
    def is_read_as_number(self) -> bool:
        """Whether this is an implicit numeric cast added by Spark, rather than a user-specified one."""
        if self.kind != "Cast" or not NUMERIC_TYPE_REGEX.fullmatch(self.type):
            return False
        return self.expression.getTagValue(
            _get_jvm_class(f"{CATALYST_EXPRESSIONS_PACKAGE}.Cast").USER_SPECIFIED_CAST()
        ).isEmpty()

    @property
    def reads_text_as_number(self) -> bool:
        return self.is_read_as_number and self.operands[0].type == "string"

    @property
    def can_fail(self) -> bool:
        is_widening_cast = self.is_read_as_number and NUMERIC_TYPE_REGEX.fullmatch(
            self.operands[0].type
        )
        return self.kind not in NON_THROWING_EXPRESSIONS and not is_widening_cast


def find_external_dependency(rule: ExpressionNode) -> str | None:
    """Return a rejection reason if the rule depends on the current time or the session, otherwise None."""
    for node in rule.walk():
        if node.kind in TIME_DEPENDENT_EXPRESSIONS or _is_relative_date(node):
            return "reads the clock"
        if node.kind in SESSION_DEPENDENT_EXPRESSIONS:
            return "depends on the session"
        # Spark rewrites functions such as to_date into other expressions, so check the replacement too.
        is_runtime_replaceable = node.can_fail and is_instance_of(
            SparkContext._gateway,
            node.expression,
            _get_jvm_class(f"{CATALYST_EXPRESSIONS_PACKAGE}.RuntimeReplaceable"),
        )
        if is_runtime_replaceable and (
            dependency := find_external_dependency(
                ExpressionNode.of(node.expression.replacement())
            )
        ):
            return dependency
    return None


def validate_patterns(rule: ExpressionNode) -> None:
    """Raise Spark's error if the rule contains a malformed literal pattern, which would fail on every row."""
    literal_class = _get_jvm_class(f"{CATALYST_EXPRESSIONS_PACKAGE}.Literal")
    for node in rule.walk():
        operand_kinds = {operand.kind for operand in node.operands}
        if (
            node.can_fail
            and {"Literal"} < operand_kinds
            and "LambdaFunction" not in operand_kinds
        ):
            operands = [operand.expression for operand in node.operands]
            sample_operands = [
                expr if expr.foldable() else literal_class.default(expr.dataType())
                for expr in operands
            ]
            try:
                _with_operands(node, sample_operands).eval(None)
            except (PySparkException, Py4JJavaError) as error:
                if PATTERN_ERROR_REGEX.search(str(error)):
                    raise


def needs_guards(rule: ExpressionNode, columns: Sequence[str]) -> bool:
    """Return whether the rule could throw on some row or resolve differently in another session. Most cannot."""
    return any(
        (
            node.expression.name() not in columns
            if node.kind == "AttributeReference"
            else node.can_fail
        )
        for node in rule.walk()
    )


def guarded(rule: ExpressionNode, columns: Sequence[str]) -> Column:
    """Convert the rule to a non-throwing Column that works on any DataFrame containing `columns`."""
    return _to_column(_guarded(rule, {name.lower(): name for name in columns}))


def _guarded(node: ExpressionNode, canonical_names: Mapping[str, str]) -> JavaObject:
    if node.kind == "AttributeReference":
        name = canonical_names[node.expression.name().lower()]
        return _get_jvm_class(
            "org.apache.spark.sql.catalyst.analysis.UnresolvedAttribute"
        ).quoted(name)
    if not node.operands:
        return node.expression
    string_casts = [
        operand for operand in node.operands if operand.reads_text_as_number
    ]
    if string_casts and node.kind in COMPARISONS:
        # Spark would cast the string to the other operand's type and lose its fraction. Decimal keeps literal ids exact.
        target_type = (
            "decimal(38, 18)"
            if all(cast.operands[0].kind == "Literal" for cast in string_casts)
            else "double"
        )
        operands = [
            _try_cast_numeric(operand, target_type, canonical_names)
            for operand in node.operands
        ]
    else:
        operands = [_guarded(operand, canonical_names) for operand in node.operands]
    if node.kind in TRY_ARITHMETIC_FUNCTIONS:
        return _to_expression(
            TRY_ARITHMETIC_FUNCTIONS[node.kind](*map(_to_column, operands))
        )
    rebuilt_expr = _with_operands(node, operands)
    return (
        _get_jvm_class(f"{CATALYST_EXPRESSIONS_PACKAGE}.TryEval")(rebuilt_expr)
        if node.can_fail
        else rebuilt_expr
    )


def _with_operands(node: ExpressionNode, operands: list[JavaObject]) -> JavaObject:
    return node.expression.withNewChildren(
        _get_jvm_class("PythonUtils").toSeq(operands)
    )


def _try_cast_numeric(
    operand: ExpressionNode, target_type: str, canonical_names: Mapping[str, str]
) -> JavaObject:
    value = _to_column(
        _guarded(
            operand.operands[0] if operand.is_read_as_number else operand,
            canonical_names,
        )
    )
    if operand.reads_text_as_number:
        # Failed casts are slow, and most come from strings without digits, such as 'n/a', so null those out first.
        value = F.when(value.rlike("[0-9]"), value)
    return _to_expression(value.try_cast(target_type))


def _is_relative_date(node: ExpressionNode) -> bool:
    if node.kind != "Cast" or not node.type.startswith(("date", "timestamp")):
        return False
    (child,) = node.operands
    if child.type != "string" or not child.expression.foldable():
        return False
    return bool(
        RELATIVE_DATE_REGEX.match(
            str(
                _get_jvm_class(f"{CATALYST_EXPRESSIONS_PACKAGE}.TryEval")(
                    child.expression
                ).eval(None)
            )
        )
    )


def _to_column(expression: JavaObject) -> Column:
    return Column(
        _get_jvm_class("org.apache.spark.sql.classic.ExpressionUtils").column(
            expression
        )
    )


def _to_expression(column: Column) -> JavaObject:
    converter = getattr(
        _get_jvm_class("org.apache.spark.sql.classic.ColumnNodeToExpressionConverter$"),
        "MODULE$",
    )
    return converter.apply(column._jc.node())


@cache
def _get_jvm_class(name: str):
    return getattr(SparkContext._jvm, name)
