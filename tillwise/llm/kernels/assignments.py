"""Lexer that extracts assignments of literals to names from source code and configuration.

The lexer is language-agnostic and tolerates prose around the code. It alternates between two modes: scanning for an
assignment target, and reading the operands of the assigned expression. Scanning resumes right after the target, so
key-value pairs nested in strings, such as connection strings, are also found.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass, field, replace
from typing import NamedTuple

_NAME = r"[A-Za-z_][\w.-]{0,127}"
_TYPE_ANNOTATION = r"[ \t]*:[ \t]*(?:Final|(?:\w{1,16}\[|&)?(?:\w{0,16}[Ss]tr(?:ing)?|bytes)[\]?]?)|[ ]string|\[\d*\]"
_ASSIGN_OPERATOR = r"""["']?[ ]?[=:]"""
_TARGET = re.compile(
    rf"""
      (?:\#define|\bENV|\bsetenv)[ \t]+({_NAME})[ \t]+(?![=:])        # directives
    | (?<![\w-])--({_NAME})[ =]                                       # command-line options
    | <({_NAME})>                                                     # markup elements
    | \b(?:name|key){_ASSIGN_OPERATOR}[ ]?["']?({_NAME})["',\s]{{1,64}}value{_ASSIGN_OPERATOR}  # records in markup, JSON, YAML
    | ://[^\s/:@]{{0,128}}:(?P<login>[^\s/@]{{1,256}})@               # URLs
    | (?m:^)[ \t]*({_NAME}(?:,[ ]?{_NAME}){{1,15}})[ ]:?=[ ]          # several names at once
    | \bset_?({_NAME})\(                                              # setters
    | \(["']({_NAME})["'],                                            # put("name", ...), getenv("name", ...)
    | (?<![\w.-])({_NAME})(?:["']\]?|{_TYPE_ANNOTATION})?[ \t]*(?::=|=>|<-|\+?=(?!=))   # code, shell, INI
    | (?<![\w.-])({_NAME})["']?[ \t]*:(?!//|:)                        # JSON, YAML, headers
    """,
    re.VERBOSE | re.ASCII,
)
# Syntax that can precede an operand without changing its value.
_VALUE_PREFIX = re.compile(
    r"""
    (?:(?<==)[ \t]*\r?\n(?=[ \t]+["']))?[ \t]*(?:                                    # a line break before a string
        \(\s* | \\\n\s*
      | (?:new[ ]|\[\]|[\w.]{1,64}(?:\.|::))?
        (?:str|bytes?|String|Secret(?:Str)?|Some|from|valueOf|b64decode)\(\s*        # conversions
      | (?:[\w.]{1,64}\.)?(?:get|getenv|getProperty|fetch)\(["'][\w.-]+["'],\s*      # look-ups with a default
    )?""",
    re.VERBOSE,
)
_OPERAND = re.compile(
    r"""
    [|>][+-]?[ ]*(?=\r?\n(?P<indent>[ ]+)\S)\s+                                      # YAML blocks, up to the next one
        (?P<lines>[^\r\n]+(?:\r?\n(?P=indent)(?![^\n]*[|>][+-]?[ ]*\r?\n)[^\r\n]*)*)
    | (?:[bfruBFRU@]{1,2}(?=["']))?(?:
        "{3}(?P<block>(?s:.*?))"{3} | '{3}(?P<other_block>(?s:.*?))'{3} | `(?P<template>[^`\n]*)`
      | "(?P<double>[^"\\\n]*(?:\\.[^"\\\n]*)*)" | '(?P<single>[^'\\\n]*(?:\\.[^'\\\n]*)*)'
      | (?P<bare>(?:(?:Bearer|Basic)[ ])?(?:\$\{[\w.]+\}|[^\s"'`,;&<>(){}\[\]=:$]+|\$)+=*)(?P<call>[(\[])?
    )""",
    re.VERBOSE,
)
_BINARY_OPERATOR = re.compile(
    r"""[ \t]*(?:\+|\|\||\?\?|\.(?=[ "'$])|\bor\b)\s*|(?<=["'])[ \t]*(?=["'])"""
)
# A variable reference may be qualified by an object or class, and may be followed by a conversion method.
_QUALIFIER = re.compile(r"^(?:self|this|cls|[A-Z]\w*)\.")
_CONVERSION = re.compile(
    r"\.(?:encode|decode|strip|trim|getBytes|toCharArray|toString|to_string)$"
)
_INTERPOLATION = re.compile(r"[$#]?\{\{? ?([\w.]+) ?\}\}?|\$([A-Za-z_]\w*)|%\((\w+)\)s")


class Literal(NamedTuple):
    start: int
    end: int
    quoted: bool


@dataclass(eq=False)
class Assignment:
    """An assigned name and the components of its value: literals and references to earlier assignments."""

    name: str
    literals: list[Literal] = field(default_factory=list)
    sources: list["Assignment"] = field(default_factory=list)


def parse_assignments(text: str) -> Iterator[Assignment]:
    """Yield assignments in source order. Each reference resolves to the most recent assignment to that name."""
    bindings: dict[str, Assignment] = {}
    for target in _TARGET.finditer(text):
        for assignment in _parse_statement(text, target, bindings):
            bindings[assignment.name] = assignment
            yield assignment


def _parse_statement(
    text: str, target: re.Match, bindings: dict[str, Assignment]
) -> list[Assignment]:
    """Return one assignment per name in `target`. With too few values, assign only the first value to the last name."""
    if target["login"]:
        url_password = Assignment("URL password")
        _add_string(url_password, text, Literal(*target.span("login"), True), bindings)
        return [url_password]
    assignments = [
        Assignment(name.strip()) for name in target[target.lastindex].split(",")
    ]
    pos = target.end()
    if target[0].endswith("+=") and assignments[0].name in bindings:
        assignments[0].sources.append(bindings[assignments[0].name])
    for assignment in assignments[:-1]:
        pos = _parse_value(assignment, text, pos, bindings)
        if not text.startswith(",", pos):
            return [replace(assignments[0], name=assignments[-1].name)]
        pos += 1
    _parse_value(assignments[-1], text, pos, bindings)
    return assignments


def _parse_value(
    assignment: Assignment, text: str, pos: int, bindings: dict[str, Assignment]
) -> int:
    """Add the operands of the expression at `pos` to `assignment`, and return the expression's end offset."""
    while operand := _OPERAND.match(text, _VALUE_PREFIX.match(text, pos).end()):
        if source := _resolve_reference(operand, bindings):
            assignment.sources.append(source)
        elif not operand["call"]:
            _add_string(
                assignment,
                text,
                Literal(*operand.span(operand.lastgroup), not operand["bare"]),
                bindings,
            )
        if operand["call"] or not (
            operator := _BINARY_OPERATOR.match(text, operand.end())
        ):
            return operand.end()
        pos = operator.end()
    return pos


def _resolve_reference(
    operand: re.Match, bindings: dict[str, Assignment]
) -> Assignment | None:
    """Return the assignment that an operand references, if any."""
    name = operand["bare"]
    if operand["call"]:
        conversion = _CONVERSION.search(name)
        name = conversion and name[: conversion.start()]
    return (
        (bindings.get(name) or bindings.get(_QUALIFIER.sub("", name))) if name else None
    )


def _add_string(
    assignment: Assignment, text: str, literal: Literal, bindings: dict[str, Assignment]
) -> None:
    """Split a string into literal segments and interpolated variables, and add them to `assignment`."""
    start = literal.start
    for variable in _INTERPOLATION.finditer(text, literal.start, literal.end):
        source = bindings.get(variable[variable.lastindex])
        # An unresolved `$name` is more likely part of a password than a variable, unless it is the entire string.
        if source is None and variable[2] and variable.span() != literal[:2]:
            continue
        if source is not None:
            assignment.sources.append(source)
        if start < variable.start():
            assignment.literals.append(Literal(start, variable.start(), literal.quoted))
        start = variable.end()
    if start < literal.end:
        assignment.literals.append(Literal(start, literal.end, literal.quoted))
