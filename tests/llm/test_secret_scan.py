"""Tests for secret scanning. All credentials are synthetic."""

import re
import time

import pytest

from tests.helpers import assert_same_rows, rows_of
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    assert_keeps_clashing_columns,
    corpus,
    edge_case_corpus,
)
from tillwise.llm.secret_scan import scan_secrets

SECRET_VALUE = "q7!Rm#2vLx9"
FRAGMENTS = [*"\"':= \n$({<é", "TOKEN", "api_key", "ſecret", "AKIA", "A1" * 8, "a1" * 7]
REPEATED_FRAGMENTS = [
    "key=",
    'a="',
    "a = a + a\n",
    "pwd += 'x1'\n",
    "key ",
    "<a>",
    "a:b+",
    "--a ",
    "$",
    "-",
]
REPEATED_FRAGMENTS += [
    " a: |\n",
    "a, ",
    "\na, b = b, a",
    "://a:b",
    "name: a\n",
    "str(",
    " ",
    "\n",
    "A.",
]


def reference_pattern_matches(text):
    assignment_regex = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    matches = [
        ("assign", *m.span())
        for m in re.finditer(assignment_regex, text, re.I | re.A)
        if len(m[2]) >= 6
    ]
    matches += [
        ("access", *m.span())
        for m in re.finditer("AKIA[A-Z0-9]+", text)
        if len(m[0]) >= 20
    ]
    matches += [
        ("hex", *m.span()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24
    ]
    return sorted(matches, key=lambda span: span[1])


def test_detects_url_password_when_it_is_the_only_secret(spark):
    result_df = scan_secrets(corpus(spark, [(1, f"see ftp://ann:{SECRET_VALUE}@host")]))
    assert rows_of(result_df.selectExpr("inline(secrets)"), "start", "end") == [
        (14, 14 + len(SECRET_VALUE))
    ]


def test_handles_edge_case_rows_and_empty_input(spark):
    result_df = scan_secrets(edge_case_corpus(spark))
    assert_same_rows(
        rows_of(result_df, "doc_id", "secrets"),
        [(doc_id, []) for doc_id, _ in EDGE_CASE_ROWS],
    )
    assert_keeps_clashing_columns(result_df)
    assert scan_secrets(corpus(spark, [])).isEmpty()


def test_overwrites_existing_secrets_column(spark):
    docs_df = corpus(spark, [(1, "nothing here")]).selectExpr("*", "'mine' as secrets")
    assert rows_of(scan_secrets(docs_df)) == [(1, "nothing here", [])]
