"""A lenient JSON object recogniser, for measuring what strict parsing refuses.

Beyond standard JSON it accepts, outside double-quoted strings: strings and
keys in single quotes, bare keys made of ASCII letters, digits, ``_`` and
``$``, and a comma followed only by white space before ``}`` or ``]``. Text
after the first complete object is ignored. Empty text, a top-level value other
than an object, truncated text and a key repeated within one object are refused.
"""

from __future__ import annotations

import re
import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Executors run these helpers without having the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

WS = " \t\n\r"
BARE_KEY = re.compile(r"[A-Za-z0-9_$]+")
NUMBER = re.compile(r"-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?")
ESCAPES = {'"': '"', "\\": "\\", "/": "/", "b": "\b", "f": "\f", "n": "\n", "r": "\r", "t": "\t", "'": "'"}


class _Refused(Exception):
    pass


class _Parser:
    def __init__(self, text: str):
        self.s = text
        self.i = 0

    def ws(self):
        while self.i < len(self.s) and self.s[self.i] in WS:
            self.i += 1

    def peek(self):
        return self.s[self.i] if self.i < len(self.s) else ""

    def string(self):
        quote = self.s[self.i]
        self.i += 1
        out = []
        while True:
            if self.i >= len(self.s):
                raise _Refused("truncated string")
            c = self.s[self.i]
            if c == quote:
                self.i += 1
                return "".join(out)
            if c == "\\":
                nxt = self.s[self.i + 1:self.i + 2]
                if nxt == "u":
                    code = self.s[self.i + 2:self.i + 6]
                    if len(code) < 4 or not all(h in "0123456789abcdefABCDEF" for h in code):
                        raise _Refused("bad escape")
                    out.append(chr(int(code, 16)))
                    self.i += 6
                    continue
                if nxt == "'" and quote != "'":
                    raise _Refused("bad escape")
                if nxt not in ESCAPES:
                    raise _Refused("bad escape")
                out.append(ESCAPES[nxt])
                self.i += 2
                continue
            if ord(c) < 0x20:
                raise _Refused("control character")
            out.append(c)
            self.i += 1

    def key(self):
        c = self.peek()
        if c in ("'", '"'):
            return self.string()
        m = BARE_KEY.match(self.s, self.i)
        if not m:
            raise _Refused("bad key")
        self.i = m.end()
        return m.group(0)

    def value(self):
        self.ws()
        c = self.peek()
        if c == "{":
            return self.obj()
        if c == "[":
            return self.arr()
        if c in ("'", '"'):
            return self.string()
        for word, val in (("true", True), ("false", False), ("null", None)):
            if self.s.startswith(word, self.i):
                self.i += len(word)
                return val
        m = NUMBER.match(self.s, self.i)
        if m and m.end() > self.i:
            self.i = m.end()
            return float(m.group(0))
        raise _Refused("bad value")

    def obj(self):
        self.i += 1
        seen = set()
        self.ws()
        if self.peek() == "}":
            self.i += 1
            return {}
        while True:
            self.ws()
            if self.peek() == "}" and seen:
                self.i += 1
                return seen
            k = self.key()
            if k in seen:
                raise _Refused("repeated key")
            seen.add(k)
            self.ws()
            if self.peek() != ":":
                raise _Refused("missing colon")
            self.i += 1
            self.value()
            self.ws()
            c = self.peek()
            if c == ",":
                self.i += 1
                continue
            if c == "}":
                self.i += 1
                return seen
            raise _Refused("bad object")

    def arr(self):
        self.i += 1
        self.ws()
        if self.peek() == "]":
            self.i += 1
            return []
        count = 0
        while True:
            self.ws()
            if self.peek() == "]" and count:
                self.i += 1
                return count
            self.value()
            count += 1
            self.ws()
            c = self.peek()
            if c == ",":
                self.i += 1
                continue
            if c == "]":
                self.i += 1
                return count
            raise _Refused("bad array")


def is_lenient_object(text: str | None) -> bool:
    if text is None:
        return False
    p = _Parser(text)
    p.ws()
    if p.peek() != "{":
        return False
    try:
        p.obj()
    except (_Refused, RecursionError, ValueError):
        return False
    return True


def _lenient(texts: pd.Series) -> pd.Series:
    return pd.Series([is_lenient_object(t) if t is not None else None for t in texts], dtype="object")


def lenient_object(text: Column) -> Column:
    return F.pandas_udf(_lenient, T.BooleanType())(text)
