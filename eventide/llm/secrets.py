"""Find secrets in texts: known shapes, and literals assigned to names that sound secret.

Known shapes are found by pattern. Beyond them, source code and configuration are read as
pairs of a name and a literal; names that refer to an earlier name stand for its literal, and a
literal is reported when a name it reaches scores as sensitive and it looks random enough.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

KINDS = ("assign", "access", "hex", "literal")
ASSIGN = re.compile(r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
HEX = re.compile(r"[0-9a-f]{32,}")
NAME = re.compile(r"[A-Za-z_$][\w$.-]*+")
#: Comparisons and scopes, which assign nothing, and what does.
OPERATOR = re.compile(r"(?P<other>[=!<>]=+>?|=~|::+)|:=|=>|[:=]")
#: A value without quotes, and what may stand between a type or a further name and the next equals sign.
BARE = re.compile(r"""[&*]*(?:'\w+[ \t]+)?(?:mut[ \t]+)?([^\s"'`,;(){}\[\]]+)""")
LINK = re.compile(r"""(?:\[[^=:;\n\[\]]*+\]|<[^=:;\n<>]*+>|[?!]|[ \t]*\|[ \t]*[\w.]++)*+(?:[ \t]+=(?![=>~])|=(?=[ \t]*["']))""")
#: Types that follow a name without a colon, as in Go and SQL.
PLAIN_TYPES = {"string", "byte", "text", "char", "nchar", "varchar", "nvarchar", "varchar2", "nvarchar2"}
#: Words of types, which name no literal.
TYPE_WORDS = PLAIN_TYPES | {"str", "bytes", "optional", "option", "final", "classvar", "any", "none", "null", "undefined", "static", "mut"}
OPENING = re.compile(r"""[ \t]*(?:\(\s*+(?=\w{0,2}["'`]))?""")
QUOTE = re.compile(r"""[A-Za-z@$]{0,2}(\\?)("{3}|'{3}|["'`])""")
REST = {quote: re.compile(rf"(?:[^{quote}\\\n]|\\.)*+{quote}") for quote in "\"'`"}
JOINED = re.compile(r"""[ \t]*+\+\s*+(?=\w{0,2}["'`])""")
FALLBACK = re.compile(r"""\(\s*+["'][\w.-]*+["']\s*+,\s*+(?=["'])""")
BLOCK = re.compile(r"[ \t]*[|>][+-]?\d?[ \t]*\n[ \t]+(\S+)[ \t]*(?=\n|\Z)")
ELEMENT = re.compile(r"<([A-Za-z_][\w.:-]*+)(?:\s[^<>]*+)?>\s*+([^<>\s]++)\s*+</")
INSERTED = re.compile(r"[$#]?\{\s*([A-Za-z_$][\w$.-]*+)\s*\}|\$([A-Za-z_]\w*+)")
QUOTES = ('"', "'", "`", "\\")
NAME_PART = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+")
#: How much a part of a name says that its value is secret.
SENSITIVE = {"password": 3, "passwd": 3, "pwd": 3, "pass": 3, "passphrase": 3, "secret": 3, "token": 3, "apikey": 3, "credential": 3,
             "credentials": 3, "bearer": 2, "auth": 2, "private": 2, "signing": 2, "encryption": 2, "access": 1, "api": 1,
             "key": 1, "salt": 1, "client": 0}


#: Names that end in one of these say how much or how long, not what.
MEASURES = {"count", "length", "len", "size", "limit", "total", "budget", "ttl", "timeout", "expiry", "expires"}


def name_score(name: str) -> int:
    parts = [part.lower() for part in NAME_PART.findall(name)]
    return 0 if parts and parts[-1] in MEASURES else sum(SENSITIVE.get(part, 0) for part in set(parts))


#: Literals that stand as a whole for another value: ${...}, {{...}}, <...>, %(...)s, $NAME, $name, $this->name
TEMPLATE = re.compile(r"\$\{.*\}|\{.*\}|<.*>|%\(.*\)s|\$[A-Z_][A-Z0-9_]*|\$[A-Za-z_]+|\$?\w+(?:->\w+)+")
#: Bare values that read as code: settings.token, other_name
REFERENCE = re.compile(r"[A-Za-z_$][A-Za-z_$]*(?:[._]+[A-Za-z_$]+)+[.?!:]*")


def looks_random(literal: str, score: int = 2, bare: bool = False) -> bool:
    """Eight characters or more without a space, and not a reference or a template.

    They are of at least two sorts, unless the name scores 3 or more; bare values that read as
    code, or that name a secret themselves, need two sorts under any name.
    """
    if len(literal) < 8 or re.search(r"\s", literal) or TEMPLATE.fullmatch(literal):
        return False
    sorts = sum(any(test(c) for c in literal) for test in (str.islower, str.isupper, str.isdigit))
    return sorts >= 2 or sorts == 1 and score >= 3 and not (bare and (REFERENCE.fullmatch(literal) or name_score(literal) >= 2))


class Assignments:
    """Names and the literals that they are assigned, read from left to right.

    Each step begins where the last one ended, and looks back no farther than that, so the time
    grows with the length of the text whatever it holds.
    """

    def __init__(self, text: str):
        self.text = text
        self.literals: dict[str, tuple[int, int]] = {}
        self.found: set[tuple[int, int]] = set()
        self.unclosed: dict[str, int] = {}  # up to where a quote is known to have no end

    def word_before(self, end: int, floor: int) -> tuple[str, int]:
        """The word that ends before a place, past blanks, quotes and brackets, and where it begins."""
        text = self.text
        while end > floor and text[end - 1] in " \t\"'`\\?!])":
            opening = {"]": "[", ")": "("}.get(text[end - 1])
            end = max(text.rfind(opening, floor, end), floor) if opening else end - 1
        start = end
        while start > floor and (text[start - 1].isalnum() or text[start - 1] in "_$.-"):
            start -= 1
        return text[start:end].lstrip(".-0123456789"), start

    def names_before(self, place: int, floor: int) -> list[str]:
        """What an operator assigns to: name, type name, name type, or const name type."""
        last, start = self.word_before(place, floor)
        before, start = self.word_before(start, floor)
        if before and (last.lower() in PLAIN_TYPES or before.lower() not in PLAIN_TYPES and self.word_before(start, floor)[0] in ("var", "const")):
            return [before]
        return [last] if last else []

    def quoted(self, place: int) -> tuple[int, int, int] | None:
        """Start and end of the text in quotes at a place, and where the quotes end."""
        opening = QUOTE.match(self.text, place)
        if not opening:
            return None
        mark = opening[1] + opening[2]
        if place < self.unclosed.get(mark, 0):
            return None
        start = opening.end()
        if len(mark) > 1:
            end = self.text.find(mark, start)
            after = end + len(mark)
        else:
            rest = REST[mark].match(self.text, start)
            end, after = (rest.end() - 1, rest.end()) if rest else (-1, -1)
        if end < 0:
            line = self.text.find("\n", start) if len(mark) == 1 else -1
            self.unclosed[mark] = line if line >= 0 else len(self.text)
            return None
        return start, end, after

    def value(self, place: int, names: list[str]) -> int:
        """Read the value after an operator, with further names on the way to it; returns where it ends."""
        text = self.text
        while True:
            block = BLOCK.match(text, place)
            if block:
                return self.assign(names, *block.span(1), block.end())
            place = OPENING.match(text, place).end()
            string = self.quoted(place)
            if string:
                start, end, after = string
                whole = [text[start:end]]
                more = JOINED.match(text, after)
                while more and (string := self.quoted(more.end())):
                    whole.append(text[string[0]:string[1]])
                    end, after = string[1:]
                    more = JOINED.match(text, after)
                return self.assign(names, start, end, after, whole="".join(whole))
            bare = BARE.match(text, place)
            if not bare:
                return place
            start, end = bare.span(1)
            typed = end - 1 if text[end - 1] == "=" and end - start > 1 else end  # name: type="literal"
            link = LINK.match(text, typed)
            if link and NAME.match(text, start):
                names += [n for n in NAME.findall(text, start, link.end()) if n.lower() not in TYPE_WORDS]
                place = link.end()
                continue
            fallback = FALLBACK.match(text, end)
            string = self.quoted(fallback.end()) if fallback else None
            return self.assign(names, *(string or (start, end, end)), bare=string is None)

    def assign(self, names: list[str], start: int, end: int, after: int, bare: bool = False, whole: str | None = None) -> int:
        """Note a literal under its names, and whether it is a secret. A known name stands for its own literal."""
        whole = self.text[start:end] if whole is None else whole
        inserted = None if bare else INSERTED.fullmatch(whole)
        known = self.literals.get(whole if bare else inserted[1] or inserted[2] if inserted else "")
        if known:
            start, end = known
            whole, bare = self.text[start:end], self.text[end:end + 1] not in QUOTES
        self.literals.update(dict.fromkeys(names, (start, end)))
        score = max(map(name_score, set(names)), default=0)
        if score >= 2 and looks_random(whole, score, bare):
            self.found.add((start, end))
        return after

    def read(self) -> list[tuple[int, int]]:
        floor = 0
        while operator := OPERATOR.search(self.text, floor):
            line = self.text.rfind("\n", floor, operator.start()) + 1
            names = [] if operator["other"] else self.names_before(operator.start(), max(line, floor))
            floor = self.value(operator.end(), names) if names else operator.end()
        for element in ELEMENT.finditer(self.text):
            self.assign([element[1]], *element.span(2), element.end())
        return sorted(self.found)


def assigned_literals(text: str) -> list[tuple[int, int]]:
    """Spans of the literals that reach a sensitive name, directly or through other names.

    A literal may be quoted in any way, joined from several, in brackets, a fallback of a call, an
    indented block or the content of an element.
    """
    return Assignments(text).read()


def secret_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, end, place of the kind in KINDS) of every secret, in order; characters, end exclusive."""
    assigns = ":" in text or "=" in text
    spans = [(*m.span(), 0) for m in ASSIGN.finditer(text) if len(m[1]) >= 8] if assigns else []
    spans += [(*m.span(), 1) for m in ACCESS.finditer(text)] + [(*m.span(), 2) for m in HEX.finditer(text)]
    if assigns or "</" in text:
        known = sorted(spans)
        # A known shape that ends inside a quoted literal leaves the rest of it, so the whole literal is reported too.
        spans += [(a, b, 3) for a, b in assigned_literals(text)
                  if not any(s < b and a < e and (b <= e or text[b:b + 1] not in QUOTES) for s, e, _ in known)]
    return sorted(spans, key=lambda s: (s[0], s[2]))


def find_secrets(docs: DataFrame) -> DataFrame:
    """One row per document row: doc_id and secrets, an array of (kind, start, end) in order.

    Whole texts are read; a null text has no secrets; repeated rows come out alike; other
    columns are ignored.
    """
    found = "array<struct<kind:string,start:bigint,end:bigint>>"

    def scanned(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            spans = [[{"kind": KINDS[k], "start": a, "end": b} for a, b, k in secret_spans(t)] if isinstance(t, str) else []
                     for t in batch["text"]]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "secrets": spans})

    return docs.select("doc_id", "text").mapInPandas(
        scanned, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, secrets {found}")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets per document: counts by shape, a digest of the known shapes and all spans as text."""
    found = find_secrets(spark.read.parquet(f"{data_dir}/documents.parquet"))

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind):
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")

    return found.select("doc_id", *[count(k) for k in KINDS[:3]], F.sha2(listed(F.filter("secrets", lambda s: s["kind"] != "literal")), 256).alias("base_sha256"),
                        listed(F.col("secrets")).alias("spans"))
