"""Secret scans: find credentials in whole texts, and link parts that are only telling together.

Strong finds stand alone: assignments to a password-like name, access key identifiers, long hex
strings. Weak candidates (account names, 40-character keys, endpoint addresses) are common in
harmless text. An interval join links the parts of a scope, which is one document: a weak candidate is
reported only when complementary parts lie within REACH characters of it; an endpoint needs both an
identifier and a secret, unless it holds a password itself. An access key identifier and
a 40-character key are specific enough to belong together wherever they stand in the scope. The parts of
a scope are sorted by position and joined where the text is read, so nothing is shuffled.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

REACH = 300
STRONG = ("assign", "access", "hex")
KINDS = (*STRONG, "account", "key", "endpoint")
_ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A
)
_PATTERNS = {
    "access": re.compile(r"AKIA[A-Z0-9]{16,}"),
    "hex": re.compile(r"(?<![0-9a-f])[0-9a-f]{24,}"),
    "account": re.compile(r"""(?<![A-Za-z0-9_])(?:user|username|login|account|client_id)["']?\x20*[:=]\x20*["']?[A-Za-z0-9_.@-]{3,}"""),
    "key": re.compile(r"(?<![A-Za-z0-9+/])(?=[A-Za-z+/]*[0-9])[A-Za-z0-9+/]{40}(?![A-Za-z0-9+/=])"),
    "endpoint": re.compile(r"""(?:https?|postgres|mysql|mongodb|redis|amqp|s3)://[^\s"'<>]+"""),
}
_PASSWORD_IN_ADDRESS = re.compile(r"[a-z0-9]+://[^/\s:@]*:[^/\s@]+@")
_PLAIN_WORD = re.compile(r"[A-Za-z][a-z]{,14}[.-]*")
_ROLES = {"access": "identifier", "account": "identifier", "endpoint": "endpoint", "assign": "secret", "hex": "secret", "key": "secret"}
_COMPLEMENTS = {"account": [("secret",)], "key": [("identifier",), ("endpoint",)], "endpoint": [("identifier", "secret")]}
_SPECIFIC = {"key": "access"}

SPANS = T.ArrayType(
    T.StructType([T.StructField("kind", T.StringType()), T.StructField("start", T.LongType()), T.StructField("end", T.LongType())])
)


def _linked(weak: list[tuple[str, int, int]], found: list[tuple[str, int, int]]) -> Iterator[tuple[str, int, int]]:
    """Interval join: the weak spans with a complementary part within REACH characters, or anywhere if specific."""
    kinds = {kind for kind, *_ in found}
    starts: dict[str, list[int]] = {"identifier": [], "endpoint": [], "secret": []}
    ends: dict[str, list[int]] = {role: [] for role in starts}
    for kind, start, end in found:
        starts[_ROLES[kind]].append(start)
        ends[_ROLES[kind]].append(end)
    for part in (*starts.values(), *ends.values()):
        part.sort()
    for span in weak:
        kind, start, end = span
        if _SPECIFIC.get(kind) in kinds:
            yield span
            continue
        near = {  # parts that begin before the reach ends, less those that end before it begins
            role for role in starts if bisect_right(starts[role], end + REACH) > bisect_left(ends[role], start - REACH)
        }
        if any(near.issuperset(roles) for roles in _COMPLEMENTS[kind]):
            yield span


def secret_spans(text: str) -> list[tuple[str, int, int]]:
    """All reported spans of a text, in code points, by start and then by kind."""
    strong = [("assign", *m.span()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 6]
    strong += [(kind, *m.span()) for kind in STRONG[1:] for m in _PATTERNS[kind].finditer(text)]
    weak = [(kind, *m.span()) for kind in KINDS[3:] for m in _PATTERNS[kind].finditer(text)]
    if weak:
        telling = {s for s in weak if s[0] == "endpoint" and _PASSWORD_IN_ADDRESS.match(text, s[1], s[2])}
        strong += [*telling, *_linked([s for s in weak if s not in telling], strong + weak)]
    return sorted(strong, key=lambda s: (s[1], KINDS.index(s[0]), s[2]))


def redacted(text: str, spans: list[tuple[str, int, int]]) -> str:
    """The text with a mark in place of each span. Assignments of a plain word, as in "password: required", stay."""
    out, at = [], 0
    for kind, start, end in spans:
        if kind == "assign" and _PLAIN_WORD.fullmatch(_ASSIGN.match(text, start)[2]):
            continue
        if start >= at:
            out += [text[at:start], "[SECRET]"]
        at = max(at, end)
    return "".join([*out, text[at:]])


def _scan(docs: DataFrame, text: str, keep: list[str], name: str, kind: T.DataType, make) -> DataFrame:
    def scanned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = pa.array([make(t.as_py()) for t in batch.column("text")], batch_type)
            yield pa.RecordBatch.from_arrays([batch.column("row"), made], ["row", "made"])

    batch_type = pa.string() if isinstance(kind, T.StringType) else pa.list_(pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()}))
    read = docs.select(F.struct(*(docs[f"`{c}`"] for c in keep), F.lit(0).alias("_")).alias("row"), docs[f"`{text}`"].alias("text"))
    out = read.mapInArrow(scanned, T.StructType([read.schema["row"], T.StructField("made", kind)]))
    return out.select(*(F.col("row")[c].alias(c) for c in keep), F.col("made").alias(name))


def find_secrets(docs: DataFrame, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Add ``secrets array<struct<kind,start,end>>``: the spans found in each whole text.

    ``keep`` names the columns to carry along, by default all; a column ``secrets`` that is there
    already is replaced. A null or empty text has no spans; repeated rows are scanned like others.
    """
    keep = [c for c in (docs.columns if keep is None else keep) if c != "secrets"]
    as_rows = lambda spans: [{"kind": k, "start": a, "end": b} for k, a, b in spans]
    return _scan(docs, text, keep, "secrets", SPANS, lambda t: as_rows(secret_spans(t or "")))


def redact_secrets(docs: DataFrame, text: str = "text") -> DataFrame:
    """The same rows and columns, with each reported span of ``text`` replaced by ``[SECRET]``."""
    rest = [c for c in docs.columns if c != text]
    clean = _scan(docs, text, rest, text, T.StringType(), lambda t: None if t is None else redacted(t, secret_spans(t)))
    return clean.select(*(f"`{c}`" for c in docs.columns))


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document of ``documents``, its strong finds by kind, their digest, and all spans."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    found = find_secrets(docs, keep=["doc_id"])
    of = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")
    return found.select(
        "doc_id",
        *(of(kind).alias(f"n_{kind}") for kind in STRONG),
        F.sha2(_listed(F.filter("secrets", lambda s: s["kind"].isin(*STRONG))), 256).alias("base_sha256"),
        _listed(F.col("secrets")).alias("spans"),
    )
