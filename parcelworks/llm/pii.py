"""Personal data in texts: patterns propose spans, checksums confirm them, context scores them.

E-mail and IP addresses, payment cards and international phone numbers count wherever
they stand.  Bank accounts must also pass their checksum.  Phone numbers without a
country code, identity numbers and secrets look like much else, so a word such as
"phone" or "password" must stand near them.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelworks.llm.textbatch import text_slices

#: Kinds in the order in which spans that begin together are listed.
BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "iban", "local_phone", "identity", "secret")
#: Score from which a span counts, what a context word adds, and how many characters before a span it may stand.
LEAST_SCORE, CONTEXT_SCORE, CONTEXT_CHARS = 0.5, 0.4, 40

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_DIGITS = re.compile(r"[0-9]+")
_IP = re.compile(r"[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")


class Pattern(NamedTuple):
    kind: str
    pattern: re.Pattern
    score: float
    context: re.Pattern | None = None


def luhn(digits: str) -> bool:
    """Whether the last digit is the check digit of a payment card number."""
    total = sum(map(int, digits[-1::-2])) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def mod97(account: str) -> bool:
    """Whether an international bank account number's check digits are right."""
    account = account.replace(" ", "").upper()
    return 15 <= len(account) <= 34 and int("".join(str(int(c, 36)) for c in account[4:] + account[:4])) % 97 == 1


def account_end(text: str, start: int, end: int) -> int | None:
    """Where the account number in ``text[start:end]`` ends: at the last word end at which its check digits are right."""
    while end > start:
        end = start + len(text[start:end].rstrip(" "))
        if mod97(text[start:end]):
            return end
        end = text.rfind(" ", start, end)
    return None


#: Each is tried where a word with digits begins.
PROPOSED = (
    Pattern("iban", re.compile(r"[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b"), 0.6),
    Pattern("local_phone", re.compile(r"\(?[0-9]{3}\)?[ .-][0-9]{3}[ .-][0-9]{4}(?![0-9])"), 0.3,
            re.compile(r"phone|mobile|call|tel\b|fax", re.I)),
    Pattern("identity", re.compile(r"[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])"), 0.3,
            re.compile(r"\bssn\b|social security|identity", re.I)),
    Pattern("secret", re.compile(r"AKIA[0-9A-Z]{16}\b"), 0.9),
    Pattern("secret", re.compile(r"[0-9A-Za-z_-]{12,}(?![0-9A-Za-z])"), 0.2,
            re.compile(r"password|passwd|secret|token|api.?key", re.I)),
)


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Addresses, left to right: the longest name before an @ and the longest domain after it."""
    done, at = 0, text.find("@")
    while at >= 0:
        domain, start = _DOMAIN.match(text, at + 1), at
        if domain:
            while start > done and text[start - 1] in _LOCAL:
                start -= 1
            if start < at:
                done = domain.end()
                yield start, done
        at = text.find("@", max(at + 1, done))


def find_spans(text: str) -> list[tuple[str, int, int, float]]:
    """Kind, start, end and score of each span, by start and then in the order of KINDS."""
    found = [("email", a, b, 1.0) for a, b in emails(text)] if "@" in text else []
    numbers = [match.start() for match in _DIGITS.finditer(text)]
    if not numbers:
        return found
    done = 0
    for start in numbers:  # a match can only begin where a run of digits does
        if start >= done and (match := _IP.match(text, start)):
            done = match.end()
            if all(len(part) <= 3 and int(part or 0) <= 255 for part in (p.lstrip("0") for p in match[0].split("."))):
                found.append(("ip", start, done, 1.0))
    for match in _CARD.finditer(text):
        if match.end() - match.start() >= 14:
            digits = match[0].replace(" ", "").replace("-", "")
            if 14 <= len(digits) <= 19 and luhn(digits):
                found.append(("card", *match.span(), 1.0))
    for match in _PHONE.finditer(text):
        if 10 <= sum(map(str.isdigit, match[0])) <= 15:
            found.append(("phone", *match.span(), 1.0))
    found += _scored_spans(text, numbers, sorted((a, b) for _, a, b, _ in found))
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0]), s[2]))


def _scored_spans(text: str, numbers: list[int], taken: list[tuple[int, int]]) -> Iterator[tuple[str, int, int, float]]:
    """Spans of the proposed patterns that their score and checksum confirm, clear of ``taken``."""
    done, tried, taken = 0, -1, iter([*taken, (len(text), len(text))])
    low, high = next(taken)
    for start in numbers:
        while high <= start and low < len(text):
            done = max(done, high)
            low, high = next(taken)
        if start < done or low <= start < high:
            continue
        number = start
        while start > done and start != tried and (text[start - 1] == "(" or text[start - 1] in _LOCAL and text[start - 1] not in ".%+"):
            start -= 1
        same, tried = start == tried, number
        if same:  # the word was tried at an earlier number in it
            continue
        for kind, pattern, score, context in PROPOSED:
            match = pattern.match(text, start)
            end = match and (account_end(text, start, min(match.end(), low)) if kind == "iban" else match.end())
            if end and end <= low:
                if context and context.search(text, max(0, start - CONTEXT_CHARS), start):
                    score += CONTEXT_SCORE
                if score >= LEAST_SCORE:
                    done = end
                    yield kind, start, done, score
                    break


def _redacted(text: str, spans: list[tuple[str, int, int, float]]) -> str:
    parts, done = [], 0
    for kind, start, end, _ in spans:
        if start >= done:
            parts += [text[done:start], f"[{kind.upper()}]"]
        done = max(done, end)
    return "".join(parts) + text[done:]


def find_personal_data(docs: DataFrame, redact: bool = False) -> DataFrame:
    """Spans of personal data in each text of ``docs`` (doc_id, text), in code points.

    With ``redact`` the text comes back too, each span replaced by its kind in brackets.
    Null texts have no spans and stay null; repeated rows are each searched.
    """
    def spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("score", pa.float64())]))
        for batch in batches:
            for part in text_slices(batch["text"]):
                ids, column = (batch[c][part.first:part.last] for c in ("doc_id", "text"))
                texts = column.to_pylist()
                found = [find_spans(text or "") for text in texts]
                rows = [[dict(zip(("kind", "start", "end", "score"), s)) for s in own] for own in found]
                columns = {"doc_id": ids, "spans": pa.array(rows, kind)}
                if redact:
                    columns["text"] = pa.array([t and _redacted(t, own) for t, own in zip(texts, found)], pa.string())
                yield pa.record_batch(list(columns.values()), names=list(columns))

    return docs.select("doc_id", "text").mapInArrow(
        spans, "doc_id long, spans array<struct<kind:string,start:long,end:long,score:double>>" + ", text string" * redact)


def redact_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with personal data replaced in ``text`` and ``n_chars`` counted anew; other columns stay."""
    def replaced(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t and _redacted(t, find_spans(t)) for t in batch["text"].to_pylist()]
            yield batch.set_column(batch.schema.get_field_index("text"), "text", pa.array(texts, pa.string()))

    return docs.mapInArrow(replaced, docs.schema).withColumn("n_chars", F.length("text").cast("long"))


def _listed(spans: Column) -> Column:
    return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])))


def _count(kind: str) -> Column:
    return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: how many spans of each base kind, a digest of these, and all spans listed."""
    found = find_personal_data(spark.read.parquet(f"{data_dir}/documents.parquet"))
    base = F.filter("spans", lambda s: s["kind"].isin(*BASE_KINDS))
    counts = [_count(kind).alias(f"n_{kind}") for kind in BASE_KINDS]
    return found.select("doc_id", *counts, F.sha2(_listed(base), 256).alias("base_sha256"), _listed(F.col("spans")).alias("spans"))
