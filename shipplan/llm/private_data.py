"""Personal data in documents, found by weak supervision.

Patterns give candidate spans. Labelers look at each candidate, its shape, known words and
number ranges, and the text around it, and vote for or against it or abstain. Nobody has to
mark examples: expectation-maximisation estimates from the agreement of the votes how
reliable each labeler is and how likely each candidate is private. A logistic classifier
trained on these estimates decides in the end, also from what the labelers don't look at.

Both models are fitted on how often each combination of votes and features occurs in the
whole corpus, a table whose size is bounded by the number of combinations.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shipplan.llm.tables import written

#: Kinds that always count, and those the classifier decides on.
BASE_KINDS = ["email", "ip", "card", "phone"]
KINDS = [*BASE_KINDS, "secret", "local_phone", "id_number", "spelled_email"]

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
# Every base span holds one of these; the further kinds need neither.
_ANY = re.compile(r"[0-9@]")
_MORE = {
    "secret": re.compile(
        r"(?i)(?<![a-z])(?:password|passwd|pwd|token|secret|api[_-]?key|access[_-]?key)\"?\s{0,3}[=:]\s{0,3}[\"']?(?P<span>[^\s\"']{8,})"
        r"|(?<![a-z0-9])(?P<key>(?-i:AKIA|ASIA|ghp_|sk-)[A-Za-z0-9_-]{12,})"),
    "local_phone": re.compile(r"(?<![+0-9.(-])(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![0-9-])"),
    "id_number": re.compile(r"(?<![0-9A-Za-z-])(?:[0-9]{3}-[0-9]{2}-[0-9]{4}|[A-Z]{2}[0-9]{2}[A-Z0-9]{11,30})(?![0-9A-Za-z-])"),
    "spelled_email": re.compile(
        r"(?i)(?<![a-z0-9._-])[a-z0-9._-]++ ?[\[({]at[\])}] ?[a-z0-9-]++(?:(?: ?[\[({]dot[\])}] ?|\.)[a-z0-9-]++)++"),
}

# Words that stand before personal data, and words that stand before other numbers.
_FOR = re.compile(r"(?i)\b(?:e-?mail|mail|contact|write to|call|phone|tel|mobile|fax|card|visa|credit|account|iban|ssn|social security|login|password|token|secret|key|server|host|from ip|address)\b")
_AGAINST = re.compile(r"(?i)\b(?:version|release|section|figure|table|isbn|issn|page|pages|chapter|total|order|invoice|example|v)\b")
# Top-level domains in wide use.
_DOMAINS = frozenset("com org net edu gov mil int io co info biz me app dev ai de fr es it nl uk eu us ca au jp cn in br ru ch at be se no pl".split())
# Values that stand for none.
_PLACEHOLDER = re.compile(r"(?i)^(?:x+|\*+|<.*>|\$\{.*|your.*|example.*|changeme.*|none|null|true|false)$")


def _luhn(digits: str) -> bool:
    total = sum(map(int, digits[-1::-2])) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def base_spans(text: str) -> list[tuple[int, int, int]]:
    """``(kind, start, end)`` of e-mail and IP addresses, card and phone numbers, by kind and start.

    Matches are leftmost and don't overlap within a kind. One that fails its test (parts
    of an IP address up to 255; 16 to 19 digits with a valid check digit for cards; 8 to 15
    digits for phones) is dropped as a whole.
    """
    out, free, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in _LOCAL:
            start -= 1
        if start < at and (domain := _DOMAIN.match(text, at)):
            free = domain.end()
            out.append((0, start, free))
        at = text.find("@", max(at + 1, free))
    for m in _IP.finditer(text):
        if all(len(p := part.lstrip("0")) < 3 or len(p) == 3 and p <= "255" for part in m[0].split(".")):
            out.append((1, *m.span()))
    for m in _CARD.finditer(text):
        if 16 <= len(m[0]) <= 37 and 16 <= len(digits := re.sub("[ -]", "", m[0])) <= 19 and _luhn(digits):
            out.append((2, *m.span()))
    for m in _PHONE.finditer(text):
        if 8 <= len(re.sub("[^0-9]", "", m[0])) <= 15:
            out.append((3, *m.span()))
    return out


def _by_shape(kind: str, span: str) -> int:
    """The pattern labeler: strict forms speak for, known counterfeits against a candidate."""
    digits = re.sub("[^0-9]", "", span)
    if kind == "secret":
        return 1 if digits and re.search("[A-Za-z]", span) and len(set(span)) >= 8 else -1
    if kind == "id_number" and span[0].isalpha():
        return 1 if int("".join(str(int(c, 36)) for c in span[4:] + span[:4])) % 97 == 1 else -1
    if kind == "id_number":
        return -1 if span[:3] in ("000", "666") or span[0] == "9" or span[4:6] == "00" else 1
    if kind == "ip":
        return -1 if re.search(r"(?:^|\.)0[0-9]", span) else 1
    return -1 if digits and len(set(digits)) == 1 else 1


def _by_list(kind: str, span: str) -> int:
    """The gazetteer labeler: top-level domains, card issuers, private networks, key prefixes, area codes."""
    if kind in ("email", "spelled_email"):
        return 1 if re.split(r"[^a-z]+", span.lower().rstrip(")]"))[-1] in _DOMAINS else 0
    if kind == "card":
        return 1 if span[0] in "23456" else -1
    if kind == "ip":
        return -1 if span.startswith(("0.", "127.", "255.")) else 0
    if kind == "secret":
        return 1 if span.startswith(("AKIA", "ASIA", "ghp_", "sk-")) else 0
    if kind == "local_phone":
        return -1 if span.lstrip("(")[0] in "01" else 1
    return 0


def _by_context(text: str, start: int) -> int:
    """The context labeler: telling words in the forty characters before a candidate."""
    before = text[max(0, start - 40) : start]
    return bool(_FOR.search(before)) - bool(_AGAINST.search(before))


def _by_edges(text: str, start: int, end: int) -> int:
    """The boundary labeler: a candidate glued to letters or digits is a part of something else."""
    glued = start and text[start - 1].isalnum() or end < len(text) and text[end].isalnum()
    return -1 if glued else 1


LABELERS = 4


def _candidate(text: str, kind: int, start: int, end: int) -> tuple[int, int, int, int]:
    """The span with a number for its kind, votes and remaining features."""
    span, name = text[start:end], KINDS[kind]
    case = kind
    for vote in (_by_shape(name, span), _by_list(name, span), _by_context(text, start), _by_edges(text, start, end)):
        case = case * 3 + vote + 1
    return kind, start, end, (case * 4 + min(3, len(span) // 12)) * 2 + (sum(map(str.isdigit, span)) * 2 > len(span))


def candidates(text: str) -> list[tuple[int, int, int, int]]:
    """All candidate spans; those of the further kinds only where no base span is, and no placeholder."""
    base = base_spans(text) if _ANY.search(text) else []
    out = [_candidate(text, *span) for span in base]
    taken = sorted((start, end) for _, start, end in base)
    for name, pattern in _MORE.items():
        for m in pattern.finditer(text):
            start, end = m.span(next((g for g in ("span", "key") if g in pattern.groupindex and m[g]), 0))
            i = int(np.searchsorted([t[0] for t in taken], end)) if taken else 0
            if not (i and taken[i - 1][1] > start) and not _PLACEHOLDER.match(text[start:end]):
                out.append(_candidate(text, KINDS.index(name), start, end))
    return out


def _cases(cases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Votes (-1, 0, 1) by labeler, and one-hot features, of case numbers."""
    digits, rest = cases % 2, cases // 2
    size, rest = rest % 4, rest // 4
    votes = np.stack([rest // 3**i % 3 - 1 for i in range(LABELERS - 1, -1, -1)], 1)
    kind = rest // 3**LABELERS
    columns = [kind == k for k in range(len(KINDS))] + [size == s for s in range(4)] + [digits == 1]
    columns += [votes[:, i] == v for i in range(LABELERS) for v in (-1, 1)]
    return votes, np.stack(columns, 1).astype(float)


def estimate(votes: np.ndarray, counts: np.ndarray, rounds: int = 50) -> np.ndarray:
    """How likely each combination of votes is private, by expectation-maximisation.

    Starts from the majority of votes. A labeler's reliability is how often it votes
    each way on private and on other candidates; two pretended examples of fair
    reliability keep it off 0 and 1 in small corpora.
    """
    p = 1 / (1 + np.exp(-1.5 * votes.sum(1)))
    for _ in range(rounds):
        yes, no = counts * p, counts * (1 - p)
        odds = np.full(len(p), np.log((yes.sum() + 1) / (no.sum() + 1)))
        for i in range(votes.shape[1]):
            for v in (-1, 1):
                cast = votes[:, i] == v
                for_yes = (yes[cast].sum() + (1.4 if v > 0 else 0.6)) / (yes[votes[:, i] != 0].sum() + 2)
                for_no = (no[cast].sum() + (0.6 if v > 0 else 1.4)) / (no[votes[:, i] != 0].sum() + 2)
                odds[cast] += np.log(for_yes / for_no)
        p = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
    return p


def train_classifier(features: np.ndarray, p: np.ndarray, counts: np.ndarray, steps: int = 500) -> np.ndarray:
    """Weights of a logistic regression on the estimates, each case weighing the root of its count."""
    weight = np.sqrt(counts) / np.sqrt(counts).sum() if len(counts) else counts
    w = np.zeros(features.shape[1])
    for _ in range(steps):
        error = 1 / (1 + np.exp(-features @ w)) - p
        w -= 2.0 * (features.T @ (weight * error) + 1e-4 * w)
    return w


def _find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kind = pa.list_(pa.struct([("kind", pa.int32()), ("start", pa.int32()), ("end", pa.int32()), ("case", pa.int32())]))
    for batch in batches:
        found = [
            [dict(zip(("kind", "start", "end", "case"), c)) for c in candidates(text.as_py() or "")] for text in batch["text"]
        ]
        yield pa.record_batch([batch["doc_id"], pa.array(found, kind)], names=["doc_id", "found"])


def find_private_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, spans`` for every document; null texts count as empty.

    ``spans`` lists ``(kind, start, end, score)`` by kind in the order of ``KINDS``, then by
    start, in code points with the end exclusive. Spans of the base kinds are always there,
    others where the classifier gives them a ``score`` of at least one half. Without any
    candidate in the corpus all lists are empty.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    found = written(
        texts.mapInArrow(_find, "doc_id long, found array<struct<kind:int,start:int,end:int,case:int>>"), "private-data"
    )
    cases = found.select(F.explode("found.case").alias("case")).groupBy("case").count().toArrow().sort_by("case")
    if not len(cases):
        return found.select("doc_id", F.array().cast("array<struct<kind:string,start:int,end:int,score:double>>").alias("spans"))
    numbers, counts = cases["case"].to_numpy(), cases["count"].to_numpy()
    votes, features = _cases(numbers)
    weights = train_classifier(features, estimate(votes, counts), counts)
    scores = 1 / (1 + np.exp(-features @ weights))
    score_of = F.create_map(*[F.lit(v) for pair in zip(numbers.tolist(), scores.tolist()) for v in pair])
    names = F.array(*map(F.lit, KINDS))
    scored = F.transform(
        F.array_sort("found"),
        lambda s: F.struct(
            F.element_at(names, s["kind"] + 1).alias("kind"), s["start"].alias("start"), s["end"].alias("end"),
            F.element_at(score_of, s["case"]).alias("score"),
        ),
    )
    return found.select("doc_id", F.filter(scored, lambda s: s["kind"].isin(BASE_KINDS) | (s["score"] >= 0.5)).alias("spans"))


def private_data_summary(found: DataFrame) -> DataFrame:
    """Counts and digests of the spans of every document, for comparing runs without keeping texts."""
    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    return found.select(
        "doc_id",
        *[F.size(F.filter("spans", _is(k))).cast("long").alias(f"n_{k}") for k in BASE_KINDS],
        F.sha2(listed(F.filter("spans", lambda s: s["kind"].isin(BASE_KINDS))), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
        F.size("spans").cast("long").alias("n_spans"),
    )


def _is(kind: str):
    return lambda span: span["kind"] == kind
