"""Personal data in texts: fixed patterns, and further spans by weak supervision.

Four kinds (email, ip, card, phone) are defined by patterns and always found.
Two more have no sharp definition: `secret` (credentials) and `contact`
(spelled-out mail addresses and national phone numbers).  For them three
labelers vote on each candidate: its form, a word list, and its context.  Equal
votes and features are counted over the whole corpus; expectation-maximisation
estimates from the counts how reliable each labeler is, and its result trains
the span classifier that decides.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Collection, Iterable, Iterator, Sequence
from hashlib import sha256
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pushyield.llm.batches import with_results

KINDS = ("email", "ip", "card", "phone", "secret", "contact")
Span = tuple[int, int, int]  # number of the kind, start, end (exclusive) in code points

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)+")
# a digit run can only match from its start, so later starts need no try
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_SECRET = re.compile(r"[=:]\x20?([\"']?)(?=[^\s\"'=:])([A-Za-z0-9+/_-]*+)")
_NAME = re.compile(r"(\w*)[\"']?\s?$")
# what can follow the name of a credential; a full stop or colon at the end belongs to the sentence
_NAMED_VALUE = re.compile(r"[^\s\"'<>,;&(){}\[\]|]*[^\s\"'<>,;&(){}\[\]|.:]")
#: Characters from which on a value can be a secret whatever its name.
UNNAMED_SECRET = 16
# North American groups; a trunk zero with five equal pairs, or with an area code and a longer number; a spelled-out address
_CONTACT = re.compile(r"(?<![0-9+(.-])\(?[0-9]{3}\)?[\x20.-][0-9]{3}[\x20.-][0-9]{4}(?![0-9.-])|(?P<trunk>(?<![0-9+(.-])(?:0[1-9](?P<gap>[\x20.-])[0-9]{2}(?:(?P=gap)[0-9]{2}){3}|\(?0[1-9][0-9]{1,4}\)?\x20?[\x20/-]\x20?[0-9]{5,9})(?![0-9.-]))|(?<=[A-Za-z0-9])\x20?[(\[]at[)\]]\x20?[A-Za-z0-9-]{1,63}(?:\x20?(?:\.|[(\[]dot[)\]])\x20?[A-Za-z0-9-]{1,63})+")
#: Names of credentials, and endings of mail domains.
SECRET_NAMES = frozenset(["token", "secret", "password", "passwd", "pwd", "key", "apikey", "api_key", "auth", "credential"])
DOMAIN_ENDINGS = frozenset(["com", "org", "net", "edu", "gov", "info", "io", "de", "fr", "es", "uk"])
#: Words that announce a contact or a credential.
CUES = re.compile(r"(?i)\b(?:call|phone|tel|mobile|contact|mail|reach|login|account|anruf|telefon|appel|contacter|llamar|correo)\b")


def _luhn(digits: str) -> bool:
    numbers = [int(d) for d in reversed(digits)]
    return (sum(numbers[::2]) + sum(sum(divmod(2 * n, 10)) for n in numbers[1::2])) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Leftmost matches, found from each @ outwards so that long words cost no more than short ones."""
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        if start < at and (domain := _DOMAIN.match(text, at + 1)):
            done = domain.end()
            yield start, done
        at = text.find("@", max(done, at + 1))


def pattern_spans(text: str) -> list[Span]:
    """Emails, IP addresses, card numbers and phone numbers, by kind and position."""
    found = [(0, *span) for span in _emails(text)]
    found += [(1, *m.span()) for m in _IP.finditer(text) if all(int(part[-4:]) <= 255 and not part[:-4].strip("0") for part in m[0].split("."))]
    for match in _CARD.finditer(text):
        if match.end() - match.start() >= 16 and 16 <= len(digits := match[0].replace(" ", "").replace("-", "")) <= 19 and _luhn(digits):
            found.append((2, *match.span()))
    found += [(3, *m.span()) for m in _PHONE.finditer(text) if 8 <= sum(c.isdigit() for c in m[0]) <= 15]
    return found


def candidates(text: str, taken: Sequence[Span]) -> list[tuple[Span, tuple[int, ...]]]:
    """Possible secrets and contacts that overlap no taken span, each with three votes and three features.

    Votes are 1 (personal), -1 (not) or 0 (no opinion).
    """
    found, done = [], 0
    for match in _SECRET.finditer(text) if "=" in text or ":" in text else ():
        (start, end), name = match.span(2), _NAME.search(text[max(0, match.start() - 24):match.start()])[1].lower()
        named = name.rpartition("_")[2] in SECRET_NAMES or name in SECRET_NAMES
        if end - start < UNNAMED_SECRET:
            value = _NAMED_VALUE.match(text, start) if named else None
            end = value.end() if value else start
        if start < done or start == end:
            continue
        done, value = end, text[start:end]
        mixed = any(map(str.isdigit, value)) and any(map(str.isalpha, value)) and "://" not in value
        found.append(((4, start, end), (1 if mixed else -1, 1 if named else -1, 1 if match[1] else _cue(text, match.start()))))
    for match in _CONTACT.finditer(text):
        start, spelled = match.start(), "at" in match[0]
        while spelled and start and text[start - 1] in _LOCAL:
            start -= 1
        ending = re.split(r"[^a-z]+", match[0].lower())[-1]
        listed = (1 if ending in DOMAIN_ENDINGS else -1) if spelled else (1 if match["trunk"] or match[0].lstrip("(")[0] not in "01" else -1)
        found.append(((5, start, match.end()), (1 if spelled or match["gap"] or "(" in match[0] or match[0].count("-") == 2 else 0, listed, _cue(text, start))))
    # of the taken spans that start before a candidate ends, the one that reaches furthest tells whether any overlaps
    taken = sorted((start, end) for _, start, end in taken)
    starts, reach = [start for start, _ in taken], [0, *accumulate((end for _, end in taken), max)]
    return [(span, (*votes, span[0], min((span[2] - span[1]) // 16, 3), min(4 * sum(map(str.isdigit, text[span[1]:span[2]])) // (span[2] - span[1]), 3)))
            for span, votes in found if reach[bisect_left(starts, span[2])] <= span[1]]


def _cue(text: str, start: int) -> int:
    return int(bool(CUES.search(text[max(0, start - 40):start])))


def reliabilities(votes: np.ndarray, counts: np.ndarray, rounds: int = 50) -> np.ndarray:
    """Chance that each vote pattern marks personal data, by expectation-maximisation over the labelers' error rates.

    Starts from the majority; weak priors say that labelers are mostly right.
    """
    chance = np.clip(0.5 + votes.sum(axis=1) / (2 * votes.shape[1] + 1), 0.05, 0.95)
    for _ in range(rounds):
        odds = np.log((counts @ chance + 1) / (counts @ (1 - chance) + 1))
        total = np.full(len(votes), odds)
        for vote in votes.T:
            for value, prior in ((1, (4.0, 1.0)), (0, (1.0, 1.0)), (-1, (1.0, 4.0))):
                same = vote == value
                yes = (counts[same] @ chance[same] + prior[0]) / (counts @ chance + 6)
                no = (counts[same] @ (1 - chance[same]) + prior[1]) / (counts @ (1 - chance) + 6)
                total[same] += np.log(yes / no)
        chance = 1 / (1 + np.exp(-np.clip(total, -30, 30)))
    return chance


def _classifier(patterns: np.ndarray, counts: np.ndarray, chance: np.ndarray) -> np.ndarray:
    """Logistic regression on one-hot votes and features, fitted to the estimated chances; returns its own chances."""
    inputs = np.concatenate([np.ones((len(patterns), 1)), *[column[:, None] == np.unique(column) for column in patterns.T]], axis=1).astype(float)
    weights = np.zeros(inputs.shape[1])
    for _ in range(30):
        now = 1 / (1 + np.exp(-np.clip(inputs @ weights, -30, 30)))
        slope = inputs.T @ (counts * (chance - now)) - 0.1 * weights
        curve = (inputs * (counts * now * (1 - now))[:, None]).T @ inputs + 0.1 * np.eye(len(weights))
        weights = weights + np.clip(np.linalg.solve(curve, slope), -2, 2)
    return 1 / (1 + np.exp(-np.clip(inputs @ weights, -30, 30)))


def fit_span_classifier(documents: DataFrame) -> frozenset[tuple[int, ...]]:
    """The patterns of votes and features that count as personal data, learned from all candidates of all documents."""
    def gather(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [pattern for text in batch.column(0) if text.is_valid for pattern in _candidate_patterns(text.as_py())]
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.list_(pa.int32()))], names=["pattern"])

    # three votes of three values and three small features bound the number of patterns
    rows = documents.select("text").mapInArrow(gather, "pattern array<int>").groupBy("pattern").agg(F.count("*").alias("n")).collect()
    if not rows:
        return frozenset()
    patterns, counts = np.array([row["pattern"] for row in rows]), np.array([float(row["n"]) for row in rows])
    chance = _classifier(patterns, counts, reliabilities(patterns[:, :3], counts))
    return frozenset(tuple(p) for p, c in zip(patterns.tolist(), chance) if c >= 0.5)


def _candidate_patterns(text: str) -> list[tuple[int, ...]]:
    return [pattern for _, pattern in candidates(text, pattern_spans(text))]


def all_spans(text: str, accepted: Collection[tuple[int, ...]]) -> tuple[list[Span], list[Span]]:
    """Pattern spans, and these with the accepted further ones, both by kind and position."""
    base = pattern_spans(text)
    return base, base + sorted({span for span, pattern in candidates(text, base) if pattern in accepted})


def find_private_data(documents: DataFrame, accepted: Collection[tuple[int, ...]], keep: Sequence[str] = ("doc_id",)) -> DataFrame:
    """Kept columns, the number of spans of each pattern kind, the SHA-256 of the pattern spans, and all spans as text.

    A span reads kind:start:end in code points, the end exclusive; spans are
    joined by commas, by kind and then start.  A null text counts as empty.
    """
    def joined(spans: Sequence[Span]) -> str:
        return ",".join(f"{KINDS[kind]}:{start}:{end}" for kind, start, end in spans)

    def find(part: pa.RecordBatch, data: np.ndarray, offsets: np.ndarray) -> list[pa.Array]:
        found = [all_spans(text.as_py() or "", accepted) for text in part.column(part.schema.get_field_index("text"))]
        counts = [[sum(span[0] == kind for span in base) for base, _ in found] for kind in range(4)]
        return [*[pa.array(n, pa.int64()) for n in counts], pa.array([sha256(joined(base).encode()).hexdigest() for base, _ in found]), pa.array([joined(spans) for _, spans in found])]

    return with_results(documents, "text", keep, "n_email long, n_ip long, n_card long, n_phone long, base_sha256 string, spans string", find)


def mask(text: str, spans: Sequence[Span]) -> str:
    """The text with every span replaced by its kind in brackets; where spans overlap, the first to start wins."""
    parts, done = [], 0
    for kind, start, end in sorted(spans, key=lambda s: (s[1], -s[2])):
        if start >= done:
            parts += [text[done:start], f"[{KINDS[kind].upper()}]"]
        done = max(done, end)
    return "".join([*parts, text[done:]])


def mask_private_data(documents: DataFrame, accepted: Collection[tuple[int, ...]]) -> DataFrame:
    """All columns, with personal data in text replaced by its kind; null texts stay null."""
    def replace(part: pa.RecordBatch, data: np.ndarray, offsets: np.ndarray) -> list[pa.Array]:
        texts = (text.as_py() for text in part.column(part.schema.get_field_index("text")))
        return [pa.array([text and mask(text, all_spans(text, accepted)[1]) for text in texts], pa.string())]

    return with_results(documents, "text", documents.columns, "text string", replace).select(documents.columns)
