"""Secret scan with a trigram index in front of the regular expressions.

Each rule's regular expression is read for the three-letter sequences that any
match must contain, as a Boolean query: all of these, or all of those.  A task
indexes its texts by the trigrams that some rule asks for, intersects the
postings, and runs a rule only over the texts that are left.  A rule without a
mandatory trigram runs over every text.

Offsets count code points, ends excluded.  A null or empty text has no spans.
"""

from __future__ import annotations

import hashlib
import itertools
import re
from functools import cache
from re import _constants as op
from re import _parser

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from tidewater.llm.tables import read
from tidewater.llm.texts import Texts, map_texts

Query = list[list[frozenset[str]]]  # all of: any of: every trigram of a set

#: kind, expression, group whose length counts, shortest length
BASE_RULES = [
    ("assign", r"""((?ai:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    ("access", r"AKIA[A-Z0-9]+", 0, 18),
    ("hex", r"[0-9a-f]{16,}", 0, 16),
]
MORE_RULES = [
    ("private_key", r"-----BEGIN (?:RSA |EC |DSA |OPENSSH |PGP |ENCRYPTED )?PRIVATE KEY(?: BLOCK)?-----", 0, 0),
    ("github", r"gh[pousr]_[A-Za-z0-9]{36,}", 0, 0),
    ("github_fine", r"github_pat_[A-Za-z0-9_]{60,}", 0, 0),
    ("gitlab", r"glpat-[A-Za-z0-9_-]{20,}", 0, 0),
    ("slack", r"xox[abeprs]-[A-Za-z0-9-]{10,}", 0, 0),
    ("slack_hook", r"hooks\.slack\.com/services/T[A-Z0-9]+/B[A-Z0-9]+/[A-Za-z0-9]+", 0, 0),
    ("google", r"AIza[A-Za-z0-9_-]{35}", 0, 0),
    ("google_oauth", r"ya29\.[A-Za-z0-9_-]{20,}", 0, 0),
    ("stripe", r"[rs]k_live_[A-Za-z0-9]{20,}", 0, 0),
    ("jwt", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}", 0, 0),
    ("sendgrid", r"SG\.[A-Za-z0-9_-]{22}\.[A-Za-z0-9_-]{43}", 0, 0),
    ("npm", r"npm_[A-Za-z0-9]{36}", 0, 0),
    ("pypi", r"pypi-AgE[A-Za-z0-9_-]{40,}", 0, 0),
    ("huggingface", r"hf_[A-Za-z0-9]{30,}", 0, 0),
    ("shopify", r"shp(?:at|ca|pa|ss)_[A-Fa-f0-9]{32}", 0, 0),
    ("digitalocean", r"do[opr]_v1_[a-f0-9]{64}", 0, 0),
    ("databricks", r"dapi[a-f0-9]{32}", 0, 0),
    ("square", r"sq0(?:atp|csp)-[A-Za-z0-9_-]{22,}", 0, 0),
    ("azure_storage", r"AccountKey=[A-Za-z0-9+/=]{80,}", 0, 0),
    ("url_password", r"://[^\s/:@]{1,64}:[^\s/:@]{3,64}@", 0, 0),
    ("telegram", r"\b[0-9]{8,10}:AA[A-Za-z0-9_-]{33}", 0, 0),
    ("bearer", r"[Bb]earer [A-Za-z0-9_.=-]{20,}", 0, 0),
]
RULES = BASE_RULES + MORE_RULES
MOST_WORDINGS = 32


def _wordings(items) -> set[str] | None:
    """All strings that the parsed expression matches, if they are few."""
    out = {""}
    for kind, value in items:
        if kind is op.LITERAL:
            more = {chr(value).lower()}
        elif kind is op.IN and all(k is op.LITERAL for k, _ in value):
            more = {chr(c).lower() for _, c in value}
        elif kind is op.SUBPATTERN:
            more = _wordings(value[3])
        elif kind is op.BRANCH:
            each = [_wordings(x) for x in value[1]]
            more = None if None in each else set().union(*each)
        elif kind is op.MAX_REPEAT and value[1] <= 1:
            inner = _wordings(value[2])
            more = inner and (inner | {""} if value[0] == 0 else inner)
        elif kind is op.AT:
            more = {""}
        else:
            more = None
        if more is None or len(out) * len(more) > MOST_WORDINGS:
            return None
        out = {a + b for a, b in itertools.product(out, more)}
    return out


def trigram_query(pattern: str) -> Query:
    """Trigrams (lower case) that every match contains; an empty query holds for any text."""
    query, exact = [], {""}

    def close() -> None:
        if all(len(x) >= 3 for x in exact):
            query.append([frozenset(x[i : i + 3] for i in range(len(x) - 2)) for x in sorted(exact)])

    for item in _parser.parse(pattern):
        more = _wordings([item])
        if more is None or len(exact) * len(more) > MOST_WORDINGS:
            close()
            exact = more if more is not None else {""}
        else:
            exact = {a + b for a, b in itertools.product(exact, more)}
    close()
    return query


@cache
def _compiled() -> tuple[list, dict[int, str], np.ndarray]:
    rules = [(kind, re.compile(pattern), group, least, trigram_query(pattern)) for kind, pattern, group, least in RULES]
    codes = {int.from_bytes(t.encode(), "big"): t for *_, query in rules for any_of in query for every in any_of for t in every}
    asked = np.zeros(1 << 24, bool)
    asked[list(codes)] = True
    return rules, codes, asked


def postings(texts: Texts) -> dict[str, set[int]]:
    """Rows by trigram, for the trigrams that the rules ask for."""
    _, codes, asked = _compiled()
    data = texts.lower().data.astype(np.uint32)
    grams = (data[:-2] << 16) | (data[1:-1] << 8) | data[2:]
    at = np.flatnonzero(asked[grams])
    rows = np.searchsorted(texts.offsets, at, side="right") - 1
    out: dict[str, set[int]] = {t: set() for t in codes.values()}
    for code, row in set(zip(grams[at].tolist(), rows.tolist())):
        out[codes[code]].add(row)
    return out


def candidates(query: Query, index: dict[str, set[int]], n: int) -> list[int]:
    """Rows that satisfy a trigram query."""
    rows = set(range(n))
    for any_of in query:
        rows &= set().union(*(set.intersection(*(index[t] for t in every)) for every in any_of))
    return sorted(rows)


def find_secrets(texts: Texts) -> list[list[tuple[int, int, int]]]:
    """``(start, rule, end)`` of every secret, per row."""
    index = postings(texts)
    found: list[list[tuple[int, int, int]]] = [[] for _ in range(len(texts))]
    data, cached = texts.data.tobytes(), {}
    for number, (_, pattern, group, least, query) in enumerate(_compiled()[0]):
        for row in candidates(query, index, len(texts)):
            text = cached.get(row)
            if text is None:
                text = cached[row] = data[texts.offsets[row] : texts.offsets[row + 1]].decode()
            found[row] += [(m.start(), number, m.end()) for m in pattern.finditer(text) if m.end(group) - m.start(group) >= least]
    return [sorted(x) for x in found]


def scan_secrets(docs: DataFrame, text: str = "text") -> DataFrame:
    """Secrets per text: counts of the base kinds, their digest, and all spans; other columns pass through."""

    def run(texts: Texts) -> dict:
        found = find_secrets(texts)
        name = lambda spans: ",".join(f"{RULES[rule][0]}:{start}:{end}" for start, rule, end in spans)
        out = {f"n_{kind}": [sum(x[1] == k for x in row) for row in found] for k, (kind, *_) in enumerate(BASE_RULES)}
        base = [name(x for x in row if x[1] < len(BASE_RULES)) for row in found]
        return out | {"base_sha256": [hashlib.sha256(x.encode()).hexdigest() for x in base], "spans": [name(row) for row in found]}

    return map_texts(docs, run, "n_assign long, n_access long, n_hex long, base_sha256 string, spans string", text)


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document."""
    return scan_secrets(read(spark, data_dir, "documents").select("doc_id", "text"))
