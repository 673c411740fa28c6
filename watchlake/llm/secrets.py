"""Finding secrets in texts by known forms and by tests of randomness.

Known forms are assignments to password-like names, access key ids and long hex strings.
Other long strings count as secrets if they look drawn at random from the alphabet of their
encoding: a chi-squared statistic of their symbols and the rarity of their letters are compared
with what ordinary words of that length give, a false-discovery rate is held over a text's strings
of like encoding and length, and neither the number of runs nor the correlation of neighbouring
symbols may speak against randomness.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import cache
from hashlib import sha256
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from watchlake.sources.tables import read_table

#: Kinds of known forms: pattern, group whose length counts, least length.
FORMS = {
    "assign": (re.compile(r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""), 1, 12),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 18),
    "hex": (re.compile(r"(?<![0-9a-f])[0-9a-f]{16,}"), 0, 16),
}
CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_-]{20,}={0,2}")
#: Alphabets from narrow to wide; a string's encoding is the first that holds all its symbols.
#: Beside each, the chance that two letters of ordinary text are the same if both are in it.
ENCODINGS = {
    "0123456789abcdef": 0.26,
    "0123456789ABCDEF": 0.26,
    "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567": 0.066,
    "0123456789abcdefghijklmnopqrstuvwxyz": 0.066,
    "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ": 0.066,
    "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/": 0.066,
    "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789-_": 0.066,
}
#: Bits of surprise at each letter of ordinary text, from its frequency in per cent. Letters that are
#: rare in English only count as in languages that use them more.
SURPRISE = {letter: -math.log2(share / 100) for letter, share in zip("etaoinshrdlcumwfgypbvkzqjx", (
    12.4, 8.6, 8.1, 7.3, 7.0, 6.8, 6.4, 4.9, 6.2, 4.3, 4.3, 3.1, 3.0, 2.6, 1.7, 2.0, 2.0, 1.6, 2.2, 1.6, 1.1, 1.0, 0.6, 0.5, 0.4, 0.3))}
USUAL = sum(2 ** -bits * bits for bits in SURPRISE.values())
SPREAD = math.sqrt(sum(2 ** -bits * (bits - USUAL) ** 2 for bits in SURPRISE.values()))
#: Every match of "assign" has one of these, in lower case.
NAMES = ("passw", "secret", "token", "api")


def _marks(symbols: str) -> bytes:
    """A translation table that turns ``symbols`` into x and all other bytes into blanks."""
    return bytes(120 if chr(b) in symbols else 32 for b in range(256))


HEX_MARKS = _marks("0123456789abcdef")
TOKEN_MARKS = _marks("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/-_")
FALSE_DISCOVERIES = 0.01
#: A string is not random if runs or serial correlation are rarer than this among random strings.
UNLIKELY = 0.001


def _below(z: float) -> float:
    """Chance that a standard normal value is below z."""
    return math.erfc(-z / math.sqrt(2)) / 2


def alphabet_of(token: str) -> str | None:
    """The alphabet of the inferred encoding; None for words and plain numbers."""
    if not (re.search("[0-9]", token) and re.search("[A-Za-z]", token)):
        return None
    return next((a for a in ENCODINGS if set(token) <= set(a)), None)


@cache
def rarity_of(alphabet: str) -> float:
    """How much rarer a letter drawn from ``alphabet`` is than one of ordinary text, in standard deviations."""
    bits = [SURPRISE[c] for c in alphabet.lower() if c in SURPRISE]
    return (sum(bits) / len(bits) - USUAL) / SPREAD


def text_likeness(token: str, alphabet: str) -> float:
    """Chance that ordinary words of this length use the alphabet as evenly, and letters as rare, as ``token``.

    Both deviations count by how far a random string would deviate.
    """
    n, size = len(token), len(alphabet)
    chi = size / n * sum(c * c for c in Counter(token).values()) - n
    shift = n * (size * ENCODINGS[alphabet] - 1)
    spread = math.sqrt(2 * (size - 1) + 4 * abs(shift))
    bits = [SURPRISE[c] for c in token.lower() if c in SURPRISE]
    even, rare = (size - 1 + shift - chi) / spread, (sum(bits) - USUAL * len(bits)) / (SPREAD * math.sqrt(len(bits)))
    by_even, by_rare = shift / spread, rarity_of(alphabet) * math.sqrt(len(bits))
    return _below(-(by_even * even + by_rare * rare) / math.hypot(by_even, by_rare))


def looks_shuffled(token: str, alphabet: str) -> bool:
    """Whether runs above and below the median, and neighbours' correlation, fit random order."""
    codes = [alphabet.index(c) for c in token]
    n, mean = len(codes), sum(codes) / len(codes)
    spread = sum((c - mean) ** 2 for c in codes)
    if not spread:
        return False
    serial = sum((a - mean) * (b - mean) for a, b in zip(codes, codes[1:])) / spread
    median = sorted(codes)[n // 2]
    high = [c > median for c in codes]
    above, under = sum(high), n - sum(high)
    if not above:
        return False
    runs = 1 + sum(a != b for a, b in zip(high, high[1:]))
    expected = 1 + 2 * above * under / n
    deviation = math.sqrt(max((expected - 1) * (expected - 2) / (n - 1), 1e-9))
    tails = [2 * _below(-abs(runs - expected) / deviation), 2 * _below(-abs(serial + 1 / n) * math.sqrt(n))]
    return min(tails) >= UNLIKELY


def random_strings(text: str, rate: float = FALSE_DISCOVERIES) -> list[tuple[int, int]]:
    """Spans of strings that look random; a share of ``rate`` of them may be ordinary words.

    Strings are compared with those of the same encoding and similar length only, so that a text's
    many ordinary names do not hide a key of another kind.
    """
    families = defaultdict(list)
    for match in CANDIDATE.finditer(text):
        token = match[0].rstrip("=")
        if alphabet := alphabet_of(token):
            families[alphabet, len(token).bit_length()].append((text_likeness(token, alphabet), match.span(), token))
    spans = []
    for (alphabet, _), tested in families.items():
        tested.sort()
        found = max((i for i, x in enumerate(tested, 1) if x[0] <= rate * i / len(tested)), default=0)
        spans += [span for _, span, token in tested[:found] if looks_shuffled(token, alphabet)]
    return spans


def find_secrets(text: str) -> list[tuple[int, int, str]]:
    """(start, end, kind) in code points, by start; kinds in the order of ``FORMS``, then ``random``.

    Strings that only look random are left out where a known form covers part of them.
    """
    raw = text.encode("utf-8", "replace")
    low = raw.lower()
    # cheap looks at the bytes tell which patterns can match at all
    possible = {"assign": any(name.encode() in low for name in NAMES), "access": b"AKIA" in raw,
                "hex": b"x" * 16 in raw.translate(HEX_MARKS)}
    found = [(m.start(), place, m.end(), kind) for place, (kind, (form, group, least)) in enumerate(FORMS.items())
             if possible[kind] for m in form.finditer(text) if len(m[group]) >= least]
    if b"x" * 20 in raw.translate(TOKEN_MARKS):
        known = sorted((start, end) for start, _, end, _ in found)
        starts, reach = [start for start, _ in known], [0, *accumulate((end for _, end in known), max)]
        found += [(start, len(FORMS), end, "random") for start, end in random_strings(text)
                  if reach[bisect_left(starts, end)] <= start]
    return [(start, end, kind) for start, _, end, kind in sorted(found)]


def _joined(spans: list[tuple[int, int, str]]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for start, end, kind in spans)


def scan(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, n_assign, n_access, n_hex, base_sha256, spans) for every row of ``docs``.

    ``spans`` lists all findings as ``kind:start:end``, joined by commas; ``base_sha256`` is
    the digest of those with a known form. NULL and empty texts have none. Rows are
    independent, so repeated rows and NULL keys need no care.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [find_secrets(t or "") for t in batch.column(1).to_pylist()]
            kinds = [Counter(kind for *_, kind in spans) for spans in found]
            known = [_joined([s for s in spans if s[2] in FORMS]) for spans in found]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array([k[name] for k in kinds], pa.int64()) for name in FORMS),
                 pa.array([sha256(k.encode()).hexdigest() for k in known], pa.string()),
                 pa.array(map(_joined, found), pa.string())], names=names)

    names = [key, *(f"n_{kind}" for kind in FORMS), "base_sha256", "spans"]
    kind = docs.schema[key].dataType.simpleString()
    return docs.select(key, text).mapInArrow(
        run, f"`{key}` {kind}, n_assign bigint, n_access bigint, n_hex bigint, base_sha256 string, spans string")


def document_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Secrets in every whole text of ``documents``."""
    return scan(read_table(spark, sf_dir, "documents"))
