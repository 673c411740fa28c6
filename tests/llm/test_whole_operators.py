"""Whole corpus operators on small made-up tables, against plain Python that compares everything."""

from __future__ import annotations

import random
import re
from collections import defaultdict
from hashlib import sha256

import pytest
from xxhash import xxh64_intdigest

from watchlake.llm import chat, exact, language, leaks, repeats, secrets, simhash, warc
from watchlake.session import fresh_dir

WORD = re.compile(r"[^\x20\x09-\x0D]+")
ODD_TEXTS = [None, "", " \n\t", "one", "ONE", "two words", "É a b c", "é a b c", "a b c d", "x " * 5000]


def lower(text: str | None) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    """Odd texts, and long ones of which each has copies with a few other words or other case."""
    rng = random.Random(8)
    made = list(ODD_TEXTS)
    for _ in range(12):
        words = ["".join(rng.choices("abcdefgh", k=4)) for _ in range(200)]
        for changes in (0, 0, 1, 1, 2, 40):
            own = list(words)
            for _ in range(changes):
                own[rng.randrange(200)] = "other"
            made.append(" ".join(own).upper() if rng.random() < 0.3 else " ".join(own))
    return made + made[:3]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(5)


def test_near_duplicates_match_brute_force(docs, texts):
    prints = []
    for text in texts:
        words = WORD.findall(lower(text))
        shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxh64_intdigest(s.encode(), 42) for s in shingles]
        prints.append(sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)))
    smallest = list(range(len(texts)))
    while True:
        better = [min(smallest[j] for j, other in enumerate(prints) if (own ^ other).bit_count() <= 3) for own in prints]
        if better == smallest:
            break
        smallest = better
    got = {tuple(row) for row in simhash.near_duplicates(docs).collect()}
    assert got == {(i, f"{own:016x}", smallest[i]) for i, own in enumerate(prints)}
    assert len(set(smallest)) < len(set(prints)) < len(set(texts))


@pytest.mark.parametrize("stored", ["id >= 40", "id < 0"])
def test_exact_copies_match_brute_force(docs, texts, stored):
    groups = defaultdict(list)
    for i, text in enumerate(texts):
        groups[lower(text)].append(i)
    want = {(i, ids[-1], len(ids), i == ids[-1], sha256(text.encode()).hexdigest()) for text, ids in groups.items() for i in ids}
    assert {tuple(row) for row in exact.find_copies(docs, stored).collect()} == want


def fewest_edits(item: str, text: str) -> int:
    """Edits between ``item`` and the part of ``text`` that is most like it."""
    row = [0] * (len(text) + 1)
    for i, letter in enumerate(item, 1):
        above, row = row, [i]
        for j, other in enumerate(text, 1):
            row.append(min(above[j] + 1, row[-1] + 1, above[j - 1] + (letter != other)))
    return min(row)


def test_leaks_match_exhaustive_search(spark):
    rng = random.Random(9)
    letters = lambda size: "".join(rng.choices("abc", k=size))
    items = [letters(60) for _ in range(4)]
    rows = [(0, None), (1, ""), (2, items[0][:57]), (3, items[1])]
    for i in range(4, 40):
        part = list(rng.choice(items))
        for _ in range(rng.randrange(6)):
            at = rng.randrange(len(part))
            part[at:at + rng.randrange(2)] = letters(rng.randrange(2))
        rows.append((i, letters(rng.randrange(40)) + "".join(part) + letters(rng.randrange(40))))
    edits = {(i, k): fewest_edits(item, text or "") for i, text in rows for k, item in enumerate(items)}
    found = leaks.find_leaks(spark.createDataFrame(rows, "doc_id long, text string"),
                             spark.createDataFrame(list(enumerate(items)), "item_id long, text string"), rate=0.05)
    want = {(*pair, n) for pair, n in edits.items() if n <= 3}
    assert {tuple(row) for row in found.collect()} == want and 10 < len(want) < 40


def test_known_forms_match_plain_patterns(spark):
    # Made-up credentials and near misses.
    either = lambda name: "".join(f"[{c}{c.upper()}]" if c.isalpha() else c for c in name)
    names = "|".join(map(either, ["password", "passwd", "secret", "token"])) + "|[aA][pP][iI]_?[kK][eE][yY]"
    forms = {"assign": (rf"(?:{names})[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", 12), "access": ("(AKIA[A-Z0-9]+)", 18), "hex": ("([0-9a-f]+)", 16)}
    rng = random.Random(10)
    parts = ["Token", "toKen", "ſecret", "API_KEY", "apikey", "passwd'", " ", " = ", ":", "\n", '"', "AKIA", "AKIAABCDEFGHIJKLMN", "0123456789abcdef", "abcd-efgh_ijk", "l", "é", "😀"]
    rows = [(i, "".join(rng.choices(parts, k=rng.randrange(30)))) for i in range(300)] + [(300, None)]
    want = set()
    for i, text in rows:
        spans = [(m.start(), place, m.end(), kind) for place, (kind, (form, least)) in enumerate(forms.items())
                 for m in re.finditer(form, text or "") if len(m[1]) >= least]
        joined = ",".join(f"{kind}:{start}:{end}" for start, _, end, kind in sorted(spans))
        want.add((i, *(sum(span[3] == kind for span in spans) for kind in forms), sha256(joined.encode()).hexdigest()))
    got = secrets.scan(spark.createDataFrame(rows, "doc_id long, text string")).drop("spans").collect()
    assert set(map(tuple, got)) == want


def test_empty_tables_give_empty_results(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string")
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    turns = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    archive = warc.write_archive(warc.mark_revisits(pages), fresh_dir(spark, "test-warc"))
    results = [warc.read_archive(archive), repeats.remove_repeats(docs), language.identify(docs, language.learn_languages(docs)),
               chat.formatted_conversations(turns), secrets.scan(docs)]
    assert [result.count() for result in results] == [0] * 5
