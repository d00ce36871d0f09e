"""Near-duplicates, repeated strings and repeated lines against brute force."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from made_up import words
from curbside.llm import simhash as simhash_module
from curbside.llm.components import connected_components
from curbside.llm.line_windows import remove_repeated_windows
from curbside.llm.repeats import remove_repeats
from curbside.llm.simhash import linked_fingerprints, near_duplicates, without_near_duplicates
from curbside.llm.suffix_arrays import common_prefixes, suffix_order, windows_found


def simhash(text: str) -> int:
    found = re.findall(r"[^\x20\x09-\x0D]+", text.lower())
    if not found:
        return 0
    hashes = [xxhash.xxh64_intdigest(" ".join(found[i : i + 4]), 42) for i in range(max(1, len(found) - 3))]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def reachable(links: dict[int, set[int]], start: int) -> set[int]:
    seen, todo = {start}, [start]
    while todo:
        new = links[todo.pop()] - seen
        seen |= new
        todo += new
    return seen


def test_near_duplicates_match_brute_force(corpus):
    rng = random.Random(1)
    base = words(rng, 400)
    rows = [(i, base.replace(" ", "  ", i) + " end" * (i % 3)) for i in range(20)] + [(100 + i, words(rng, 50)) for i in range(20)]
    rows += [(900, None), (901, " "), (902, "two words")]
    prints = {i: simhash(t or "") for i, t in rows}
    links = {i: {j for j in prints if (prints[i] ^ prints[j]).bit_count() <= 4} for i in prints}
    got = {r.doc_id: (int(r.fingerprint, 16), r.component_id) for r in near_duplicates(corpus(rows), 4, 4).collect()}
    assert got == {i: (prints[i], min(reachable(links, i))) for i in prints}


def test_repeated_and_missing_ids_neither_join_nor_part_groups(spark, monkeypatch):
    monkeypatch.setattr(simhash_module, "fingerprints", lambda docs, _: docs.select("doc_id", F.col("text").cast("long").alias("fingerprint")))
    far, other = 0x3FFFF << 40, 0x3FFFF << 20
    rows = [(1, 0), (None, 0b1111), (3, 0b11111111), (5, far), (4, far + 1), (5, other), (6, other + 1), (None, 0x7F << 10)]
    docs = spark.createDataFrame([(i, str(bits)) for i, bits in rows], "doc_id long, text string")
    got = {(r.doc_id, int(r.fingerprint, 16)): r.component_id for r in near_duplicates(docs, 4, 4).collect()}
    assert [got[row] for row in rows] == [1, 1, 1, 4, 4, 5, 5, None]


def test_tiles_of_any_size_connect_the_same(spark):
    rng = np.random.default_rng(2)
    centres = rng.integers(0, 1 << 62, 20)
    values = sorted({int(c) ^ (1 << int(b)) ^ (1 << int(d)) for c in centres for b, d in rng.integers(0, 62, (15, 2))})
    entries = spark.createDataFrame(list(enumerate(values)), "id long, fingerprint long")
    links = {i: {j for j, y in enumerate(values) if (x ^ y).bit_count() <= 4} for i, x in enumerate(values)}
    want = {i: min(reachable(links, i)) for i in links if len(links[i]) > 1}
    for tile_rows in (1 << 16, 3):
        found = connected_components(linked_fingerprints(entries, 4, tile_rows))
        assert {r.node: r.component for r in found.collect()} == want


def test_components_of_a_long_chain_and_no_links(spark):
    chain = [(i, i + 1) for i in range(60)] + [(7, 7), (100, 101), (101, 100)]
    found = connected_components(spark.createDataFrame(chain, "a long, b long")).collect()
    assert {r.node: r.component for r in found} == {**dict.fromkeys(range(61), 0), 100: 100, 101: 100}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_near_duplicates_of_odd_and_no_rows(corpus, odd_rows):
    docs = corpus(odd_rows)
    assert near_duplicates(docs, 4, 4).count() == len(odd_rows)
    kept = without_near_duplicates(docs, 4, 4)
    assert kept.columns == docs.columns
    assert 10 <= kept.count() < len(odd_rows)
    assert without_near_duplicates(corpus([]), 4, 4).count() == 0


def without_repeats(rows: list[tuple[int, bytes]], width: int) -> dict[int, tuple[int, int, bytes]]:
    seen = Counter(t[k : k + width] for _, t in rows for k in range(len(t) - width + 1))
    result = {}
    for i, text in rows:
        covered = bytearray(len(text))
        for k in range(len(text) - width + 1):
            if seen[text[k : k + width]] > 1:
                covered[k : k + width] = b"\1" * width
        spans = len(re.findall(b"\1+", bytes(covered)))
        result[i] = (len(text), spans, bytes(b for b, c in zip(text, covered, strict=True) if not c))
    return result


@pytest.mark.parametrize("shard_runs", [6_000, 15])
def test_repeated_strings_match_brute_force(corpus, shard_runs):
    rng = random.Random(3)
    passages = [words(rng, 20) + "é" for _ in range(4)]
    texts = ["".join(rng.choice([p, p[: rng.randint(1, 80)], words(rng, 5)]) for p in rng.choices(passages, k=6)) for _ in range(150)]
    rows = [*enumerate(texts), (500, "a" * 3000), (501, "ab" * 900), (502, None), (503, ""), (504, passages[0][:39])]
    want = without_repeats([(i, (t or "").encode()) for i, t in rows], 40)
    got = {r.doc_id: (r.n_bytes, r.n_spans, bytes(r.kept)) for r in remove_repeats(corpus(rows), 40, shard_runs).collect()}
    assert got == want


def test_repeated_strings_of_odd_and_no_rows(corpus, odd_rows):
    found = remove_repeats(corpus(odd_rows))
    assert found.count() == len(odd_rows)
    assert {r.doc_id: r.n_removed == r.n_bytes for r in found.where("doc_id IN (4, 5, 6)").collect()} == {4: False, 5: True, 6: True}
    assert remove_repeats(corpus([])).count() == 0


def test_suffix_order_and_common_prefixes():
    rng = np.random.default_rng(4)
    blocks = [rng.integers(97, 100, n).astype(np.uint8) for n in (70, 200, 33)]
    data = np.concatenate([blocks[i] for i in rng.integers(0, 3, 30)])
    text, order = data.tobytes(), suffix_order(data, 64)
    assert all(text[a : a + 64] <= text[b : b + 64] for a, b in zip(order, order[1:], strict=False))
    shared = common_prefixes(data, order, 64)
    assert all((shared[b] >= 64) == (text[a : a + 64] == text[b : b + 64]) for a, b in zip(order, order[1:], strict=False) if max(a, b) + 64 <= len(text))
    starts = np.arange(len(data) - 64)
    found = windows_found(data, starts, blocks[1], np.arange(len(blocks[1]) - 63), 64)
    assert found.tolist() == [text[k : k + 64] in blocks[1].tobytes() for k in starts]


def test_line_windows_match_brute_force(corpus):
    rng = random.Random(6)
    rows = [(i, "\n".join(rng.choices(["a", "b b", "c", "", " "], k=rng.randint(0, 12)))) for i in range(60)] + [(99, None)]
    seen, want = set(), {}
    for i, text in rows:
        lines, covered = (text or "").split("\n"), set()
        for k in range(max(1, len(lines) - 2)):
            window = tuple(lines[k : k + 3])
            if any(line.strip() for line in window):
                covered |= set(range(k, k + len(window))) if window in seen else set()
                seen.add(window)
        want[i] = (len(covered), "\n".join(line for k, line in enumerate(lines) if k not in covered))
    assert {r.doc_id: (r.n_removed, r.text) for r in remove_repeated_windows(corpus(rows)).collect()} == want


def test_repeats_within_lines_and_short_documents_are_removed(corpus):
    passage = "The first one. Is this the second? It is! By J. R. R. Doe."
    rows = [(1, passage), (2, "Before it. " + passage + " After it.\nEnd."), (3, "Two lines.\nIn all"), (4, "Two lines.\nIn all"), (5, "Two lines.")]
    rows += [(6, "J. R. R. Roe wrote  this.  And that. \n"), (7, "J. R. R. Poe")]
    got = {r.doc_id: (r.n_lines, r.n_removed, r.text) for r in remove_repeated_windows(corpus(rows)).collect()}
    want = {i: (text.count("\n") + 1, 0, text) for i, text in rows}
    assert got == want | {2: (2, 1, "Before it. After it.\nEnd."), 4: (2, 2, "")}


def test_rows_with_one_id_lose_only_their_own_repeats(corpus):
    rows = [(1, "a\nb\nc\nd"), (None, "a\nb\nc\nend"), (None, "Clean.\nOwn.\nText.\nKept."), (7, "x\ny\nz"), (7, "x\ny\nz")]
    got = [r.text for r in remove_repeated_windows(corpus(rows).coalesce(1)).collect()]
    assert sorted(got) == sorted([rows[0][1], "end", rows[2][1], "x\ny\nz", ""])


def test_line_windows_of_odd_and_no_rows(corpus, odd_rows):
    assert remove_repeated_windows(corpus(odd_rows)).count() == len(odd_rows)
    assert remove_repeated_windows(corpus([])).count() == 0
