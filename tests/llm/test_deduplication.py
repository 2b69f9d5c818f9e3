"""Line runs, SimHash groups and repeated byte strings against brute force over small texts."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest
import xxhash

from league_olap.llm import components, line_runs, repeated_bytes, simhash

ODD = [(90, None), (91, ""), (92, "   "), (93, "é"), (None, "no key"), (94, "one\n\n\ntwo\r\n three"), (94, "one\n\n\ntwo\r\n three")]


def sentences(count: int, seed: int) -> list[str]:
    r = random.Random(seed)
    return [" ".join("".join(r.choices("abcdeé", k=4)) for _ in range(6)) for _ in range(count)]


def test_later_line_runs_go(spark, texts):
    lines = sentences(30, 1)
    rows = [(1, "\n".join(lines[:8])), (2, "\n".join(["new", *lines[2:7], "end"])), (3, "\n".join(lines[10:12] + lines[:2])), (4, "\n".join(lines[:8])), *ODD]
    got = {(r.row.doc_id, r.row.text): (r.text, r.n_removed) for r in line_runs.remove_repeated_runs(texts(rows)).collect()}
    assert got[1, rows[0][1]] == (rows[0][1], 0)
    assert got[2, rows[1][1]] == ("new\nend", 5)
    assert got[3, rows[2][1]] == (rows[2][1], 0)
    assert got[4, rows[3][1]] == ("", 8)
    for row in ODD:
        assert got[row] == (row[1], 0)


def test_long_passages_on_one_or_two_lines_go(texts):
    long, half, other = (" ".join(f"{word}{i}" for i in range(n)) for word, n in (("a", 50), ("b", 25), ("c", 25)))
    short = " ".join(f"d{i}" for i in range(49))
    rows = [(1, "\n".join(["top", long, "mid", half, other, "low", short])), (2, long), (3, f"new\n{half}\n{other}"), (4, half), (5, f"{short}\nend"), (6, f"{long}\nmid")]
    got = {r.row.doc_id: (r.text, r.n_removed) for r in line_runs.remove_repeated_runs(texts(rows)).collect()}
    assert got == {1: (rows[0][1], 0), 2: ("", 1), 3: ("new", 2), 4: (half, 0), 5: (rows[4][1], 0), 6: ("", 2)}


def test_runs_that_overlap_themselves_keep_their_first_place(texts):
    rows = [(1, "\n".join("aaaaa")), (2, "\n".join("xbcbcbcy")), (3, "\n".join("aaa")), (4, "\n".join("aab"))]
    got = {r.row.doc_id: (r.text.replace("\n", ""), r.n_removed) for r in line_runs.remove_repeated_runs(texts(rows)).collect()}
    assert got == {1: ("aaa", 2), 2: ("xbcbcy", 2), 3: ("", 3), 4: ("aab", 0)}


def test_line_runs_of_random_lines_against_every_window(texts):
    r = random.Random(9)
    rows = [(i, "\n".join(r.choices("abcdefgh", weights=[9, 5, 3, 2, 1, 1, 1, 1], k=r.randrange(1, 9)))) for i in range(60)]
    first, expected = {}, {}
    windows = [(i, at, tuple(lines[at : at + 3])) for i, lines in ((i, t.split("\n")) for i, t in rows) for at in range(len(lines) - 2)]
    for i, at, content in windows:
        first.setdefault(content, (i, at))
    for i, text in rows:
        gone, held = set(), set()
        for _, at, content in (w for w in windows if w[0] == i and first[w[2]] != w[:2]):
            gone |= set(range(at, at + 3))
            origin = first[content]
            held |= set(range(origin[1], origin[1] + 3)) if origin[0] == i and at < origin[1] + 3 else set()
        expected[i] = "\n".join(line for n, line in enumerate(text.split("\n")) if n not in gone - held)
    assert {x.row.doc_id: x.text for x in line_runs.remove_repeated_runs(texts(rows)).collect()} == expected


def test_equal_windows_have_their_mark_at_the_same_line(texts):
    rows = [(1, "\n".join("abcdeab")), (2, "\n".join("xxbcdey")), (3, "b"), (4, None)]
    found = {r._key: r.windows for r in line_runs.marked_windows(texts(rows), run_lines=3, run_words=50).collect()}
    assert [w.at for w in found[1]] == [w.at for w in found[2]] == [0, 1, 2, 3, 4] and not found[3] and not found[4]
    for one, other in ((found[1][at], found[2][at + 1]) for at in (1, 2)):
        assert one.content == other.content and one.mark.hash == other.mark.hash
        assert one.mark.place - one.at == other.mark.place - other.at in (0, 1, 2)


def test_line_runs_of_an_empty_table(texts):
    assert line_runs.remove_repeated_runs(texts([])).count() == 0


def slow_fingerprint(text: str | None) -> int:
    words = (text or "").split()
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates_against_all_pairs(texts):
    r = random.Random(4)
    rows = []
    for i, text in enumerate(sentences(12, 2)):
        words = (text + " ") * 15
        for copy in range(6):
            changed = words.split()
            changed[r.randrange(len(changed))] = f"w{copy}"
            rows.append((100 * i + copy, " ".join(changed)))
    rows += [row for row in ODD if row[0] is not None][:4]
    got = {r.doc_id: (r.fingerprint % 2**64, r.component_id) for r in simhash.near_duplicates(texts(rows)).collect()}
    prints = {key: slow_fingerprint(text) for key, text in rows}
    assert {k: v[0] for k, v in got.items()} == prints
    group = {key: key for key in prints}
    for _ in prints:
        for a in prints:
            group[a] = min(group[b] for b in prints if (prints[a] ^ prints[b]).bit_count() <= 3)
    assert {k: v[1] for k, v in got.items()} == group


def test_long_lists_are_searched_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(simhash, "LIST_ROWS", 4)
    values = [0, *(1 << i for i in range(20)), (1 << 40) - 1]
    links = simhash.near_links(spark.createDataFrame([(v,) for v in values], "fingerprint long"))
    found = {r.node: r.component for r in components.connected_components(links).collect()}
    assert set(found) == set(values[:-1]) and set(found.values()) == {0}


def test_components_of_a_path(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101), (7, 7)], "a long, b long")
    found = {r.node: r.component for r in components.connected_components(links).collect()}
    assert found == {**dict.fromkeys(range(41), 0), 100: 100, 101: 100}


@pytest.mark.parametrize("length", [3, 8])
def test_repeated_strings_of_pieces(length):
    r = random.Random(length)
    for _ in range(40):
        pieces = [bytes(r.choices(b"ab\0", k=r.randint(0, 40))) for _ in range(r.randint(1, 6))]
        count = Counter(p[i : i + length] for p in pieces for i in range(len(p) - length + 1))
        expected = [[i for i in range(len(p) - length + 1) if count[p[i : i + length]] > 1] for p in pieces]
        assert [found.tolist() for found in repeated_bytes.repeated_in(pieces, length)] == expected


@pytest.mark.parametrize("group_bytes", [repeated_bytes.GROUP_BYTES, 500])
def test_repeated_bytes_against_counting(texts, monkeypatch, group_bytes):
    monkeypatch.setattr(repeated_bytes, "GROUP_BYTES", group_bytes)
    base = " ".join(sentences(60, 9))
    rows = [
        (1, base[:900]), (2, "x" + base[300:700] + "y"), (3, base[500:800] + "other" + base[100:250]), (4, "ab" * 200), (5, base[1000:1400]),
        (6, base[2000:2300]), (6, base[2000:2300]), (7, base[1500:1698]), (8, base[1500:1698]), *ODD,
    ]
    length = 200
    data = [(t or "").encode() for _, t in rows]
    count = Counter(d[i : i + length] for d in data for i in range(len(d) - length + 1))
    expected = Counter()
    for (key, _), d in zip(rows, data, strict=True):
        gone = np.zeros(len(d), bool)
        for i in range(len(d) - length + 1):
            if count[d[i : i + length]] > 1:
                gone[i : i + length] = True
        expected[key, np.frombuffer(d, np.uint8)[~gone].tobytes(), len(d), int(gone.sum())] += 1
    got = repeated_bytes.remove_repeated(texts(rows), length=length).collect()
    assert Counter((r.doc_id, bytes(r.kept), r.n_bytes, sum(r.lengths)) for r in got) == expected


def test_no_task_compares_all_texts_around_a_common_phrase(texts, monkeypatch):
    monkeypatch.setattr(repeated_bytes, "GROUP_BYTES", 2000)
    compared, seen = repeated_bytes.compared, []
    monkeypatch.setattr(repeated_bytes, "compared", lambda pieces, length: seen.extend(pieces.collect()) or compared(pieces, length))
    other, phrase = sentences(120, 11), " ".join(sentences(5, 12))[:150]
    rows = [(i, " ".join(other[3 * i : 3 * i + 2]) + phrase + other[3 * i + 2] * 3) for i in range(40)]
    rows.append((40, "new " + rows[7][1][20:300]))
    got = {r.doc_id: sum(r.lengths) for r in repeated_bytes.remove_repeated(texts(rows)).collect()}
    sizes = Counter()
    for piece in seen:
        sizes[piece.gram] += len(piece.piece)
    assert max(sizes.values(), default=0) <= 2000
    assert got[7] == got[40] >= 270 and sum(n > 0 for n in got.values()) == 2
