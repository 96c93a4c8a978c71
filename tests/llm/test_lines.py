"""Repeated lines against a comparison of all pairs of lines."""

from __future__ import annotations

import pytest

from ridgeline.llm.line_duplicates import without_repeated_lines


def within_one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1:
        return False
    k = next((k for k in range(len(a)) if a[k] != b[k]), len(a))
    if len(a) < len(b):
        return a[k:] == b[k + 1 :] and not b[k].isdecimal()
    return k == len(a) or a[k + 1 :] == b[k + 1 :] and not (a[k].isdecimal() or b[k].isdecimal())


def expected(rows, exact_below):
    seen, out = [], {}
    for doc_id, text in sorted(rows, key=lambda r: r[0]):
        if text is None:
            out[doc_id] = (0, 0, None)
            continue
        lines, kept = text.split("\n"), []
        for raw in lines:
            line = raw.strip(" ")
            if line and any(line == other or min(len(line), len(other)) >= exact_below and within_one_edit(line, other) for other in seen):
                seen.append(line)
                continue
            if line:
                seen.append(line)
            kept.append(raw)
        out[doc_id] = (len(lines), len(lines) - len(kept), "\n".join(kept))
    return out


@pytest.mark.parametrize("exact_below", [0, 10, 21])
def test_lines_match_all_comparisons(spark, no_docs, exact_below):
    base = ["All rights reserved 2024", "a", "", "ab", "Page 1 of 20", "naïve café line", "x" * 200, "the end of the page", "aXb", "abab abab"]
    rows, k = [], 0
    for line in base:  # made up for the test: every line again with one character changed, added or left out
        middle = len(line) // 2
        forms = [line, line[:middle] + "#" + line[middle + 1 :], line[:middle] + "é" + line[middle:], line[1:], line[:-1], line + "!", " " + line + " ", line + "??", line[::-1]]
        for a, b in zip(forms, forms[1:] + forms[:1]):
            rows.append((k * 7 % 97, f"{a}\n{b}\nown line number {k * 131} of this text"))
            k += 1
    rows += [(500, None), (501, ""), (502, "\n\n"), (503, "a\na\nb")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    got = {r.doc_id: (r.n_lines, r.n_removed, r.text) for r in without_repeated_lines(docs, exact_below=exact_below).collect()}
    assert got == expected(rows, exact_below)
    assert without_repeated_lines(no_docs).count() == 0


def test_short_lines_that_differ_stay(spark):
    docs = spark.createDataFrame([(1, "3\n7\nTi.\nTo.\n7")], "doc_id bigint, text string")
    assert without_repeated_lines(docs).first().text == "3\n7\nTi.\nTo."


def test_digits_make_another_line(spark):
    text = "Population: 1,204\nPopulation: 1,304\nPopulation: 1,3045\nPopulation; 1,204"
    docs = spark.createDataFrame([(1, text)], "doc_id bigint, text string")
    assert without_repeated_lines(docs).first().text == text.rpartition("\n")[0]


def test_rows_that_share_an_id_or_have_none(spark):
    rows = [(1, "first text\n\nshared line"), (1, "other text\n\nshared line"), (None, "shared line\nof no id"), (2, "kept once"), (2, "kept once"), (None, None)]
    got = without_repeated_lines(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    texts = [r.text for r in got if r.doc_id == 1]
    assert sorted(r.n_removed for r in got if r.doc_id == 1) == [0, 1]
    assert sorted(t.split("\n")[0] for t in texts) == ["first text", "other text"] and sum("shared line" in t for t in texts) == 1
    assert sorted((r.n_lines, r.n_removed, r.text) for r in got if r.doc_id == 2) == [(1, 0, "kept once")] * 2
    assert {(r.n_lines, r.n_removed, r.text) for r in got if r.doc_id is None} == {(2, 1, "of no id"), (0, 0, None)}


def test_very_long_lines(spark):
    line = "".join(chr(97 + k * k % 23) for k in range(200_000))
    rows = [(1, line), (2, line[:150_000] + "#" + line[150_001:]), (3, line[:5] + line[6:]), (4, line[::-1])]
    got = without_repeated_lines(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert {r.doc_id: r.n_removed for r in got} == {1: 0, 2: 1, 3: 1, 4: 0}
