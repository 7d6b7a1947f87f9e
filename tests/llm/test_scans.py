"""Measures, personal data, license notices and language-model scores against
plain models of the same rules."""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
import pytest

from tests.llm.conftest import prose
from tidepool.llm.license_scan import NOTICES, LicenseScanner, document_licenses
from tidepool.llm.lm_scoring import _bounds, _grams, backoff_scores, document_scores
from tidepool.llm.pii import find_personal_data, iban_valid, mask_text, personal_data_in_documents
from tidepool.llm.quality import document_quality, measure_texts
from tidepool.llm.words import WORD_PATTERN, window_hashes, word_hashes


def plain_measures(text: str) -> tuple[int, ...]:
    words, places, inside = re.findall(WORD_PATTERN, text), {}, set()
    for i in range(len(words) - 7):
        places.setdefault(tuple(words[i:i + 8]), []).append(i)
    for starts in places.values():
        for start in starts if len(starts) > 1 else []:
            inside.update(range(start, start + 8))
    lines = [line for line in text.split("\n") if re.search(WORD_PATTERN, line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(inside))


def test_measures_equal_plain_counts():
    part = prose(5, 12)
    texts = ["", "a b c", f"{part}\n{prose(6, 30)}\n{part}\n# {part}", "x " * 50, "é#é 日本 <b>\n\n \nq\nq", prose(7, 500)]
    got = measure_texts([text.encode() for text in texts])
    assert [tuple(int(column[i]) for column in got) for i in range(len(texts))] == [plain_measures(t) for t in texts]


def test_bad_host_is_dropped_and_small_host_is_not(spark, save_documents):
    good = [(i, prose(i, 50), "good") for i in range(60)]
    spam = [(100 + i, prose(i, 50) if i % 10 == 0 else "buy now", "spam") for i in range(60)]
    small = [(200, "short", "small"), (201, prose(9, 50), "small"), (202, prose(8, 50), None)]
    rows = {r["doc_id"]: r for r in document_quality(spark, save_documents(good + spam + small)).collect()}
    assert all(rows[i]["kept"] for i in range(60)) and rows[201]["kept"] and rows[202]["kept"]
    assert not rows[100]["base_failed"] and not rows[100]["kept"]


# The addresses, numbers and accounts are made up for the tests.
@pytest.mark.parametrize(("text", "expected"), [
    ("write to a.b@mail.example.com.", [("email", 9, 29)]),
    ("a@b a@b.c_x@y.zz", [("email", 4, 9), ("email", 9, 16)]),
    ("ip 10.0.0.255 and 10.0.0.256 and 1.2.3.4.5.6.7.8", [("ip", 3, 13), ("ip", 33, 40), ("ip", 41, 48)]),
    ("card 4111 1111 1111 1111, 4111 1111 1111 1112", [("card", 5, 24)]),
    ("call +1 (017) 555-7713 now", [("phone", 5, 22)]),
    ("IBAN GB82 WEST 1234 5698 7654 32 ok", [("iban", 5, 32)]),
    ("ES91 2100 0418 4502 0005 1332 BIC", [("iban", 0, 29)]),
    ("BE68539007547034 EUR, BE68 5390 0754 7034 AMOUNT", [("iban", 0, 16), ("iban", 22, 41)]),
    ("REF AB12 CODE BE68 5390 0754 7034 ES91 2100 0418 4502 0005 1332", [("iban", 14, 33), ("iban", 34, 63)]),
    ("phone 030 1234 5678", [("local_phone", 6, 19)]),
    ("sum 030 1234 5678", []),
    ("", []),
    (None, []),
])
def test_personal_data(text, expected):
    assert [span[:3] for span in find_personal_data(text)] == expected


def test_long_runs_stay_linear_and_masking_keeps_the_rest():
    assert find_personal_data("0" * 200_000 + "a" * 200_000) == []
    assert mask_text("x a@b.cc, y") == "x [EMAIL], y" and mask_text(None) is None
    assert iban_valid("GB82WEST12345698765432") and not iban_valid("GB82WEST12345698765431")


def test_every_notice_is_found_and_other_wording_is_not(spark, save_documents):
    scanner = LicenseScanner()
    for name, notice in NOTICES:
        text = f"{prose(3, 80)}\n{notice.replace(' ', '  ')} {prose(4, 80)}"
        assert [finding.license for finding in scanner.scan(text)] == [name]
    for other in ("You need a license to drive.", "Licensed under the Apache License, Version 1.1.", "licens " * 500):
        assert scanner.scan(other) == []
    rows = document_licenses(spark, save_documents([(1, "Released under the MIT License.", "s"), (2, None, "s")])).collect()
    assert [(row["doc_id"], row["license"], row["start"], row["end"]) for row in rows] == [(1, "MIT", 0, 30)]


def test_licenses_with_much_the_same_wording_are_told_apart():
    scanner = LicenseScanner()
    notices = {name: notice for name, notice in NOTICES if name.endswith("-or-later") or "BSD" in name}

    def found(text):
        return [finding.license for finding in scanner.scan(f"{prose(3, 80)}\n{text} {prose(4, 80)}")]

    gpl = notices["GPL-3.0-or-later"]
    assert found(gpl.replace("version 3", "version 2")) == ["GPL-2.0-or-later"]
    assert found(gpl.replace("GNU", "GNU Affero")) == ["AGPL-3.0-or-later"]
    assert found(gpl.replace("GNU", "GNU Lesser")) == ["LGPL-3.0-or-later"]
    assert found(gpl.replace("This program", "This library")) == ["GPL-3.0-or-later"]
    assert found(gpl.replace("version 3", "version 4")) == []
    apache = max((notice for name, notice in NOTICES if name == "Apache-2.0"), key=len)
    assert found(apache.replace("LICENSE-2.0", "LICENSE-2.0.txt")) == ["Apache-2.0"]
    three = notices["BSD-3-Clause"]  # without numbers
    assert found(three.replace("the copyright holder", "Example Works")) == ["BSD-3-Clause"]
    start, end = three.index("Neither"), three.index("THIS SOFTWARE")
    assert found(three[:start] + three[end:]) == ["BSD-2-Clause"]
    assert found(three[:three.index("Redistributions")]) == ["LicenseRef-BSD"]
    listed = three.replace("Redistributions of", "1. Redistributions of").replace("Redistributions in", "2. Redistributions in")
    assert found(listed.replace("Neither", "3. Neither")) == ["BSD-3-Clause"]


def test_scores_equal_stupid_backoff(spark, odd_documents):
    documents = spark.read.parquet(f"{odd_documents}/documents.parquet").collect()
    words = [re.findall(WORD_PATTERN, row["text"] or "") for row in documents]

    def grams(text):
        return Counter(tuple(text[i:i + n]) for n in (1, 2, 3) for i in range(len(text) - n + 1))

    corpus, total = sum(map(grams, words), Counter()), sum(map(len, words))
    expected = []
    for row, text in zip(documents, words, strict=True):
        own, score = grams(text), 0.0
        for k in range(len(text)):
            factor = 1.0
            for n in range(min(3, k + 1), 0, -1):
                gram = tuple(text[k - n + 1:k + 1])
                others = corpus[gram] - own[gram]
                if n == 1:
                    score += math.log(factor * max(others, 0.5) / max(total - len(text), 1))
                elif others:
                    score += math.log(factor * others / (corpus[gram[:-1]] - own[gram[:-1]]))
                    break
                else:
                    factor *= 0.4
        expected.append((-1 if row["doc_id"] is None else row["doc_id"], score))
    got = [(-1 if r["doc_id"] is None else r["doc_id"], r["log_score"]) for r in document_scores(spark, odd_documents).collect()]
    for a, b in zip(sorted(got), sorted(expected), strict=True):
        assert a == pytest.approx(b)


def test_shared_hashes_never_make_a_score_infinite():
    words, counts = word_hashes([b"one two"])
    unseen = backoff_scores(words, counts, [np.array([1, 1]), np.array([1])], 100)
    shared = backoff_scores(words, counts, [np.array([1, 1]), np.array([2])], 100)  # seen elsewhere, but its context is not
    assert np.isfinite(shared).all() and shared == unseen


def test_ngrams_are_told_apart_by_all_64_bits():
    words = np.array([1, 2], np.uint64) << np.uint64(32)
    assert (_grams(words, np.array([2]), 2) == window_hashes(words, np.array([2]), 2)[0]).all()
    assert _bounds(2).tolist() == [1 << 63]


def test_scans_take_odd_and_empty_tables(spark, odd_documents, save_documents):
    jobs = (document_quality, personal_data_in_documents, document_scores)
    rows = spark.read.parquet(f"{odd_documents}/documents.parquet").count()
    assert [job(spark, odd_documents).count() for job in jobs] == [rows] * 3
    empty = save_documents([])
    assert [job(spark, empty).count() for job in (*jobs, document_licenses)] == [0] * 4


def test_long_lists_of_addresses_take_seconds():
    # Made-up addresses of a mailing list.
    text = " ".join(f"reader{i}@list{i}.example.org" for i in range(100_000))
    spans = find_personal_data(text)
    assert len(spans) == 100_000 and all(span.kind == "email" for span in spans)
