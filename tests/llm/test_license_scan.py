"""License phrases against a plain search, and templates with their optional and replaceable regions."""

from __future__ import annotations

import random
import re

from loadsight.llm import license_scan
from loadsight.llm.license_scan import TokenAutomaton, words_of


def brute_places(text: str | None) -> list[tuple[int, str]]:
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
    phrases = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}
    return sorted((i, label) for p, label in phrases.items() for i in range(len(words)) if words[i:i + len(p.split())] == p.split())


def test_phrases_equal_a_plain_search(spark, tmp_path):
    rng = random.Random(1)
    parts = ["All", "rights", "reserved.", "CC", "BY", "cc-by", "GNU General Public License, version 3", "É", "x", "cc", "\n", "--"]
    texts = [None, "", "...", "all rights reserved", "CC BY CC BY CC", "ALL RIGHTS RESERVED" + " x" * 50000]
    texts += [" ".join(rng.choices(parts, k=rng.randrange(30))) for _ in range(200)]
    rows = [(i, t, "x") for i, t in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, labels string").write.parquet(str(tmp_path / "documents.parquet"))
    found = license_scan.document_licenses(spark, str(tmp_path)).collect()
    assert len(found) == len(texts)
    for row in found:
        places = brute_places(texts[row.doc_id])
        at = [i for i, _ in places]
        assert row.n_words == len(words_of(texts[row.doc_id])) and row.n_base == len(places)
        assert (row.first_word, row.last_word) == ((min(at), max(at)) if at else (None, None))
        assert row.base_labels == ",".join(sorted({label for _, label in places}))
        assert set(filter(None, row.base_labels.split(","))) <= set(row.labels.split(","))
        assert 0 <= row.score <= 1
    assert next(r.score for r in found if r.doc_id == 3) == 1.0


def test_mandatory_wording_must_match_exactly():
    template = TokenAutomaton("x", "Use of <<any 3>> is <<optional>>hereby <<optional>>and forever<</optional>><</optional>> granted")
    accepted = ["use of it is granted", "USE OF: the red tool is hereby granted!", "use of is hereby and forever granted",
                "use of is is granted"]
    refused = ["use of the big red tool is granted", "use of it is and forever granted", "use it is granted", "use of it is"]
    assert all(template.match(words_of(x), 0) == len(words_of(x)) for x in accepted)
    assert all(template.match(words_of(x), 0) is None for x in refused)


def test_license_texts_and_notices():
    scanner = license_scan.LicenseScanner()
    full = re.sub("<<any 1>>", "*", dict(license_scan.TEMPLATES[:3])["bsd-3-clause"])
    full = full.replace("<<any 12>>", "the copyright holder")
    assert [x[0] for x in scanner.scan("Copyright 2020 Someone\n" + full)[2]] == ["bsd-3-clause"]
    assert not scanner.scan(full.replace("binary form must", "binary form may"))[2]
    notices = {"Licensed under the Apache License, Version 2.0.": "apache-2.0", "Released under the MIT License.": "mit",
               "licensed under the GNU General Public License, version 3.": "gpl-3.0", "Licensed under CC BY-NC 4.0.": "cc-by-nc-4.0"}
    for text, label in notices.items():
        assert [x[0] for x in scanner.scan(f"Some prose. {text} More prose.")[2]] == [label]


def test_standard_notices():
    gpl = """This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public
        License as published by the Free Software Foundation, either version {} of the License, or (at your option) any later
        version."""
    only = """you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the
        Free Software Foundation; version 2 of the License."""
    older = gpl.replace("either version", "either\n# version")
    creative = "This work is licensed under a Creative Commons {} 4.0 International License."
    notices = {gpl.format(3): "gpl-3.0", older.format(2): "gpl-2.0", only: "gpl-2.0",
               creative.format("Attribution"): "cc-by-4.0", creative.format("Attribution-NonCommercial"): "cc-by-nc-4.0",
               creative.format("Attribution-ShareAlike"): "cc-by-sa-4.0",
               "licensed under the Creative Commons Attribution 4.0 International License": "cc-by-4.0"}
    scanner = license_scan.LicenseScanner()
    for text, label in notices.items():
        assert [x[0] for x in scanner.scan(text)[2]] == [label]


def test_liability_clauses_are_mandatory():
    scanner = license_scan.LicenseScanner()
    for label in ("bsd-2-clause", "bsd-3-clause", "isc"):
        text = re.sub("<<any 12?>>", "*", dict(license_scan.TEMPLATES)[label])
        assert scanner.scan(text)[2] == [(label, 0, len(words_of(text)))]
        assert not scanner.scan(text[:text.index("IN NO EVENT")])[2]
        assert not scanner.scan(text.replace("IN NO EVENT", "IN ANY EVENT"))[2]
