"""Each licence's notice gives its own label, and no other; base columns equal a plain count."""

import random
import re

import pytest

from chainlake.llm.license_scan import PHRASES, scan_licenses

NOTICES = {
    "Licensed under the Apache License, Version 2.0 (the License)": "apache-2",
    "Licensed under the Mozilla Public License, Version 2.0": "mpl-2",
    "This Source Code Form is subject to the terms of the\nMozilla Public License, v. 2.0.": "mpl-2",
    "This work is licensed under a Creative Commons Attribution 4.0 International License": "cc-by",
    "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License": "cc-by-sa",
    "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License": "cc-by-nc",
    "This work is licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License": "cc-by-nc-sa",
    "Licensed under CC BY-NC 4.0": "cc-by-nc",
    "Released under the MIT License.": "mit",
    "you can redistribute it and/or modify it\nunder the terms of the GNU General Public License": "gpl",
    "you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License": "",
    "The report was released under the new license terms": "",
    "You may not use this file except in compliance with the License": "",
    "Licensed under the Apache License, Version 1.1": "",
}


@pytest.mark.parametrize("around", ["{}", "some words before it {} and a few more words after it"])
def test_a_notice_gives_its_own_label(spark, around):
    docs = spark.createDataFrame([(i, around.format(text)) for i, text in enumerate(NOTICES)], "doc_id long, text string")
    found = {r.doc_id: r.labels for r in scan_licenses(docs).collect()}
    assert [found[i] for i in range(len(NOTICES))] == list(NOTICES.values())


def test_base_columns_equal_a_plain_count(spark):
    rng = random.Random(6)
    parts = [*PHRASES, "under the MIT", "license", "CC-by--NC", "é", "apache", "2", "x\ny", "--"]
    texts = [None, "", *(rng.choice(" -\n").join(rng.choices(parts, k=rng.randrange(1, 9))) for _ in range(300))]
    out = {r.doc_id: r for r in scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    for i, text in enumerate(texts):
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        words = re.findall("[^\\x00-\\x2F\\x3A-\\x60\\x7B-\\x7F]+", lower)
        places = [(k, label) for p, label in PHRASES.items() for k in range(len(words)) if words[k : k + len(p.split())] == p.split()]
        starts = [k for k, _ in places]
        got = (out[i].n_words, out[i].n_base, out[i].first_word, out[i].last_word, out[i].base_labels)
        assert got == (len(words), len(places), min(starts, default=None), max(starts, default=None), ",".join(sorted({x for _, x in places})))
