import random
import re

from marquee.llm import licences

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall("".join(c.lower() if c.isascii() else c for c in text or ""))


def plain(text, share=0.8):
    found, places, w = {}, [], words(text)
    for phrase, label in licences.PHRASES.items():
        p = phrase.split()
        at = [i for i in range(len(w)) if w[i:i + len(p)] == p]
        places += at
        if at:
            found[label] = 1.0
    base = sorted(found)
    for block in re.split(r"(?<=[.!?;])\s+|\n\s*\n", text or ""):
        held, matches = set(words(block)), []
        for label, notice in licences.NOTICES:
            want = set(words(notice))
            if len(want & held) >= share * len(want) and want & licences.NAMES <= held:
                matches.append((label, want))
        for label, want in matches:
            if not any(other != label and len(want & more) >= share * len(want) and len(more & held) > len(want & held) for other, more in matches):
                found[label] = max(len(want & held) / len(want), found.get(label, 0))
    return (len(w), len(places), min(places, default=None), max(places, default=None), ",".join(base), ",".join(sorted(found)),
            round(max(found.values(), default=0.0), 9))


def test_other_licences_do_not_match_short_notices(spark):
    texts = {"Released under the BSD License": "", "Released under the MIT License": "mit", "Licensed under CC BY 4.0": "cc-by",
             "Licensed under CC BY-SA 4.0": "cc-by", "Licensed under CC BY-NC 4.0": "cc-by,cc-by-nc",
             "Licensed under the Mozilla License, Version 2.0": "",
             "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.": "cc-by-nc",
             "This work is licensed under a Creative Commons Attribution 4.0 International License.": "cc-by",
             "Permission is hereby granted, free of charge, to any person obtaining a copy of this font software": "ofl",
             "Permission is hereby granted, free of charge, to any person obtaining a copy of this software": "mit"}
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    assert [r["labels"] for r in licences.scan(df).orderBy("doc_id").collect()] == list(texts.values())


def test_matches_brute_force(spark, odd, empty):
    """Made-up texts that hold notices whole, shortened or mixed with other words."""
    rng = random.Random(4)
    texts = [None, "", "CC-BY cc by cc_by", "All rights reserved", "é general PUBLIC\nlicense. Licensed under the license", "under the MIT license"]
    for _ in range(250):
        parts = []
        for _ in range(rng.randint(1, 5)):
            notice = rng.choice(licences.NOTICES)[1].split()
            parts.append(" ".join(w for w in notice if rng.random() > 0.1) + rng.choice(("", ". ", "\n", "\n\n", " or the ", "; ")))
        texts.append("".join(parts))
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    found = {r[0]: (*r[1:7], round(r[7], 9)) for r in licences.scan(df).collect()}
    assert found == {i: plain(t) for i, t in enumerate(texts)}
    assert sorted((str(r[0]), r[1]) for r in licences.scan(odd).collect()) == sorted(
        (str(r["doc_id"]), len(words(r["text"]))) for r in odd.collect())
    assert licences.scan(empty).count() == 0
