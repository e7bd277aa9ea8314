"""License phrases and notices against a plain search."""

from __future__ import annotations

import random
import re

from orderlens.llm import licenses


def plain_search(text: str | None) -> tuple:
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m.group().lower(), text or ""))
    places, labels = [], set()
    for phrase, label in licenses.PHRASES.items():
        parts = phrase.split()
        found = [k for k in range(len(words)) if words[k : k + len(parts)] == parts]
        places += found
        labels |= {label} if found else set()
    return len(words), len(places), min(places, default=None), max(places, default=None), ",".join(sorted(labels))


def plain_similar(text: str | None) -> set[str]:
    labels, text = set(), (text or "").lower()
    blocks = [re.sub(licenses.SEPARATORS, " ", s).split() for s in re.split(licenses.SENTENCE_ENDS, text)]
    for sentence in re.split(r"[.!?;]+\s", text):
        words = re.sub(licenses.SEPARATORS, " ", sentence).split()
        if re.search(r"[\r\n]", sentence.strip()):
            blocks += [words[k : k + licenses.RUN_WORDS] for k in range(0, len(words), licenses.RUN_STEP)]
    for held in map(set, blocks):
        for notice, label in licenses.TEMPLATES:
            words = set(licenses._words(notice))
            if len(held & words) >= licenses.CONTAINED * len(words):
                labels.add(label)
    return labels


def test_search_and_join_equal_the_plain_versions(make_docs):
    draw = random.Random(1)
    notices = [re.findall(r"\w+|\W+", text) for text, _ in licenses.TEMPLATES]
    texts = ["CC BY, cc by cc-by", "All\nrights reserved", "Général Public License", "general public licenses"]
    for _ in range(300):
        notice = [p for p in draw.choice(notices) if draw.random() > 0.08]
        extra = draw.choices(["the", "license", "é", "!!", "\n", ". ", "cc", "by", "rights"], k=6)
        texts.append(" ".join(extra[:3]) + " " + "".join(notice).upper() + " ".join(extra[3:]))
    rows = {r.doc_id: r for r in licenses.find_licenses(make_docs(texts)).collect()}
    for k, text in enumerate(texts):
        r = rows[k]
        assert (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) == plain_search(text), text
        expected = plain_similar(text) | set(filter(None, r.base_labels.split(",")))
        assert set(filter(None, r.labels.split(","))) == expected, text
        assert 0 <= r.score <= 1 and (r.score >= licenses.CONTAINED) == bool(expected)


def test_notices_wrapped_over_lines_are_found(make_docs):
    bsd = """# Redistribution and use in source and binary forms, with or without
# modification, are permitted provided that the following conditions
# are met:"""
    gpl = """ * This program is free software: you can redistribute it and/or modify
 * it under the terms of the GNU General Public License as published by"""
    narrow = "\n".join("Permission is hereby granted, free of charge, to any person obtaining a copy of this software".split())
    far = "a line of other words\n" * 40 + bsd
    found = {r.doc_id: r.labels for r in licenses.find_licenses(make_docs([bsd, gpl, narrow, far])).collect()}
    assert found == {0: "bsd", 1: "gpl,gpl-notice", 2: "mit", 3: "bsd"}


def test_odd_documents(odd_docs, no_docs):
    rows = licenses.find_licenses(odd_docs).collect()
    texts = {r.doc_id: r.text for r in odd_docs.collect()}
    assert len(rows) == odd_docs.count()
    assert all((r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) == plain_search(texts[r.doc_id]) for r in rows)
    assert licenses.find_licenses(no_docs).count() == 0


def test_the_plan_has_no_python(make_docs):
    plan = licenses.find_licenses(make_docs(["MIT"]))._jdf.queryExecution().toString()
    assert not re.search("Python|Pandas|Arrow", plan)
