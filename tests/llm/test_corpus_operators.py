"""Corpus operators against brute-force versions, round trips and labels, on small texts made up here."""

import collections
import math
import os
import random
import re
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from rivulet.llm import licences, mixing, near_duplicates, packing, quality, quality_rules, term_fingerprints, toxicity
from rivulet.llm.language import identify_language, learn_profiles
from rivulet.llm.tokens import Tokens

WORD = re.compile(r"[^\x20\x09-\x0D]+")
ENGLISH = "the of and to in that was his with for had you not are but from have they which one were all her she there would".split()
GERMAN = "der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als auch es an werden aus er hat dass".split()


def _text(words, n, seed):
    chance = random.Random(seed)
    return " ".join(chance.choice(words) for _ in range(n))


@pytest.fixture(scope="module")
def odd(spark):
    """Made-up rows: nulls, empty and blank texts, repeats, one long text, non-ASCII letters, a clashing column."""
    base = _text(ENGLISH, 120, 1)
    texts = [None, "", " \n\t ", "One.", base, base, base + " more", base.upper(), _text(GERMAN, 90, 2), "é ß ,.! 字",
             _text(ENGLISH, 20000, 3), "a b c d\na b c d\n\na b c d", "x <|endoftext|> y"]
    return spark.createDataFrame([(i, t, 0.5) for i, t in enumerate(texts)], "doc_id bigint, text string, score double").cache()


def _lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def test_near_duplicate_groups_equal_brute_force(odd):
    prints = {}
    for r in odd.collect():
        words = WORD.findall(_lower(r.text))
        runs = [" ".join(words[i:i + 4]) for i in range(max(len(words) - 3, 1))] if words else []
        hashes = [xxhash.xxh64_intdigest(x.encode(), 42) for x in runs]
        prints[r.doc_id] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    group = {i: i for i in prints}
    for _ in prints:
        for i in prints:
            group[i] = min(group[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 4)
    got = near_duplicates.near_duplicate_groups(odd).collect()
    assert {r.doc_id: r.fingerprint % 2**64 for r in got} == prints
    assert {r.doc_id: r.group for r in got} == group


def test_different_texts_under_one_id_stay(spark):
    a, b, c = (_text(words, 120, seed) for words, seed in ((ENGLISH, 1), (GERMAN, 2), (ENGLISH, 3)))
    for rows, kept in (([(1, a), (1, b), (1, b), (2, a), (3, c), (None, a), (None, a)], [(1, a), (1, b), (3, c), (None, a), (None, a)]),
                       ([(2, a), (1, a), (3, b)], [(1, a), (3, b)])):
        documents = spark.createDataFrame(rows, "doc_id bigint, text string")
        found = corpus_pipeline.drop_near_duplicates(spark, documents, "").collect()
        assert sorted(map(tuple, found), key=str) == sorted(kept, key=str)


def test_links_in_a_large_shard_join_what_brute_force_joins():
    chance = np.random.default_rng(4)
    codes = np.unique(np.concatenate([c ^ (np.uint64(1) << chance.integers(0, 64, 40).astype(np.uint64)) for c in chance.integers(0, 2**63, 9).astype(np.uint64)]))
    a, b = near_duplicates.near_links(codes, np.zeros(len(codes), int), 4)
    assert (np.bitwise_count(codes[a] ^ codes[b]) <= 4).all() and len(a) == len(codes) - 9


def test_quality_statistics_equal_brute_force(odd):
    for r in quality_rules.text_statistics(odd).collect():
        text, words = r.text or "", WORD.findall(r.text or "")
        runs = collections.Counter(tuple(words[k:k + 5]) for k in range(len(words) - 4))
        repeated = {k + j for k in range(len(words) - 4) if runs[tuple(words[k:k + 5])] > 1 for j in range(5)}
        lines = [x for x in text.split("\n") if WORD.search(x)]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (
            len(words), sum(map(len, words)), sum(text.count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)), len(repeated))


def test_robust_rules_reject_junk_and_keep_the_rest(spark):
    rows = [(i, _text(ENGLISH + [f"w{i}"], 50 + i, i), "en") for i in range(200)] + [(999, "### ".join(ENGLISH * 3), "en")]
    judged = quality_rules.apply_quality_rules(spark.createDataFrame(rows, "doc_id int, text string, lang string"), ["lang"], ["doc_id"])
    assert [r.doc_id for r in judged.filter("not kept").collect()] == [999]


def test_words_of_small_letters_go_straight_to_the_model():
    tokens = Tokens(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    whole = tokens.tokenizer
    texts = ["the straße añejo", "", "Eclairé ÿ unheardofword the"]
    tokens.tokenizer = SimpleNamespace(model=whole.model)  # cannot encode texts
    ids, begins = tokens.encode(pa.array(texts), 2)
    assert [part.tolist() for part in np.split(ids, begins[1:-1])] == [[*whole.encode(t, add_special_tokens=False).ids, 2] for t in texts]

    tokens.tokenizer = whole
    texts = ["e\u0301clair \u00f7 don't | a|b 12ab ŒUVRE ǆ ß÷ß", "the x\u0301y İ naïve-ness"]
    ids, begins = tokens.encode(pa.array(texts), 2)
    assert [part.tolist() for part in np.split(ids, begins[1:-1])] == [[*whole.encode(t, add_special_tokens=False).ids, 2] for t in texts]


def test_packed_pieces_give_back_every_text(odd):
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    whole = Tokenizer.from_file(path)
    pieces = packing.pack_documents(odd, path, window=256).collect()
    for r in odd.collect():
        own = sorted((p for p in pieces if p.doc_id == r.doc_id), key=lambda p: p.start)
        ids = np.frombuffer(b"".join(p.ids for p in own), "<u4").tolist()
        assert ids == [*whole.encode(r.text or "", add_special_tokens=False).ids, 2]
    places = collections.defaultdict(int)
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert places[p.sequence_id] == p.offset
        places[p.sequence_id] += len(p.ids) // 4
    assert all(n <= 256 and n & (n - 1) == 0 for n in places.values())


def test_languages_of_new_texts(spark, odd):
    rows = [(_text(ws, 60, s), lang) for s in range(20) for ws, lang in ((ENGLISH, "en"), (GERMAN, "de"))]
    profiles = learn_profiles(spark.createDataFrame(rows, "text string, lang string"))
    found = {r.doc_id: r.language for r in identify_language(odd, profiles).collect()}
    assert found[0] == found[1] == found[2] == "und" and found[4] == "en" and found[8] == "de"


def test_classifiers_learn_from_labels(spark, odd):
    # Made-up insults for this test.
    good = [(_text(ENGLISH, 60, s).replace(" that ", ". "), 0) for s in range(60)]
    bad = [(f"{_text(ENGLISH, 40, 100 + s)}. you zounderkite {ENGLISH[s % 9]}. {_text(ENGLISH, 20, s)}", 1) for s in range(20)]
    labelled = spark.createDataFrame(good + bad, "text string, label int")
    new = spark.createDataFrame([(0, _text(ENGLISH, 70, 7)), (1, "it was. such a zounderkite there. and so on"), (2, None)], "doc_id int, text string")
    scored = {r.doc_id: r for r in toxicity.score_toxicity(new, toxicity.fit_sentence_model(labelled)).collect()}
    assert scored[1].toxicity > 0.3 > scored[0].toxicity and scored[2].toxicity == 0
    assert scored[1].offending == ["such a zounderkite there"]
    scores = {r.doc_id: r.quality for r in quality.score_quality(new, quality.fit_margin_model(labelled)).collect()}
    assert scores[1] > scores[0]
    assert quality.score_quality(odd, quality.fit_margin_model(labelled.filter("label = 0"))).count() == odd.count()


def test_rates_meet_target_weights(spark):
    rows = [(i, _text(ENGLISH if i % 4 else GERMAN, 50, i), "en" if i % 4 else "de") for i in range(200)]
    documents = spark.createDataFrame(rows, "doc_id int, text string, lang string")
    domains = mixing.fit_domains(documents, "lang")
    members = mixing.add_memberships(documents, domains).cache()
    rates = mixing.fit_rates(members, domains, {"en": 0.5, "de": 0.5})
    rated = mixing.add_rates(members, rates).collect()
    assert sorted(mixing.add_memberships(documents, domains, rates=rates).collect()) == sorted(rated)
    german = sum(r.rate * r.tokens for r in rated if r.lang == "de")
    assert german / sum(r.rate * r.tokens for r in rated) == pytest.approx(0.5, abs=0.03) and min(r.rate for r in rated) >= 0


def test_rates_meet_the_target_of_a_rare_domain(spark):
    rows = [(i, _text(ENGLISH if i % 100 else GERMAN, 50, i), "en" if i % 100 else "de") for i in range(300)]
    documents = spark.createDataFrame(rows, "doc_id int, text string, lang string")
    domains = mixing.fit_domains(documents, "lang")
    members = mixing.add_memberships(documents, domains).cache()
    for floor in (0.0, 1.0):
        rated = mixing.add_rates(members, mixing.fit_rates(members, domains, {"en": 0.5, "de": 0.5}, floor=floor)).collect()
        german = sum(r.rate * r.tokens for r in rated if r.lang == "de")
        assert german / sum(r.rate * r.tokens for r in rated) == pytest.approx(0.5, abs=0.01)
        assert min(r.rate for r in rated) >= floor
    # No document is of the one domain that is asked for: steps still end.
    only = members.filter("lang = 'en'")
    assert len(mixing.fit_rates(only, domains, {"de": 1.0}, floor=1.0).moves) < 1000


def test_licence_rules_follow_the_order_of_sentences(spark):
    text = ("Redistribution and use in source and binary forms, with or without\nmodification, are permitted provided that:\n"
            "1. Redistributions of source code must retain the above copyright notice.\n"
            "2. Redistributions in binary form must reproduce the above copyright notice.")
    rows = [(0, text), (1, "Licensed under the Apache License, Version 2.0."), (2, None), (3, "no such thing")]
    found = licences.find_licences(spark.createDataFrame(rows, "doc_id int, text string")).collect()
    assert {r.doc_id: r.licences for r in found} == {0: ["BSD-2-Clause"], 1: ["Apache-2.0"], 2: [], 3: []}


def test_every_licence_of_a_text_is_found(spark):
    # Made-up texts that quote licence notices.
    notice = "under the terms of the GNU General Public License as published by\nthe Free Software Foundation; either version {} of the License, or\n(at your option) any later version."
    grant = ("Redistribution and use in source and binary forms, with or without modification, are permitted.\n\n"
             "Redistributions of source code must retain the above copyright notice.\n\n"
             "Redistributions in binary form must reproduce the above copyright notice.\n\n")
    endorse = "Neither the name of the author may be used to endorse or promote products.\n\n"
    expected = {
        "Part one: GNU General Public License version 2. Part two: GNU General Public License version 3.": ["GPL-2", "GPL-3"],
        f"One part is {notice.format(2)}\n\nAnother is {notice.format(3)}": ["GPL-2-or-later", "GPL-3-or-later"],
        "Licensed under the MIT License and the GNU General Public License": ["MIT", "GPL"],
        "Licensed under either of the Apache License, Version 2.0 or the MIT License.": ["MIT", "Apache-2.0"],
        "See the GNU General Public License. It is the GNU General Public License version 2.": ["GPL-2"],
        "Licensed under CC0. Pictures are licensed under CC BY 4.0, sounds are licensed under CC BY SA 4.0.": ["CC-0", "CC-BY-4.0", "CC-BY-SA-4.0"],
        grant + grant + endorse: ["BSD-3-Clause", "BSD-2-Clause"],
        grant + endorse + grant: ["BSD-3-Clause", "BSD-2-Clause"],
        "Licensed under the BSD license.\n\n" + grant + endorse: ["BSD-3-Clause"],
    }
    found = licences.find_licences(spark.createDataFrame([(t,) for t in expected], "text string")).collect()
    assert {r.text: r.licences for r in found} == expected


def test_notices_headings_and_identifiers_name_licences(spark):
    # Made-up texts that quote licence notices, as they stand in source files and licence files.
    expected = {
        "                 Apache License\n           Version 2.0, January 2004\n        http://www.apache.org/licenses/\n\nTERMS": ["Apache-2.0"],
        "# SPDX-License-Identifier: MIT": ["MIT"],
        "// SPDX-License-Identifier: (GPL-2.0-or-later OR BSD-3-Clause)": ["BSD-3-Clause", "GPL-2-or-later"],
        "SPDX-License-Identifier: Apache-2.0\nint main() {}": ["Apache-2.0"],
        "This software is provided 'as-is', without any express or implied warranty.\n1. The origin of this software must not be misrepresented; "
        "you must not claim it.\n2. Altered source versions must be plainly marked as such.": ["Zlib"],
        "2. Altered source versions must be plainly marked as such. No warranty. The origin of this software must not be misrepresented.": [],
        "Boost Software License - Version 1.0 - August 17th, 2003": ["BSL-1.0"],
        "This is not licensed under the MIT License.": [],
        "It is no longer licensed under the MIT License but under the Apache License, Version 2.0.": ["Apache-2.0"],
        "You can redistribute it under the terms of the GNU Lesser General Public\nLicense as published by the Free Software Foundation; either\n"
        "version 2.1 of the License, or (at your option) any later version.": ["LGPL-2.1-or-later"],
        "GNU GENERAL PUBLIC LICENSE\n                       Version 2, June 1991": ["GPL-2"],
        "This tool is licensed under GPLv3+.": ["GPL-3-or-later"],
        "MIT License\n\nCopyright (c) 2020 Nobody": ["MIT"],
        "This font is licensed under the SIL Open Font License, Version 1.1.": ["OFL-1.1"],
        "The licence of the broker was not renewed; a permit is not available under any terms.": [],
    }
    found = licences.find_licences(spark.createDataFrame([(t,) for t in expected], "text string")).collect()
    assert {r.text: r.licences for r in found} == expected


def test_term_fingerprints_tell_copies_from_others(odd):
    made = term_fingerprints.add_term_fingerprint(odd, term_fingerprints.learn_lexicon(odd, least=0, most=1))
    prints = {r.doc_id: r.fingerprint for r in made.collect()}
    assert prints[4] == prints[5] == prints[7] and prints[4] != prints[8] and prints[0] == prints[1]
    pair = made.filter("doc_id = 4").selectExpr("fingerprint a").crossJoin(made.filter("doc_id in (6, 8)").selectExpr("doc_id", "fingerprint b"))
    near = {r.doc_id: r.near for r in pair.select("doc_id", term_fingerprints.likeness(pair.a, pair.b).alias("near")).collect()}
    assert near[6] > near[8]


def test_term_fingerprints_tell_short_texts_apart(spark):
    texts = [f"word{k}" for k in range(200)] + ["", " \n"]
    rows = spark.createDataFrame([(k, t) for k, t in enumerate([*texts, " word7\n"])], "doc_id int, text string")
    made = term_fingerprints.add_term_fingerprint(rows, bytes(term_fingerprints.SLOTS)).cache()
    prints = [r.fingerprint for r in made.orderBy("doc_id").collect()]
    assert len(set(prints[:200])) == 200 and prints[202] == prints[7]
    assert set(prints[200]) == set(prints[201]) == {"0"}
    a, b = made.selectExpr("doc_id a", "fingerprint x"), made.selectExpr("doc_id b", "fingerprint y")
    alike = a.join(b, a.a < b.b).filter(term_fingerprints.likeness(F.col("x"), F.col("y")) == 1).select("a", "b").collect()
    assert sorted(map(tuple, alike)) == [(7, 202), (200, 201)]


def test_term_fingerprints_recognise_half_of_a_text(spark):
    # Made-up texts of 5 to 500 words; the second half of each is replaced by other words.
    words = [f"w{k}" for k in range(5000)]
    rows = []
    for k in range(150):
        size = 5 + k * 500 // 150
        own, other = _text(words, size, k), _text(words, size, 1000 + k)
        rows.append((k, own, own[:len(own) // 2] + " " + other[len(own) // 2:], other))
    made = spark.createDataFrame(rows, "doc_id int, own string, edited string, other string")
    for name in ("own", "edited", "other"):
        made = term_fingerprints.add_term_fingerprint(made, bytes(term_fingerprints.SLOTS), name, f"{name}_print")
    near = made.select(term_fingerprints.likeness(F.col("own_print"), F.col("edited_print")).alias("edited"),
                       term_fingerprints.likeness(F.col("own_print"), F.col("other_print")).alias("other")).collect()
    assert sum(r.edited > r.other for r in near) >= 0.93 * len(near)
    assert all(0 <= r.other <= r.edited + 0.3 <= 1.3 for r in near)


def test_empty_tables(odd):
    none = odd.limit(0)
    assert near_duplicates.near_duplicate_groups(none).count() == 0
    assert quality_rules.apply_quality_rules(none, [], ["doc_id"]).count() == 0
    assert packing.pack_documents(none, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")).count() == 0
