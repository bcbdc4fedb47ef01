"""Line dedup, phrase mining and the audit of sources against plain Python versions of their rules."""

import re
from collections import Counter, defaultdict

import pytest

from rivulet.llm import phrases as phrase_mining
from rivulet.llm import source_divergence
from rivulet.llm.line_runs import LineRuns, drop_shared_lines
from rivulet.llm.phrases import mine_phrases
from rivulet.llm.source_divergence import audit_sources

SCHEMA = "doc_id bigint, text string, lang string, source string, n_lines string, value int"
NOTICE = "All rights reserved, see the imprint of this site"
FOOTER = "Subscribe to our weekly letter – no cost, no ads"

# Texts made up for these tests: shared lines in other case and with blanks around them, nulls, empty texts, copies.
TEXTS = [
    None, "", "\n\n", "one two three", f"{NOTICE}\nred apples. Red apples!",
    f"  {NOTICE.upper()}\t\nred apples\n{FOOTER}", f"{NOTICE}\n{NOTICE}\nÉtude Étude", f"x\n{FOOTER}\r\ny\n",
    f"{NOTICE}\r\nred\tapples  and pears", FOOTER, f"{FOOTER}\n{NOTICE}", "red apples and pears; red apples and pears",
    "red apples and pears; red apples and pears", f"{FOOTER}\n", "word " * 3000, f"{FOOTER}\n" * 400,
]


def rows():
    out = []
    for i in range(96):
        lang = [None, "de", "en", "en", ""][i % 5]
        out.append((i * 3 - 7, TEXTS[i * 5 % len(TEXTS)], lang, [None, "a", "b", "é"][i % 7 % 4], "kept out", i))
    return out


@pytest.fixture(scope="module")
def documents(spark):
    return spark.createDataFrame(rows(), SCHEMA).repartition(5)


def lower(text):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")


def without_shared_lines(texts, min_documents):
    """Per document: number of lines, dropped lines, and the text that stays."""
    holders = defaultdict(set)
    for doc_id, text in texts:
        for line in (text or "").split("\n"):
            holders[lower(line).strip(" \t\n\v\f\r")].add(doc_id)
    out = {}
    for doc_id, text in texts:
        lines = (text or "").split("\n")
        kept = []
        for line in lines:
            key = lower(line).strip(" \t\n\v\f\r")
            if len(key) < 40 or len(holders[key]) < min_documents or max(holders[key]) == doc_id:
                kept.append(line)
        out[doc_id] = (len(lines), len(lines) - len(kept), "\n".join(kept))
    return out


@pytest.mark.parametrize("batches, min_documents", [(1, 5), (7, 2), (4, 60)])
def test_lines_shared_by_many_documents_stay_in_the_last(documents, batches, min_documents):
    kept = drop_shared_lines(documents, batches=batches, min_documents=min_documents)
    assert kept.columns == ["doc_id", "text", "lang", "source", "value", "n_lines", "n_dropped", "kept_text"]
    found = {r.doc_id: (r.n_lines, r.n_dropped, r.kept_text) for r in kept.collect()}
    assert found == without_shared_lines([r[:2] for r in rows()], min_documents)


def test_rows_without_an_id_count_as_one_document(spark):
    texts = [(None, NOTICE), (None, NOTICE), (None, f"{NOTICE}\nx"), (1, NOTICE), (2, NOTICE), (2, f"y\n{NOTICE}")]
    documents = spark.createDataFrame(texts, "doc_id bigint, text string")
    three = sorted((r.doc_id or 0, r.kept_text) for r in drop_shared_lines(documents, min_documents=3).collect())
    assert three == [(0, ""), (0, ""), (0, "x"), (1, ""), (2, NOTICE), (2, f"y\n{NOTICE}")]
    assert all(r.n_dropped == 0 for r in drop_shared_lines(documents, min_documents=4).collect())


def test_runs_are_merged_by_level_and_hold_every_hash_once(spark, scratch):
    index = LineRuns(spark, scratch, buckets=3, fanout=3)
    for batch in range(7):
        hashes = spark.range(batch * 50, batch * 50 + 100).selectExpr("id * 7919 as hash_a", "cast(id as int) as hash_b")
        index.add(index.write(index.unseen(hashes)))
    assert [len(level) for level in index.levels] == [1, 2]
    held = [r.hash_b for run in index.runs() for r in run.collect()]
    assert sorted(held) == list(range(400))


def phrases(texts, min_count, longest, cover, top):
    counts, total = defaultdict(Counter), Counter()
    for lang, text in texts:
        lang = "und" if lang is None else lang
        for piece in re.split("[.,;:!?\n\v\f\r]", lower(text)):
            words = re.findall("[^ \t]+", piece)
            total[lang] += len(words)
            counts[lang].update(tuple(words[i:i + k]) for k in range(1, longest + 1) for i in range(len(words) - k + 1))
    out = []
    for lang, f in counts.items():
        known = {p: a for p, a in f.items() if len(p) > 1 and a >= min_count}
        covered = {q[i:j] for q, b in known.items() for i in range(len(q)) for j in range(i + 2, len(q) + 1)
                   if j - i < len(q) and 100 * b >= cover * known[q[i:j]]}
        scored = []
        for p, a in known.items():
            if p not in covered:
                score, k = min((1000 * a * total[lang] // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out += [(lang, i + 1, p.decode(), -a, l, r, total[lang], -score)
                for i, (score, a, p, l, r) in enumerate(sorted(scored)[:top])]
    return sorted(out)


@pytest.mark.parametrize("min_count, longest, cover, top", [(3, 5, 100, 2000), (2, 3, 60, 4)])
def test_phrases_equal_a_count_of_all_word_runs(documents, min_count, longest, cover, top):
    found = sorted(map(tuple, mine_phrases(documents, min_count=min_count, longest=longest, cover=cover, top=top).collect()))
    assert found == phrases([(r[2], r[1]) for r in rows()], min_count, longest, cover, top)
    assert found


def audit(texts, min_documents):
    holders, counts = defaultdict(Counter), defaultdict(Counter)
    for lang, source, text in texts:
        terms = re.findall("[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lower(text))
        holders[lang].update(set(terms))
        counts[lang, source].update(terms)
    out = []
    for lang in holders.keys() | {lang for lang, _, _ in texts}:
        kept = [t for t, n in holders[lang].items() if n >= min_documents]
        sources = [s for other, s in counts if other == lang]

        def shares(count):
            return {t: 1 + 10**9 * (count[t] + 2) // (sum(count[k] for k in kept) + 2 * len(kept)) for t in kept}

        def apart(p, q):
            return (p - q) ** 2 // (p + q)

        share = {s: shares(counts[lang, s]) for s in sources}
        whole = shares(sum((counts[lang, s] for s in sources), Counter()))
        for s in sources:
            pairs = [(-sum(apart(share[s][t], share[o][t]) for t in kept), o.encode()) for o in sources if o != s]
            terms = [(-apart(share[s][t], whole[t]), t.encode()) for t in kept if counts[lang, s][t] and share[s][t] > whole[t]]
            for part, items in (("pair", sorted(pairs)), ("term", sorted(terms)[:10])):
                out += [(lang, s, part, item.decode(), -value, i + 1) for i, (value, item) in enumerate(items)]
    return sorted(out)


@pytest.mark.parametrize("min_documents", [1, 10, 1000])
def test_source_audit_equals_the_rule_over_all_terms(documents, min_documents):
    found = sorted(map(tuple, audit_sources(documents, min_documents=min_documents).collect()))
    assert found == audit([(r[2] or "", r[3] or "", r[1]) for r in rows()], min_documents)


def test_only_texts_with_copies_are_moved(spark, monkeypatch):
    moved = []
    collapse = source_divergence.collapse_copies
    monkeypatch.setattr(source_divergence, "collapse_copies", lambda texts: moved.extend(r.text for r in texts.collect()) or collapse(texts))
    texts = [("en", "a", "red apples"), ("en", "b", "red apples"), ("en", "a", "pears"), ("de", "a", "pears")]
    counts = source_divergence.term_counts(spark.createDataFrame(texts, "lang string, source string, text string"))
    assert moved == ["red apples"] * 2
    assert sorted(map(tuple, counts.collect())) == sorted(
        [("en", s, t, 1, 1) for s in "ab" for t in ("apples", "red")] + [("en", "a", "pears", 1, 1), ("de", "a", "pears", 1, 1)])


def test_single_words_are_not_kept_as_a_table(spark, monkeypatch):
    kept = []

    def save(df, job):
        if job == "phrase_occurrences":
            kept.append(df.count())
        return df

    monkeypatch.setattr(phrase_mining, "saved", save)
    # Both words are frequent, and no pair of them is.
    texts = spark.createDataFrame([("en", "red. apples. red, apples. red")], "lang string, text string")
    assert mine_phrases(texts, min_count=2, longest=3).count() == 0
    assert kept and not any(kept)


def test_rare_phrases_with_frequent_parts_are_not_counted_one_by_one(spark):
    # Every part occurs 40 times or more. Joined, one pair does so as well, and 1600 pairs occur once each.
    first, last = ([hash_of * 0x9E3779B97F4A7C15 % 2**64 - 2**63 for hash_of in numbers] for numbers in (range(1, 42), range(101, 142)))
    pairs = [(a, b) for a in first[1:] for b in last[1:]] + [(first[0], last[0])] * 40
    relation = spark.createDataFrame([([2, 1], list(pair)) for pair in pairs], phrase_mining.RELATION)
    found = {(r.left, r.right): r.n for r in phrase_mining.count_pairs(relation, phrase_mining.slots_for(len(pairs)), 40).collect()}
    assert found[first[0], last[0]] == 40
    assert len(found) < 10


def test_empty_tables_give_no_rows(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert drop_shared_lines(empty).count() == mine_phrases(empty).count() == audit_sources(empty).count() == 0
