"""Corpus operators against brute force, on small rows that the tests make up."""

import itertools
import math
import os
import random
import re
from collections import Counter
from zlib import crc32

import numpy as np
import pytest
import zstandard
from pyspark.sql import functions as F

from ledgerline.llm import (
    chat_format,
    language_model,
    license_scan,
    line_rules,
    mixing,
    packing,
    quality,
    simhash,
    sketches,
    url_trust,
)
from ledgerline.llm.components import components

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, row string, size int"


def made_up_texts(n: int, seed: int = 1) -> list[str]:
    draw = random.Random(seed)
    words = ["".join(draw.choices("abcdeimnorst", k=draw.randint(2, 7))) for _ in range(400)]
    return ["\n".join(" ".join(draw.choices(words, k=draw.randint(3, 12))) for _ in range(draw.randint(1, 8))) for _ in range(n)]


@pytest.fixture(scope="module")
def texts():
    """Ordinary texts, copies, near copies, blanks and one very long text."""
    found = made_up_texts(60)
    return [*found, *found[:10], *(t + " x" for t in found[:5]), "", " \t\n", None, "word", " ".join(made_up_texts(400, 2))]


@pytest.fixture(scope="module")
def docs(spark, texts):
    """The texts with columns whose names the operators use themselves, a null source, and a repeated row."""
    rows = [(i, t, "en", [None, "a", "b", "a"][i % 4], len(t or ""), "r", 1) for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[3], (None, "no id", None, None, None, None, None)], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def nothing(docs):
    return docs.where("false")


STAGES = [quality.good_documents, line_rules.documents_by_rules, simhash.one_of_each_group, mixing.mixed_documents, packing.packed_documents]


@pytest.mark.parametrize("stage", STAGES, ids=lambda s: s.__name__)
def test_stages_take_odd_and_empty_tables(spark, docs, nothing, tmp_path, stage):
    # Made-up labels: one document has both, one id is missing, one label is unknown.
    labels = [(i, i % 2) for i in range(40)] + [(3, 0), (None, 1), (5, None), (7, 9), (9999, 1)]
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    out = stage(spark, docs, str(tmp_path))
    assert out.count() > 0
    assert stage is packing.packed_documents or out.columns == docs.columns
    assert stage(spark, nothing, str(tmp_path)).count() == 0


# Simhash


def test_anchors_are_code_words_and_every_close_pair_meets():
    draw = np.random.default_rng(5)
    prints = draw.integers(-(1 << 63), (1 << 63) - 1, 200)
    at, anchor = simhash.anchors(prints)
    half = (1 << 23) - 1
    assert not simhash.syndromes(anchor & half).any() and not simhash.syndromes(anchor >> 23).any()
    homes = anchor[:200]
    reach = {(i, a) for i, a in zip(at.tolist(), anchor.tolist())}
    for a, b in itertools.combinations_with_replacement(range(64), 2):
        i = int(draw.integers(200))
        other = np.array([prints[i]]) ^ (np.array([1 << a | 1 << b], dtype=np.uint64).view(np.int64))
        assert homes[i] in simhash.anchors(other)[1]
    assert all((i, h) in reach for i, h in enumerate(homes.tolist()))


def test_near_groups_match_all_pairs(docs):
    rows = simhash.near_groups(docs.where("doc_id is not null")).select("doc_id", "print", "component_id").toPandas()
    prints, group = rows["print"].to_numpy(), list(range(len(rows)))
    for _ in range(len(rows)):
        for i, j in itertools.combinations(range(len(rows)), 2):
            if int(prints[i] ^ prints[j]) & ((1 << 64) - 1) and (int(prints[i] ^ prints[j]) & ((1 << 64) - 1)).bit_count() > 2:
                continue
            group[i] = group[j] = min(group[i], group[j])
        if all(group[g] == g for g in group):
            break
    least = {g: min(rows.doc_id[i] for i in range(len(rows)) if group[i] == g) for g in set(group)}
    assert [least[g] for g in group] == rows.component_id.tolist()
    assert rows["print"][rows.doc_id == 75].tolist() == [0]


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101)], "a long, b long")
    assert {r.node: r.root for r in components(links).collect()} == {**dict.fromkeys(range(41), 0), 100: 100, 101: 100}


# Mixing


def test_knapsack_finds_the_nearest_sum():
    draw = random.Random(3)
    for _ in range(60):
        sizes, counts = draw.sample(range(2, 40), 4), [draw.randint(0, 3) for _ in range(4)]
        budget = draw.randint(0, 90)
        taken = mixing.knapsack(sizes, counts, budget)
        sums = [sum(s * k for s, k in zip(sizes, c)) for c in itertools.product(*(range(n + 1) for n in counts))]
        assert all(0 <= t <= n for t, n in zip(taken, counts))
        assert abs(int(np.dot(taken, sizes)) - budget) == min(abs(s - budget) for s in sums)


def test_mix_comes_near_its_targets(docs):
    mixed = mixing.mix_sources(docs).select("row.source", "size", "source_size", "target", "copies").toPandas()
    taken = [mixing.mix_sources(d).select("row.doc_id", "copies").fillna(-1).toPandas().value_counts().to_dict() for d in (docs, docs.repartition(7))]
    assert taken[0] == taken[1]
    assert mixed.copies.between(0, 3).all()
    for _, own in mixed.groupby("source", dropna=False):
        assert own["size"].sum() == own.source_size.iloc[0]
        assert abs((own["size"] * own.copies).sum() - own.target.iloc[0]) <= own["size"].max() / 2
        assert own.target.iloc[0] <= 3 * own.source_size.iloc[0] + 1e-6
    assert mixed.groupby("source", dropna=False).target.first().sum() == pytest.approx(mixed["size"].sum())


def test_targets_stop_at_three_times_the_source(spark):
    sources = spark.createDataFrame([("a", 10, 5.0), ("b", 500, 2.0), ("c", 90, 1.0)], "source string, source_size long, weight double")
    found = {r.source: r.target for r in mixing.source_targets(sources, 3).collect()}
    assert found == pytest.approx({"a": 30, "b": 380, "c": 190})


# Packing


def test_pieces_make_up_every_document(spark, docs, texts):
    tokenizers = pytest.importorskip("tokenizers")
    tokenizer = tokenizers.Tokenizer.from_file(packing.default_tokenizer())
    odd = ["It's ONE-two, naïve Ünï ǅ x y é İstanbul <|endoftext|> 12 a.b. don't!?", "　wide\x1cspace"]
    extra = spark.createDataFrame([(1000 + i, t) for i, t in enumerate(odd)], "doc_id long, text string")
    rows = docs.where("doc_id is not null").select("doc_id", "text").distinct().union(extra)
    packed = packing.pack_documents(rows, packing.default_tokenizer(), size=256, open_sequences=4).toPandas()
    for doc_id, text in [*enumerate(texts), *((1000 + i, t) for i, t in enumerate(odd))]:
        own = packed[packed.doc_id == doc_id].sort_values("start")
        ids = np.frombuffer(b"".join(own.ids), dtype="<u4").tolist()
        assert ids == [*tokenizer.encode(text or "", add_special_tokens=False).ids, packing.END_ID]
        assert own.start.tolist() == [0, *own.length.cumsum()[:-1]] and set(own.doc_tokens) == {len(ids)}
    for _, own in packed.sort_values("offset").groupby("sequence_id"):
        assert own.offset.tolist() == [0, *own.length.cumsum()[:-1]] and own.length.sum() <= 256
    assert packed.length.sum() > 0.9 * 256 * packed.sequence_id.nunique()


# Quality


def test_compression_tells_held_out_texts_apart(spark):
    good = made_up_texts(300)
    bad = [" ".join(w.upper() + "!!" for w in t.split()) for t in made_up_texts(300, 9)]
    rows = [(i, t, int(i < 300)) for i, t in enumerate(good + bad)]
    table = spark.createDataFrame([*rows, (900, None, None), (901, "", 1)], "doc_id long, text string, quality int")
    model = quality.fit_quality(table, table, F.col("doc_id") % 4 != 0)
    held = table.where("doc_id % 4 = 0 and doc_id < 900").select("quality", quality.score_column(model).alias("score")).toPandas()
    assert ((held.score >= 0.5) == (held.quality == 1)).mean() > 0.95
    assert table.select(quality.score_column(model).alias("s")).where("s between 0 and 1").count() == 602
    unlabelled = quality.fit_quality(table, table.where("false"))
    assert unlabelled.score("any text") == 0.5


@pytest.mark.parametrize("n", [8, 9, 5000])
def test_dictionaries_see_whole_texts(monkeypatch, n):
    seen = []

    def refuse(_, pieces, **_options):
        seen.extend(pieces)
        raise zstandard.ZstdError("too little")

    monkeypatch.setattr(quality.zstandard, "train_dictionary", refuse)
    text = "".join(f"{i:06d}" for i in range(n * quality.BLOCK_BYTES // 6))
    assert quality.train_dictionary([text, "", "é"]) == (text + "é").encode()[-quality.DICTIONARY_BYTES :]
    assert b"".join(seen) == (text + "é").encode()


def test_each_label_has_a_dictionary_of_its_own(spark):
    rows = spark.createDataFrame([(1, "fine", 5), (0, None, 1), (0, "bad", 2), (1, "more ", 4)], "quality int, text string, draw long")
    assert quality.train_dictionaries(rows) == {1: b"more fine", 0: b"bad"}


def test_score_follows_from_the_compressed_sizes():
    good, bad = b"a quiet day by the sea " * 9, b"BUY NOW!! CHEAP!! " * 9
    model = quality.QualityModel(good, bad, (0.2, 1.5, -0.7))

    def size(text, dictionary):
        octets, data = text.encode(), zstandard.ZstdCompressionDict(dictionary)
        press = zstandard.ZstdCompressor(level=3, dict_data=data, write_content_size=False, write_dict_id=False)
        return sum(len(press.compress(octets[at : at + quality.BLOCK_BYTES])) for at in range(0, len(octets), quality.BLOCK_BYTES))

    for text in ("a quiet day by the sea", "BUY NOW!! CHEAP!! " * 3, "é" * 5000, " ".join(made_up_texts(30))):
        n = len(text.encode())
        share = max(-1, min(1, 10 * (size(text, bad) - size(text, good)) / n))
        assert model.score(text) == pytest.approx(1 / (1 + math.exp(-(0.2 + 1.5 * share - 0.7 * min(1, size(text, good) / n)))))


# Rules


def test_measures_match_their_definitions():
    text = "a b c d e f\na b c d e g\n\n# x\na b c d e g\n"
    words = text.split()
    windows = Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4))
    covered = {i + k for i in range(len(words) - 4) if windows[tuple(words[i : i + 5])] > 1 for k in range(5)}
    assert line_rules.measure(text)[:5] == (20, 20, 1, 1, len(covered))
    assert line_rules.measure("")[:5] == (0, 0, 0, 0, 0)


def test_common_lines_go_and_copies_stay(spark):
    own = [t.replace("\n", " ") + " end\n" + u.replace("\n", " ") for t, u in zip(made_up_texts(40, 5), made_up_texts(40, 6))]
    rows = [(i, f"Read  our NOTICE today\n{t}", "host") for i, t in enumerate(own)]
    copies = [(100 + i, own[0] + "\n" + own[1], "host") for i in range(30)]
    empty = [(200, "read our notice today\n" + "one two three four five six seven", "other")]
    docs = spark.createDataFrame(rows + copies + empty, "doc_id long, text string, source string")
    kept = {r.doc_id: r.text for r in line_rules.documents_by_rules(spark, docs, "").collect()}
    assert set(kept) == {i for i, t, _ in rows + copies + empty if not line_rules.measure(t)[4] * 5 > len(t.split())}
    assert kept[3] == own[3] and kept[100] == copies[0][1] and kept[200] == empty[0][1]


def test_every_menu_line_of_a_small_host_is_common(spark):
    menu = [f"menu entry {i}" for i in range(20)]
    pages = [(i, "\n".join([*menu, f"page {i} has a line of its own"]), "host") for i in range(30)]
    lines = "array<struct<line: long, words: long>>"
    measured = spark.createDataFrame([(host, line_rules.measure(text)[5]) for _, text, host in pages], f"host string, lines {lines}")
    found = {r.line for r in line_rules.common_lines(measured).collect()}
    assert found == {line_rules.measure(line)[5][0][0] for line in menu}
    assert not any(r.kept for r in line_rules.judge_documents(spark.createDataFrame(pages, "doc_id long, text string, source string")).collect())


# Sketches


def test_sketches_estimate_containment_and_merge(spark):
    long = " ".join(made_up_texts(300, 4))
    part = " ".join(long.split()[500:2500])
    row = spark.createDataFrame([(long, part, "some other text of a few words here", None, "")], "a string, b string, c string, d string, e string")
    s = {c: sketches.sketch(F.col(c)) for c in "abcde"}
    found = row.select(
        sketches.containment(s["a"], s["b"]), sketches.containment(s["a"], s["c"]), sketches.containment(s["d"], s["e"]),
        F.size(sketches.merged(s["a"], s["b"])) - F.size(s["a"]["hashes"]), F.size(s["a"]["hashes"]),
    ).first()
    assert found[0] == 1 and found[1] == 0 and found[2] == 1 and found[3] == 0
    assert found[4] == pytest.approx(len({tuple(long.split()[i : i + 5]) for i in range(len(long.split()) - 4)}) / 4, rel=0.15)


# URLs


def test_the_larger_of_trust_and_distrust_decides(spark):
    paths = {"worse.com": ["de", "de", "de", "fr", "fr", "x"], "better.com": ["de", "de", "fr", "fr", "fr", "x"], "even.com": ["de", "fr", "x"]}
    pages = [(i, f"http://{host}/{path}/", "") for host, own in paths.items() for i, path in enumerate(own)]
    judged = url_trust.judge_urls(spark.createDataFrame(pages, "page_id long, url string, html string"))
    assert {r.host: r.verdict for r in judged.where("rule is null").collect()} == {"worse.com": "block", "better.com": "allow", "even.com": "allow"}


def test_trust_and_distrust_follow_links(spark):
    def page(i, url, *links):
        return i, url, " ".join(f'<a class=x href="{link}">x</a>' for link in links)

    pages = spark.createDataFrame(
        [
            page(1, "https://Good.org/a?x", "https://friend.net/x", "/own"),
            page(2, "http://bad.com/de/1", "//friend.net"),
            page(3, "https://friend.net/1", "https://good.org/a"),
            page(4, "https://spam.net/1", "http://bad.com/de/1"),
            page(5, "https://www.example.org/en/12#f"),
            page(6, None), (7, "no scheme", None), page(8, "http://alone.net"),
        ],
        "page_id long, url string, html string",
    )
    found = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_trust.judge_urls(pages).collect()}
    assert found == {
        1: ("good.org", "/a", "org/", "allow"),
        2: ("bad.com", "/de/1", "com/de/", "block"),
        3: ("friend.net", "/1", None, "allow"),
        4: ("spam.net", "/1", None, "block"),
        5: ("www.example.org", "/en/12", "example.org/en/1", "block"),
        6: ("", "", None, "allow"), 7: ("", "", None, "allow"), 8: ("alone.net", "", None, "allow"),
    }
    assert url_trust.judge_urls(pages.where("false")).count() == 0


def test_scores_equal_the_solved_equations(spark):
    # Well-linked hosts, for which some 60 rounds are needed.
    draw = np.random.default_rng(9)
    n = draw.integers(0, 4, (12, 12)) * (1 - np.eye(12, dtype=int))
    links = [("allow", f"h{i}", f"h{j}", int(n[i, j])) for i, j in zip(*np.nonzero(n))]
    seeds = np.zeros(12)
    seeds[[0, 5]] = 1, 3
    given = spark.createDataFrame([("allow", f"h{i}", float(seeds[i])) for i in (0, 5)], "side string, host string, weight double")
    found = url_trust.propagate(given, spark.createDataFrame(links, "side string, source string, target string, n long"))
    d = url_trust.DAMPING
    want = np.linalg.solve(np.eye(12) - d * (n / n.sum(1, keepdims=True)).T, (1 - d) * seeds)
    scores = {r.host: r.score for r in found.collect()}
    assert [scores[f"h{i}"] for i in range(12)] == pytest.approx(want, abs=2e-3)
    assert sum(scores.values()) == pytest.approx(4, rel=1e-3)  # nothing is lost where all hosts have links


# Licenses


def test_notices_are_found_with_small_changes(spark, nothing):
    notice = license_scan.TEMPLATES["GPL-3.0-text"].replace("redistribute it", "redistribute it freely").upper()
    rows = [(1, f"some words. {notice} more"), (2, "Licensed under the sun"), (3, None), (4, "Released under the MIT License. " * 2)]
    found = license_scan.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).toPandas()
    assert found.groupby("doc_id").license.apply(list).to_dict() == {1: ["GPL-3.0-text"], 4: ["MIT", "MIT"]}
    text = rows[0][1]
    assert text[found.start[0] : found.end[0]] == notice.rstrip(".") and found.coverage[0] == 1
    assert license_scan.scan_licenses(nothing).count() == 0


def test_variant_and_version_name_the_license():
    index = license_scan.TemplateIndex(license_scan.TEMPLATES)
    expected = {
        "Licensed under CC BY 4.0.": "CC-BY-4.0",
        "Licensed under CC BY-SA 4.0.": "CC-BY-SA-4.0",
        "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 3.0 Unported License.": "CC-BY-SA-3.0",
        "This work is licensed under the GNU General Public License, version 2.": "GPL-2.0",
        "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
        "This work is licensed under the GNU Lesser General Public License, version 3.": "LGPL-3.0",
        "Our tool is distributed under the terms of the GNU Affero General Public License v3.": "AGPL-3.0",
        "Available under the Mozilla Public License 2.0.": "MPL-2.0",
        "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
        "Released under the ISC License.": "ISC",
        "Released under GPLv3.": "GPL-3.0",
        "SPDX-License-Identifier: BSD-3-Clause": "BSD-3-Clause",
        "Some text. All rights reserved.": "All-rights-reserved",
        "Licensed under the terms of the sun.": None,
        license_scan.TEMPLATES["LGPL-3.0-text"]: "LGPL-3.0-text",
        license_scan.TEMPLATES["GPL-2.0-text"]: "GPL-2.0-text",
    }
    assert {text: next((m[0] for m in index.matches(text)), None) for text in expected} == expected
    assert all(len(list(index.matches(text))) == (name is not None) for text, name in expected.items())


def test_whole_licenses_are_found_as_such():
    index = license_scan.TemplateIndex(license_scan.TEMPLATES)
    whole = {name: text for name, text in license_scan.TEMPLATES.items() if name.endswith("-full")}
    assert {"Apache-2.0-full", "GPL-2.0-full", "GPL-3.0-full", "MPL-2.0-full"} <= set(whole)
    for name, text in whole.items():
        changed = re.sub(r"(\w+ software) ", r"\1 now ", text)
        assert [m[0] for m in index.matches(f"Some words before. {changed} And after.")] == [name]
    affero = whole["GPL-3.0-full"].replace("GNU GENERAL PUBLIC LICENSE", "GNU AFFERO GENERAL PUBLIC LICENSE", 1)
    assert "GPL-3.0-full" not in [m[0] for m in index.matches(affero)]


def longest_common(a, b):
    """Length of the longest common subsequence, by the full table."""
    row = [0] * (len(b) + 1)
    for x in a:
        row = list(itertools.accumulate(range(1, len(b) + 1), lambda left, j, old=row, x=x: max(left, old[j], old[j - 1] + (x == b[j - 1])), initial=0))
    return row[-1]


@pytest.mark.parametrize("size", [license_scan.LONG_WORDS - 1, license_scan.LONG_WORDS, license_scan.LONG_WORDS + 1, 900])
def test_alignment_equals_the_full_table_on_both_sides_of_a_long_template(size):
    # Made-up words: some are left out, some changed, and a clause longer than the band is put in.
    rng = random.Random(size)
    template = ["".join(rng.choices("bcdfgkmnpr", k=3)) for _ in range(size)]
    changed = [rng.choice([w, "other"]) if rng.random() < 0.1 else w for w in template if rng.random() > 0.02]
    if size > license_scan.LONG_WORDS:
        changed[size // 2 : size // 2] = ["new"] * (5 * license_scan.BAND)
    changed = ["before"] * 3 + changed + ["after"] * 3
    if size > license_scan.LONG_WORDS:
        picked = license_scan.winnow(template)
        at = {run: k for k, run in enumerate(zip(changed, changed[1:], changed[2:]))}
        pairs = license_scan.align_along(template, changed, license_scan.chain([(k, at[run]) for k, run in picked.items() if run in at]))
    else:
        near = changed[: size + license_scan.BAND]
        pairs = license_scan.align(template, near, 0)
    assert all(template[i] == changed[j] for i, j in pairs)
    assert all(a < c and b < d for (a, b), (c, d) in itertools.pairwise(pairs))
    assert longest_common(template, changed) * 0.99 <= len(pairs) <= longest_common(template, changed)
    assert [m[0] for m in license_scan.TemplateIndex({"made-up": " ".join(template)}).matches(" ".join(changed))] == ["made-up"]


def test_longest_chain_equals_all_subsets():
    rng = random.Random(3)
    for _ in range(200):
        runs = [(rng.randrange(6), rng.randrange(6)) for _ in range(rng.randrange(8))]
        found = license_scan.chain(runs)
        ordered = [c for n in range(len(runs) + 1) for c in itertools.combinations(sorted(runs), n) if all(a < x and b < y for (a, b), (x, y) in itertools.pairwise(c))]
        assert len(found) == max(map(len, ordered)) and set(found) <= set(runs)
        assert all(a < x and b < y for (a, b), (x, y) in itertools.pairwise(found))


# Language model


def test_likelihood_equals_the_sum_over_all_state_paths():
    draw = np.random.default_rng(2)
    norm = lambda x: x / x.sum(-1, keepdims=True)
    model = language_model.HiddenMarkovModel(norm(draw.random(2)), norm(draw.random((2, 2))), norm(draw.random((2, 3))))
    texts = [np.array(t, dtype=np.uint8) for t in ([1, 2, 0], [0], [2, 2, 1, 1, 0])]
    for text, found in zip(texts, model.log_likelihoods(texts)):
        total = 0
        for path in itertools.product(range(2), repeat=len(text)):
            p = model.first[path[0]] * model.kinds[path[0], text[0]]
            for a, b, kind in zip(path, path[1:], text[1:]):
                p *= model.following[a, b] * model.kinds[b, kind]
            total += p
        assert found == pytest.approx(math.log(total))


def test_training_rounds_raise_the_likelihood():
    draw = np.random.default_rng(4)
    texts = [np.r_[draw.integers(1, 5, 30) + 5 * (i % 2), 0].astype(np.uint8) for i in range(40)]
    model = language_model.HiddenMarkovModel.start(np.bincount(np.concatenate(texts), minlength=256).astype(float))
    before = model.log_likelihoods(texts).sum()
    for _ in range(4):
        counts = model.expected_counts(texts)
        assert counts[6 + 36 :].sum() == pytest.approx(sum(map(len, texts)), rel=1e-4)
        model = language_model.HiddenMarkovModel.from_counts(counts, 6, 256)
        after = model.log_likelihoods(texts).sum()
        assert after > before - 1e-3 * abs(before)
        before = after


def test_expected_counts_equal_the_sum_over_all_state_paths(monkeypatch):
    draw = np.random.default_rng(6)
    norm = lambda x: x / x.sum(-1, keepdims=True)
    model = language_model.HiddenMarkovModel(norm(draw.random(2)), norm(draw.random((2, 2))), norm(draw.random((2, 3))))
    texts = [np.array(t, dtype=np.int32) for t in ([1, 2, 0], [0], [2, 2, 1, 1, 0, 2, 1, 0], [1, 0])]
    first, moves, kinds = np.zeros(2), np.zeros((2, 2)), np.zeros((2, 3))
    for text in texts:
        paths = {}
        for path in itertools.product(range(2), repeat=len(text)):
            chances = [model.first[path[0]], *(model.following[a, b] for a, b in zip(path, path[1:])), *model.kinds[list(path), text]]
            paths[path] = math.prod(chances)
        for path, chance in paths.items():
            chance /= sum(paths.values())
            first[path[0]] += chance
            np.add.at(moves, (path[:-1], path[1:]), chance)
            np.add.at(kinds, (path, text), chance)
    want = np.concatenate([first, moves.ravel(), kinds.ravel()])
    for size in (2, 5, 500):  # some texts run in spans, or none
        monkeypatch.setattr(language_model, "TOKENS_AT_ONCE", size)
        assert np.allclose(model.expected_counts(texts), want, atol=1e-5)


def test_shares_survive_their_packing():
    expected = np.array([[3.0001, 0, 0, 0, 0, 0], [1.5, 0.5, 0, 0, 0, 1.0], [0.0] * 6])  # the first sums to a little over its 3 places
    packed = language_model.packed_shares(expected, np.array([3, 3, 0]))
    assert np.allclose(packed / 65535, [[1, 0, 0, 0, 0, 0], [1 / 2, 1 / 6, 0, 0, 0, 1 / 3], [0] * 6], atol=1e-5)


def test_base_scores_match_counts(docs, nothing):
    learn = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 != 2
    found = language_model.score_texts(docs, learn).toPandas()
    rows = [((r.text or "").lower().split() + ["\n"], r.doc_id) for r in docs.collect()]
    counts = Counter(w for words, i in rows if i is not None and crc32(str(i).encode()) % 7 != 2 for w in words)
    total = sum(counts.values())
    assert set(found.train_tokens) == {total}
    for words, i in rows:
        own = found[found.doc_id == i].iloc[0] if i is not None else found[found.doc_id.isna()].iloc[0]
        assert own.base_score == pytest.approx(sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in words))
        assert own.n_known == sum(counts[w] > 0 for w in words) and own.score < 0
    assert language_model.score_texts(nothing, learn).count() == 0


def test_states_learn_words_of_one_ending_apart(spark):
    # Two topics whose words all end alike, so that only whole words tell them apart.
    draw = random.Random(3)
    topics = [[f"{letter}{i}ing" for i in range(30)] for letter in "ab"]
    texts = [(i, " ".join(draw.choices(topics[i % 2], k=60))) for i in range(300)]
    mixed = [(1000 + i, " ".join(draw.choices(topics[0] + topics[1], k=60))) for i in range(30)]
    docs = spark.createDataFrame(texts + mixed, "doc_id long, text string")
    found = language_model.score_texts(docs, F.col("doc_id") < 250).toPandas().set_index("doc_id")
    gain = (found.score - found.base_score) / found.n_tokens
    assert gain[range(250, 300)].mean() > 0.1 > gain[range(1000, 1030)].mean()


# Chat


def total_cost(roles, new):
    return sum(chat_format.FOLLOWS[a, b] + chat_format.role_costs(r)[b] for r, a, b in zip(roles, [3, *new], new))


def test_repairs_are_cheapest_whole_and_in_parts():
    draw = random.Random(8)
    for _ in range(150):
        roles = [draw.choice(["system", "user", "assistant", None, "bot"]) for _ in range(draw.randint(1, 6))]
        best = min(total_cost(roles, new) for new in itertools.product(range(3), repeat=len(roles)))
        assert total_cost(roles, chat_format.repair(roles)) == best
        cut = draw.randint(0, len(roles))
        parts = [roles[:cut], roles[cut:]]
        borders = chat_format.border_roles([(i, chat_format.border_costs(p)) for i, p in enumerate(parts)])
        joined = [r for i, p in enumerate(parts) for r in chat_format.repair(p, *borders[i])]
        assert total_cost(roles, joined) == best


def test_conversations_of_any_length_render(spark):
    # Turns made up for the test; the first conversation spans all ranges.
    turns = [(1, i, "user" if i % 2 else "assistant", f"t{i}") for i in range(500)]
    turns += [(2, 0, "system", "be brief"), (2, 1, "user", "hi <|end|>"), (2, 1, "user", "there"), (2, None, None, None), (None, 1, "user", "x")]
    table = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    found = chat_format.format_conversations(table).toPandas().sort_values("place")
    transcript = found.groupby("conv_id", dropna=False).piece.apply("".join).to_dict()
    assert transcript[1] == "<|user|>\n<|end|>\n" + "".join(f"<|{r}|>\n{t}<|end|>\n" for _, _, r, t in turns[:500])
    assert transcript[2] == "<|system|>\nbe brief<|end|>\n<|user|>\nhi < |end|>\nthere<|end|>\n<|assistant|>\n<|end|>\n"
    assert chat_format.format_conversations(table.where("false")).count() == 0
