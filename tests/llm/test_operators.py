"""Corpus operators against brute-force versions on small rows that the tests build."""

from __future__ import annotations

import hashlib
import itertools
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from cinetally.llm import mixing, set_join, warc
from cinetally.llm.fingerprints import edited, fingerprint_texts
from cinetally.llm.language import identify_languages, keep_identified, learn_languages
from cinetally.llm.licenses import BASE_TEMPLATES, NOTICE_TEMPLATES, NoticeScanner, TokenAutomaton, notice_words, scan_licenses
from cinetally.llm.mixing import mix_sources
from cinetally.llm.packing import bucket_limits, pack
from cinetally.llm.queries import MIX_LEVELS, MIX_WEIGHTS
from cinetally.llm.repeats import remove_repeats, summarize_repeats
from cinetally.llm.resampling import resample, sample_end
from cinetally.llm.set_join import near_duplicates
from cinetally.llm.vector_search import top_by_inner_product
from cinetally.llm.warc import read_archives, write_archives

DOCS = "doc_id long, text string, id string, hash string"  # the last two clash with inner names


def words(rng: random.Random, n: int, vocabulary: int = 4000) -> list[str]:
    return [f"w{rng.randrange(vocabulary)}" for _ in range(n)]


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    """Made-up texts: NULL, empty, one word, very long, equal, near-equal and sharing a passage."""
    rng = random.Random(5)
    base, passage = words(rng, 200), words(rng, 60)
    near = [[*base[:i], "changed", *base[i + 1 :]] for i in (3, 90, 150)]
    apart = [*base[:60], *words(rng, 140)]
    rows = [base, base, *near, apart, words(rng, 30000), [*words(rng, 50), *passage], [*passage, *words(rng, 9)], passage * 2]
    rows += [words(rng, rng.randrange(1, 12), 3) for _ in range(30)]
    return [None, "", " \n\t ", "é", *(" ".join(r) for r in rows), "Upper\n\nCase  " + " ".join(base)]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(3 * i + 1, t, "x", None) for i, t in enumerate(texts)], DOCS)


def split(text: str | None) -> list[str]:
    return re.findall("[^\x20\x09-\x0d]+", text or "")


def groups_by_all_pairs(texts: dict[int, str | None]) -> dict[int, tuple[int, int]]:
    """Set size and group per id, from comparing every two texts."""
    sets = {}
    for i, text in texts.items():
        w = split((text or "").lower())
        sets[i] = {tuple(w[j : j + 5]) for j in range(max(1, len(w) - 4))} if w else set()
    group = {i: i for i in sets}
    for a, b in itertools.combinations(sets, 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
            old, new = max(group[a], group[b]), min(group[a], group[b])
            group = {i: new if g == old else g for i, g in group.items()}
    return {i: (len(s), group[i]) for i, s in sets.items()}


def test_near_duplicates_match_all_pairs(docs, texts):
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(docs).collect()}
    assert found == groups_by_all_pairs({3 * i + 1: t for i, t in enumerate(texts)})


@pytest.mark.parametrize("most", [4, 20])
def test_large_groups_are_split_by_common_differences(spark, monkeypatch, most):
    """Made-up near copies, of which many are only linked through others, and short texts that begin alike."""
    monkeypatch.setattr(set_join, "TASK_SETS", most)
    rng = random.Random(8)
    texts, copy = {}, words(rng, 120)
    for i in range(60):
        copy = list(copy) if i % 20 else words(rng, 60) + copy[:60]
        copy[rng.randrange(120)] = f"edit{i}"
        texts[i] = " ".join(copy)
    texts |= {100 + i: "this text begins like all " + " ".join(words(rng, 3, 3)) for i in range(60)}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(docs).collect()}
    assert found == groups_by_all_pairs(texts)


def test_a_group_of_unlinked_near_copies_takes_rows_in_proportion(spark, monkeypatch):
    """Made-up copies of one text with some words changed in each: most are unlike each other, all like the original."""
    monkeypatch.setattr(set_join, "TASK_SETS", 50)
    rows, store = {}, set_join.stored_copy

    def counted(df, label):
        stored = store(df, label)
        rows[label] = rows.get(label, 0) + stored.count()
        return stored

    monkeypatch.setattr(set_join, "stored_copy", counted)
    rng, texts, n = random.Random(6), {}, 600
    base = words(rng, 150)
    for i in range(n):
        copy = list(base)
        for place in rng.sample(range(150), rng.randrange(1, 9)):
            copy[place] = f"edit{rng.randrange(10**6)}"
        texts[i] = " ".join(copy)
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = {r.doc_id: r.component_id for r in near_duplicates(docs).collect()}
    sets = [set_join.shingle_set(t, 5).astype("int64") for t in texts.values()]
    links = set_join.linked_groups(np.arange(n), np.array([len(s) for s in sets]), sets, 80)
    assert found == {i: i for i in range(n)} | dict(links)
    # A set joins a new group for at most every allowed difference and one more.
    assert 0 < rows["regrouped"] <= (set_join.most_differences(146, 146, 80) + 1) * rows["large-groups"]


def test_linked_sets_pass_the_look_up_of_first_elements():
    rng = random.Random(1)
    for size in [*range(1, 40), 100, 333]:
        for _ in range(40):
            one = set(rng.sample(range(10**6), size))
            other = set(rng.sample(sorted(one), len(one) - rng.randrange(0, size // 5 + 1))) | set(rng.sample(range(10**6), rng.randrange(0, size // 4 + 1)))
            if one == other or 100 * len(one & other) < 80 * len(one | other):
                continue
            (looked_up, shared), (others, _) = (set_join.first_elements(len(s), 80) for s in (one, other))
            assert len({*sorted(one)[:looked_up]} & {*sorted(other)[:others]}) >= shared


@pytest.mark.parametrize("window", [4, 35])
def test_repeats_match_counting_every_window(docs, texts, window):
    found = {r.doc_id: r for r in summarize_repeats(docs, window).collect()}
    left = {r.doc_id: r for r in remove_repeats(docs, window).collect()}
    all_words = [split(t) for t in texts]
    windows = [[tuple(w[i : i + window]) for i in range(len(w) - window + 1)] for w in all_words]
    seen, repeated = set(), set()
    for one in itertools.chain(*windows):
        (repeated if one in seen else seen).add(one)
    for i, w in enumerate(all_words):
        covered = {p for s, one in enumerate(windows[i]) if one in repeated for p in range(s, s + window)}
        kept = [x for p, x in enumerate(w) if p not in covered]
        row = found[3 * i + 1]
        assert (row.n_words, row.n_removed) == (len(w), len(covered))
        assert row.kept_sha256 == hashlib.sha256(" ".join(kept).encode()).hexdigest()
        assert split(left[3 * i + 1].text) == kept and left[3 * i + 1].id == "x"


def test_fingerprints(docs, texts):
    found = {r.doc_id: r for r in fingerprint_texts(docs).collect()}
    for i, text in enumerate(texts):
        row = found[3 * i + 1]
        assert row.n_chars == len(text or "")
        changed = edited(text or "", texts[i - 1] or "")  # the next smaller id; after the first, the last
        assert row.edited_sha256 == hashlib.sha256(changed.encode()).hexdigest()
    base, equal, near, unlike = (found[3 * i + 1].fingerprint for i in (4, 5, 6, 10))
    alike = lambda a, b: sum(a[i : i + 4] == b[i : i + 4] for i in range(0, len(a), 4)) / 64
    assert base == equal and alike(base, near) > 0.8 and alike(base, unlike) < 0.1


def test_license_templates(spark):
    automaton = TokenAutomaton("copyright [c] {holder:1-2} all rights reserved")
    accepted = lambda text: automaton.match_end(notice_words(text), 0) == len(notice_words(text))
    assert accepted("Copyright (C) Some One. All rights reserved") and accepted("copyright X all rights reserved")
    assert not accepted("copyright a b c d all rights reserved") and not accepted("copyright x all right reserved")
    for wrong in ("[all optional]", "{name:1-2} x", "a [b"):
        with pytest.raises(ValueError):
            TokenAutomaton(wrong)
    rows = [(1, "x CC-BY y, cc by"), (2, None), (3, "GNU General Public License, version 3"), (3, "")]
    found = scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert [tuple(r)[:7] for r in found] == [
        (1, 6, 2, 1, 4, "cc-by", "cc-by"), (2, 0, 0, None, None, "", ""),
        (3, 6, 1, 1, 1, "gpl", "gpl,gpl-3.0"), (3, 0, 0, None, None, "", ""),
    ]


def test_whole_licences_are_told_apart_and_changed_conditions_refused():
    """Whole licence texts with made-up holders, and the same with one changed word."""
    labels = lambda text: NoticeScanner(BASE_TEMPLATES, NOTICE_TEMPLATES).scan(text)[5].split(",")
    fill = lambda template: re.sub(r"\[[^]]*\] ?", "", re.sub(r"\{[^}]*:0-\d+\} ?", "", re.sub(r"\{[^}]*:[1-9]-\d+\}", "Somebody", template)))
    for label in ("apache-2.0", "bsd-2-clause", "bsd-3-clause", "cc0-1.0", "gpl-2.0", "gpl-3.0", "isc", "mit", "mpl-2.0"):
        words = fill(NOTICE_TEMPLATES[label][-1]).split()
        assert label in labels("Copyright 2020 X. " + " ".join(words))
        if len(words) < 500:  # the long licences name themselves in their terms
            assert labels(" ".join(words)) == [label]
            for place in (len(words) // 3, len(words) - 2):
                assert labels(" ".join([*words[:place], "never", *words[place + 1 :]])) == [""]
    assert labels("Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files") == [""]
    assert labels("under the BSD license") == ["bsd"] and labels("under the BSD 3-Clause License") == ["bsd-3-clause"]
    assert labels("under CC BY-SA 4.0") == ["cc-by", "cc-by-sa-4.0"]


def test_languages(spark):
    rng = random.Random(1)
    known = {"xx": "ba be bi bo bu", "yy": "kra kre kri kro kru", None: "zzz"}
    text = lambda lang: " ".join(rng.choice(known[lang].split()) for _ in range(30))
    rows = [(i, text(lang), lang) for i, lang in enumerate(list(known) * 40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = learn_languages(docs)
    odd = [(1, None), (2, "12 !"), (3, "Ba BE bu bo bi!"), (4, "kri 7 kro"), (5, "Привет как дела")]
    odd_docs = spark.createDataFrame(odd, "doc_id long, text string")
    found = {r.doc_id: (r.lang_pred, r.rejected) for r in identify_languages(odd_docs, model).collect()}
    assert found[1] == found[2] == ("und", True) and found[3] == ("xx", False) and found[4] == ("yy", False)
    assert found[5][0] in known and found[5][1]
    assert {r.doc_id for r in keep_identified(odd_docs, model).collect()} == {3, 4}
    assert not learn_languages(docs.where("lang IS NULL")).languages


def test_only_letters_and_labels_count(spark):
    rng = random.Random(4)
    rows = [(i, " ".join(words(rng, 20)) if i % 2 else "wort für wort " * (1 + i % 9), ("en", "de")[i % 2 == 0]) for i in range(200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model, renumbered = learn_languages(docs), learn_languages(docs.selectExpr("doc_id * 31 + 7 AS doc_id", "text", "lang", "'x' AS extra"))
    assert (model.centroids == renumbered.centroids).all() and (model.limits == renumbered.limits).all()
    odd = spark.createDataFrame([(i, t) for i, t in enumerate(["½ ²", "Ⅷ ½x", "一二", "٣", "_"])], "doc_id long, text string")
    assert [r.lang_pred == "und" for r in sorted(identify_languages(odd, model).collect())] == [True, False, False, True, True]
    unlabelled = learn_languages(docs.withColumn("lang", F.lit(None).cast("string")))
    assert keep_identified(docs, unlabelled).count() == 200


def test_texts_in_an_unlearned_language_of_the_same_script_are_rejected(spark):
    """Made-up languages: the third shares half of its syllables with the first and is not learned."""
    rng = random.Random(4)
    known = {"xx": "ba be bi bo bu da de di", "yy": "kra kre kri kro kru", "zz": "ba be bi bo gno gna gni gnu"}
    text = lambda lang: " ".join(rng.choice(known[lang].split()) for _ in range(rng.choice([20, 80, 300])))
    rows = [(i, text(lang), lang) for i, lang in enumerate(["xx", "yy"] * 300)]
    schema = "doc_id long, text string, lang string"
    model = learn_languages(spark.createDataFrame(rows, schema), per_language=100)
    found = identify_languages(spark.createDataFrame([(i, text(lang), lang) for i, lang in enumerate(["xx", "yy", "zz"] * 100)], schema), model)
    rejected = found.toPandas().groupby(found.toPandas().doc_id % 3).rejected.mean()
    assert rejected[0] < 0.06 and rejected[1] < 0.06 and rejected[2] > 0.95


def test_mixing_shares_shortages_among_siblings_first(spark):
    rows = [(i, "a b", "p", "short") for i in range(10)] + [(100 + i, "a b", "p", "long") for i in range(500)]
    rows += [(1000 + i, "a b", "q", None) for i in range(500)] + [(5000, None, "q", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, row string, tokens string")
    taken = mix_sources(docs, {"top": "row", "leaf": "tokens"}, {}, share=0.5, max_epochs=2, epoch_column="epoch").toPandas()
    sizes = taken[taken.text.notna()].groupby(["row", "tokens"], dropna=False).size().to_dict()
    assert sizes[("p", "short")] == 20  # twice each; the rest of its share goes to its sibling
    assert abs(sizes[("p", "long")] - 232) <= 1 and abs(len(taken[taken.row == "q"]) - 252) <= 2


def test_unlabelled_texts_do_not_displace_the_weighted_languages(spark):
    langs = {"en": 1500, "de": 600, "fr": 600, "es": 300, None: 2000, "xx": 500, "yy": 500}
    rows = [(lang, "s", "a b") for lang, n in langs.items() for _ in range(n)]
    docs = spark.createDataFrame(rows, "lang string, source string, text string").selectExpr("monotonically_increasing_id() AS doc_id", "*")
    taken = mix_sources(docs, MIX_LEVELS, MIX_WEIGHTS, share=0.4, max_epochs=1).toPandas()
    shares = taken.lang.where(taken.lang.isin(["en", "de", "fr", "es"]), "other").value_counts(normalize=True)
    expected = {"en": 0.5, "de": 0.2, "fr": 0.2, "es": 0.1, "other": 0.05}
    assert all(abs(shares[lang] - weight / 1.05) < 0.005 for lang, weight in expected.items())


def test_budgets_end_where_a_running_total_passes_them(spark, monkeypatch):
    """Made-up leaves: one with most texts, ties, texts without words, and a budget below the first text."""
    monkeypatch.setattr(mixing, "PLACE_BITS", 12)
    monkeypatch.setattr(mixing, "SLICE_BITS", 4)
    rng = random.Random(8)
    rows = [(leaf, rng.randrange(4096), rng.randrange(6)) for leaf in ["a"] * 3000 + ["b"] * 40 + ["c"] * 3]
    rows += [("d", 77, 5)] * 9
    rests = {"a": 2500.0, "b": 31.5, "c": -1e-9, "d": 20.0}
    texts = spark.createDataFrame(rows, "leaf string, place long, tokens long")
    found = dict(mixing.budget_ends(texts, spark.createDataFrame(list(rests.items()), "leaf string, rest double"), ["leaf"]).collect())
    for leaf, rest in rests.items():
        total = lambda end: sum(t for l, p, t in rows if l == leaf and p <= end)
        assert found[leaf] == min(p for l, p, _ in rows if l == leaf and total(p) > rest)


def test_mixing_fills_the_budget_of_one_large_leaf(spark):
    docs = spark.range(20000).selectExpr("id AS doc_id", "repeat('w ', int(1 + id % 7)) AS text", "'hot' AS source")
    taken = mix_sources(docs, {"source": "source"}, {}, share=1.3, epoch_column="epoch")
    by_epoch = {r.epoch: (r.n, r.tokens) for r in taken.groupBy("epoch").agg(F.count("*").alias("n"), F.sum(F.length("text") / 2).alias("tokens")).collect()}
    whole = sum(1 + i % 7 for i in range(20000))
    assert by_epoch[0] == (20000, whole) and 0 <= 0.3 * whole - by_epoch[1][1] < 7


def test_packing_keeps_every_word_and_pads_least(docs, texts):
    rng = random.Random(2)
    for _ in range(50):
        lengths = sorted(rng.sample(range(1, 40), rng.randint(1, 7)))
        counts, most = [rng.randint(1, 9) for _ in lengths], rng.randint(1, 5)
        cost = lambda limits: sum(c * min(x for x in limits if x >= n) for n, c in zip(lengths, counts))
        best = min(cost([*x, lengths[-1]]) for r in range(most) for x in itertools.combinations(lengths[:-1], r))
        assert cost(bucket_limits(lengths, counts, most)) == best
    pieces = pack(docs, max_tokens=64, buckets=3, batch_tokens=256, with_text=True).toPandas().sort_values(["doc_id", "piece"])
    joined = pieces.groupby("doc_id").text.apply(" ".join).to_dict()
    assert joined == {3 * i + 1: " ".join(split(t)) for i, t in enumerate(texts) if split(t)}
    assert (pieces.groupby("batch").bucket_length.sum() <= 256).all() and (pieces.n_tokens <= pieces.bucket_length).all()


def test_resampling_prefers_texts_like_the_targets(spark):
    rows = [(i, "good fine text here" if i % 2 else "junk spam noise zzz") for i in range(200)] + [(999, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = resample(docs, docs.where("doc_id % 2 = 1 and doc_id < 50"), share=0.5).toPandas()
    assert found.selected.sum() == round(0.5 * 201) and found[found.selected].doc_id.mod(2).mean() > 0.9


@pytest.mark.parametrize("ordered_rows", [0, 1, 40, 5000])
def test_the_end_of_a_sample_is_narrowed_to_few_keys(spark, ordered_rows):
    """Made-up keys, far apart and close together, a third of them equal."""
    rng = random.Random(4)
    keys = [rng.gauss(0, 1) for _ in range(500)] + [3000 + rng.random() * 1e-6 for _ in range(500)] + [2999.5] * 500
    table = spark.createDataFrame([(k,) for k in keys], "key double").coalesce(2)
    for wanted in (1, 499, 700, 1000, 1001, 1500):
        low, high, above = sample_end(table, wanted, ordered_rows)
        inside = [k for k in keys if low <= k <= high]
        assert above == sum(k > high for k in keys) < wanted <= above + len(inside)
        assert len(inside) <= ordered_rows or low == high


def test_archives_round_trip_in_small_ranges(spark, workdir):
    rows = [(1, "http://a/ b\r\nX: y", "<p>é</p>"), (2, None, None), (3, "u", "<p>é</p>"), (4, "v", ""), (5, "w", "long " * 90000)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    write_archives(pages.coalesce(1), f"{workdir}/archives")
    found = {r.page_id: r for r in read_archives(spark, f"{workdir}/archives", range_bytes=100).collect()}
    assert {i: r.refers_to for i, r in found.items()} == {1: None, 2: None, 3: 1, 4: 2, 5: None}
    assert found[5].payload == rows[4][2].encode() and found[3].payload_bytes == len("<p>é</p>".encode())


def archive(*sizes):
    """One archive of made-up records, and where each begins."""
    rng, packed = random.Random(3), []
    for i, size in enumerate(sizes):
        packed.append(warc.record(i, f"http://x/{i}", rng.randbytes(size), None, "2024-01-01T00:00:00Z"))
    return b"".join(packed), [sum(map(len, packed[:i])) for i in range(len(packed) + 1)]


def read_all(data, range_bytes):
    ranges = [(s, min(len(data), s + range_bytes)) for s in range(0, len(data), range_bytes)]
    return [r[0] for start, end in ranges for r in warc.records_in_range(pa.BufferReader(data), start, end)]


def test_records_are_found_wherever_a_read_ends(monkeypatch):
    data, _ = archive(0, 5, 3000, 40, 0, 700)
    for read_bytes in [*range(1, 60), 333, 1000]:
        monkeypatch.setattr(warc, "READ_BYTES", read_bytes)
        for range_bytes in (97, 1000, len(data)):
            assert read_all(data, range_bytes) == [0, 1, 2, 3, 4, 5]


@pytest.mark.parametrize("range_bytes", [150, 1 << 20])
def test_damaged_and_cut_off_records_fail(range_bytes):
    data, starts = archive(200, 3000, 100)
    for cut in (starts[1] + 1, starts[1] + 12, starts[1] + 30, starts[2] - 1, len(data) - 1):
        with pytest.raises((ValueError, EOFError)):
            read_all(data[:cut], range_bytes)
    for place in (starts[1], starts[1] + 15, starts[2] + 1, starts[2] - 2):
        with pytest.raises((ValueError, EOFError, zlib.error)):
            read_all(data[:place] + bytes([data[place] ^ 255]) + data[place + 1 :], range_bytes)


def test_archives_keep_every_row_without_or_with_a_repeated_id(spark, workdir):
    rows = [(None, "a"), (1, "a"), (2, "a"), (2, "a"), (2, "b"), (None, None)]
    pages = spark.createDataFrame(rows, "page_id long, html string").selectExpr("*", "'u' AS url", "'x' AS payload", "'y' AS digest")
    write_archives(pages, f"{workdir}/archives")
    found = [(r.page_id or 0, r.refers_to or 0, r.payload) for r in read_archives(spark, f"{workdir}/archives").collect()]
    assert sorted(found, key=str) == sorted(
        [(0, 0, b"a"), (1, 0, b"a"), (2, 1, None), (2, 1, None), (2, 0, b"b"), (0, 0, b"")], key=str
    )


def test_search_with_repeated_rows_and_missing_ids(spark):
    rows = [(None, [9.0]), (1, [1.0]), (1, [1.0]), (2, [2.0]), (2, [2.0]), (3, [])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>").selectExpr("*", "'x' AS score", "'y' AS rank")
    found = sorted(map(tuple, top_by_inner_product(vectors, vectors.where("vec_id < 3 or vec_id is null"), k=2, scale=1).collect()))
    assert found == [(1, 1, 2, 2), (1, 2, 2, 2), (2, 1, 1, 2), (2, 2, 1, 2)]


def test_documents_without_or_with_repeated_ids(spark):
    text = " ".join(f"w{i}" for i in range(60))
    rows = [(1, text), (1, text), (None, text), (None, None), (5, ""), (6, text + " more"), (7, "other")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "'x' AS n_words", "'y' AS component_id", "'z' AS batch")
    groups = sorted(((r.doc_id or 0, r.component_id or 0) for r in near_duplicates(docs).collect()))
    assert groups == [(0, 0), (0, 1), (1, 1), (1, 1), (5, 5), (6, 1), (7, 7)]
    removed = sorted((r.doc_id or 0, r.n_removed) for r in summarize_repeats(docs).collect())
    assert removed == [(0, 0), (0, 60), (1, 60), (1, 60), (5, 0), (6, 60), (7, 0)]
    for whole in (remove_repeats(docs), fingerprint_texts(docs), scan_licenses(docs), resample(docs, docs.where("doc_id = 1"))):
        assert whole.count() == len(rows)
    assert pack(docs).count() == 5  # a row without words has no pieces


@pytest.mark.parametrize("shard_rows", [60, 8192])
def test_search_matches_brute_force(spark, shard_rows):
    rng = random.Random(3)
    rows = [(i, [rng.uniform(-1, 1) for _ in range(6)]) for i in range(700)] + [(700 + i, [0.5] * 6) for i in range(9)]
    rows += [(800, None), (801, [1.0, None]), (802, [float("nan")] * 6), (803, [float("inf")] * 6)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    whole = {i: [int(256 * x // 1) for x in v] for i, v in rows[:709]}
    expected = []
    for q in range(0, 709, 50):
        scores = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q)
        expected += [(q, r + 1, i, -s) for r, (s, i) in enumerate(scores[:5])]
    found = top_by_inner_product(vectors, vectors.where("vec_id % 50 = 0"), shard_rows=shard_rows).collect()
    assert sorted(map(tuple, found)) == expected


def test_empty_tables_give_empty_results(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string")
    results = [
        near_duplicates(docs), summarize_repeats(docs), remove_repeats(docs), fingerprint_texts(docs), scan_licenses(docs),
        identify_languages(docs, learn_languages(docs)), mix_sources(docs, {"lang": "lang"}, {}), pack(docs), resample(docs, docs),
    ]
    assert [r.count() for r in results] == [0] * len(results)
